"""License notices in texts, found by diagonal voting.

Every run of a few consecutive words is hashed, in texts and in known notices.
A run that both share votes for the offset between its two places: a copied
notice collects its votes on one diagonal, or on neighbouring ones where words
were added or left out.  Phrases, which are only a few words long, need all
their votes on one diagonal.  Of a notice, most places must be found within a
narrow band of diagonals, which rules out texts that repeat a few of its words.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.runtime import ship_package, stored
from rentscope.llm.words import PUNCTUATED, alphabet, gram_hashes, slices

_LETTERS = alphabet(PUNCTUATED, lower=True)
_PHRASE_RUN, _NOTICE_RUN = 2, 4
# Words that may be added or left out inside a notice.
_SLACK = 8

# Short phrases that name a license, by label.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

# Sentences of widely used license notices, by label.
NOTICES = {
    "apache": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}


def _template_runs(phrases: Mapping[str, str], notices: Mapping[str, Sequence[str]]) -> list[tuple]:
    """(hash, template, label, phrase or not, place in the template, runs it has)."""
    listed = [(label, text, True) for label, text in phrases.items()]
    listed += [(label, text, False) for label, texts in notices.items() for text in texts]
    rows = []
    for number, (label, text, phrase) in enumerate(listed):
        (words,) = slices(pa.array([text]), _LETTERS)
        runs = gram_hashes(words.hash, _PHRASE_RUN if phrase else _NOTICE_RUN).view(np.int64).tolist()
        if not runs:
            raise ValueError(f"too few words: {text!r}")
        rows += [(h, number, label, phrase, place, len(runs)) for place, h in enumerate(runs)]
    return rows


def _hits(documents: DataFrame, known: np.ndarray) -> DataFrame:
    """Per row its words, and the places of all runs that occur in some template."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slices(batch.column("text"), _LETTERS):
                found_hash, found_text, found_at = [], [], []
                for size in (_PHRASE_RUN, _NOTICE_RUN):
                    runs = gram_hashes(own.hash, size).view(np.int64)
                    at = np.flatnonzero(known[np.minimum(np.searchsorted(known, runs), len(known) - 1)] == runs)
                    at = at[own.text[at] == own.text[at + size - 1]]
                    found_hash.append(runs[at])
                    found_text.append(own.text[at])
                    found_at.append(at - own.bounds[own.text[at]])
                text = np.concatenate(found_text)
                order = np.argsort(text, kind="stable")
                hits = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(found_hash)[order]), pa.array(np.concatenate(found_at)[order])], ["run", "at"]
                )
                offsets = np.searchsorted(text[order], np.arange(own.count + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").slice(own.first, own.count),
                        batch.column("doc_id").slice(own.first, own.count),
                        pa.array(np.diff(own.bounds)),
                        pa.ListArray.from_arrays(pa.array(offsets), hits),
                    ],
                    names=["row", "doc_id", "n_words", "hits"],
                )

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(scan, "row long, doc_id long, n_words long, hits array<struct<run:long, at:long>>")


def find_licenses(
    documents: DataFrame,
    *,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    least_share: float = 0.6,
) -> DataFrame:
    """``doc_id, n_words, phrases, notices`` for every row of ``documents``.

    ``phrases`` lists the label and first word (from 0) of every place where all
    words of a phrase stand in a row.  ``notices`` lists label, first word and
    share of each notice of which at least ``least_share`` was found in place.
    Both are empty for null and empty texts; repeated rows are repeated.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = _template_runs(phrases, notices)
    known = np.unique(np.array([r[0] for r in rows], dtype=np.int64))
    scanned = stored(_hits(documents, known), "license-hits")
    # A few hundred rows, fixed by the templates.
    templates = spark.createDataFrame(
        rows, "run long, template int, label string, phrase boolean, place int, runs int"
    )
    votes = (
        scanned.select("row", F.inline("hits"))
        .join(F.broadcast(templates), "run")
        .withColumn("diagonal", F.col("at") - F.col("place"))
    )
    whole = (
        votes.filter("phrase")
        .groupBy("row", "template", "label", "runs", "diagonal")
        .agg(F.count("*").alias("votes"))
        .filter("votes = runs")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("label", F.col("diagonal").alias("first")))).alias("phrases"))
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > _SLACK, F.lit(True))
    # Each place of a notice counts once in a band of diagonals, however often the text repeats its words.
    found = F.size(F.collect_set("place").over(along.rangeBetween(0, _SLACK)))
    merged = (
        votes.filter("NOT phrase")
        .select("row", "template", "label", "runs", "diagonal", apart.cast("int").alias("apart"), found.alias("found"))
        .filter((F.col("apart") == 1) | (F.col("found") >= least_share * F.col("runs")))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("row", "template", "label", "runs", "span")
        .agg(F.max(F.struct("found", (-F.col("diagonal")).alias("before"))).alias("best"))
        .select("row", "label", F.greatest(-F.col("best.before"), F.lit(0)).alias("first"), (F.col("best.found") / F.col("runs")).alias("share"))
        .filter(F.col("share") >= least_share)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("label", "first", "share"))).alias("notices"))
    )
    joined = scanned.select("row", "doc_id", "n_words").join(whole, "row", "left").join(merged, "row", "left")
    return joined.select(
        "doc_id", "n_words", F.coalesce("phrases", F.array()).alias("phrases"), F.coalesce("notices", F.array()).alias("notices")
    )
