"""The operators of this package applied to the tables of a data folder.

Each function takes the session and a folder with ``documents.parquet`` (and, for
contamination, ``benchmark.parquet``), works on every row and whole text, and
returns one row per document unless it says otherwise.  Tokenizer vocabularies
are read from the folder that ``TOKENIZER_DIR`` names, or from a given path.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.contamination import benchmark_overlap, is_contaminated
from rentscope.llm.infill import fill_in_middle, restored_text
from rentscope.llm.language import identify_language, learn_languages
from rentscope.llm.licenses import find_licenses
from rentscope.llm.near_dup import near_duplicates
from rentscope.llm.packing import pack_documents
from rentscope.llm.quality import judge_quality
from rentscope.llm.repeats import remove_repeats
from rentscope.llm.secrets import with_secrets
from rentscope.llm.simhash import simhash_duplicates
from rentscope.llm.token_count import token_counts
from rentscope.llm.token_store import read_tokens, write_tokens

VOCABULARY = "byte_bpe_50k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def vocabulary_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics, base rules and outlier verdict of every document."""
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
    return judge_quality(documents(spark, data_dir)).select(*columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of credentials; ``base_sha256`` covers those found by pattern."""

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"] != "random")
    return with_secrets(documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(number(kind) for kind in ("assign", "access", "hex", "random")),
        F.sha2(_listed(by_pattern), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document, and whether it represents the group."""
    return near_duplicates(documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned without the fifth that is held out."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_languages(docs.filter(~held_out).select("text", "lang"))
    found = identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document because their passage occurs elsewhere too."""
    found = remove_repeats(documents(spark, data_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def stored_token_ids(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Position, number and checksum of every document's ids, as read back from the stored files."""
    files = write_tokens(documents(spark, data_dir), vocabulary_path(path))

    def checksum(doc_id: int, start: int, ids: np.ndarray) -> dict:
        content = ids.astype("<u4").tobytes()
        return {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(content)}

    return read_tokens(spark, files, checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document; ``score`` is the largest share found of any."""
    found = find_licenses(documents(spark, data_dir))
    at = F.transform("phrases", lambda p: p["first"])
    labels = F.transform("phrases", lambda p: p["label"])
    noticed = F.transform("notices", lambda n: n["label"])
    best = F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels, noticed)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(best).alias("score"),
    )


def length_buckets(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Bucket and batch of every part of every document, one row per part."""
    return pack_documents(documents(spark, data_dir), vocabulary_path(path))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return benchmark_overlap(documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def text_token_totals(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counted = token_counts(documents(spark, data_dir), vocabulary_path(path))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of those that nearly agree with it."""
    found = simhash_duplicates(documents(spark, data_dir))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was rearranged, with digests of the example and of the text restored from it."""
    restored = restored_text(F.col("output"), F.col("form"))
    return fill_in_middle(documents(spark, data_dir)).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
