"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, known_language, one_of_each_group, run
from rentscope.sources.storage import shared_root

SCHEMA = "doc_id long, text string, lang string"


def test_texts_stay_if_no_language_is_labelled(spark):
    rows = [(1, "some words", None), (2, "12 34 !", None), (3, None, "en"), (4, "más", None)]
    found = known_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert found.columns == ["doc_id", "text", "lang"]
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 4]


def test_one_of_two_texts_with_four_fifths_in_common_stays(spark):
    first = [f"w{i}" for i in range(200)]
    # 177 of 215 runs of five words are in both.
    second = first[:-19] + [f"x{i}" for i in range(19)]
    rows = [(1, " ".join(first), None), (2, " ".join(second), None)]
    found = one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert [r["doc_id"] for r in found] == [1]


def test_repeated_and_missing_ids_leave_one_row_of_each_group(spark):
    copied, other, unique = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, copied), (1, copied), (2, copied), (2, unique), (None, other), (None, other), (None, copied), (3, "short text")]
    found = one_of_each_group(spark, spark.createDataFrame([(i, t, None) for i, t in rows], SCHEMA), "").collect()
    kept = sorted(((r["doc_id"], r["text"]) for r in found), key=str)
    assert kept == sorted([(1, copied), (2, unique), (None, other), (3, "short text")], key=str)


def test_stages_keep_columns_of_any_name(spark, data_root):
    # Made-up values in columns named like those that the operators add.
    data = os.path.join(data_root, "sf0.001")
    names = ("score", "lang_pred", "row_number", "spans", "_text_hash", "text_id")
    docs = spark.read.parquet(f"{data}/documents.parquet").withColumns({n: F.concat(F.lit(f"{n} "), "doc_id") for n in names})
    for name, stage in STAGES[:-1]:
        found = stage(spark, docs, data)
        assert found.columns == docs.columns, name
        rows = found.select("doc_id", *names).collect()
        assert rows and all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names), name


def test_whole_run_leaves_one_table(spark, data_root):
    data, root = os.path.join(data_root, "sf0.001"), shared_root(spark)
    folder = Path(root.removeprefix("file:")) / "rentscope"
    before = set(folder.glob("*"))
    batches = run(spark, data)
    assert batches.filter("n_tokens > 0 AND batch IS NULL").count() == 0 < batches.count()
    (left,) = set(folder.glob("*")) - before
    assert left.name.startswith("packing-")


def test_empty_tables_pass_all_stages(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet").limit(0)
    assert [stage(spark, docs, data).count() for _, stage in STAGES] == [0] * len(STAGES)
