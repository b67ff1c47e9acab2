"""From raw documents to training batches, in five stages.

Each stage takes the session, the documents its predecessor kept and the data
folder, and returns a DataFrame; all but the last return the columns they got,
whatever their names.  ``run`` writes every stage's result as Parquet and reads it
for the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.contamination import drop_contaminated
from rentscope.llm.language import UNDETERMINED, has_letter, identify_language, learn_languages
from rentscope.llm.near_dup import near_duplicates
from rentscope.llm.packing import pack_documents
from rentscope.llm.queries import documents, vocabulary_path
from rentscope.llm.runtime import stored, temporary_tables
from rentscope.llm.secrets import redact_secrets
from rentscope.sources.storage import delete_folder, fresh_location

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# The columns that stages read or write.  All others travel through in one column.
OWN_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def keeping_columns(stage: Stage) -> Stage:
    """The stage with its documents' other columns out of reach, so that no name can clash."""

    @wraps(stage)
    def keeping(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in OWN_COLUMNS]
        if not others:
            return stage(spark, docs, data_dir)
        own = [c for c in docs.columns if c in OWN_COLUMNS]
        kept = stage(spark, docs.select(*own, F.struct(*others).alias("other_columns")), data_dir)
        return kept.select(*(kept["other_columns"][c].alias(c) if c in others else kept[c] for c in docs.columns))

    return keeping


@keeping_columns
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text has a language; without labels to learn from, those with a letter."""
    model = learn_languages(docs.select("text", "lang"))
    if not model.languages:
        return docs.filter(has_letter())
    return identify_language(docs, model).filter(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


@keeping_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, at a similarity of 0.8 or more.

    It is the row with the smallest id.  Ids may repeat or be null, so rows are
    grouped by numbers of their own, stored to stay the same in every pass.
    """
    rows = stored(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows.select(F.col("row_number").alias("doc_id"), "text"), percent=80)
    members = groups.select(F.col("doc_id").alias("row_number"), "component_id").join(
        rows.select("row_number", "doc_id", F.xxhash64("text").alias("text_hash")), "row_number"
    )
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "row_number")
    first = members.groupBy("component_id").agg(F.min_by("row_number", order).alias("row_number"))
    return rows.join(first.select("row_number"), "row_number", "left_semi").select(*docs.columns)


@keeping_columns
def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that don't quote the benchmark; null texts quote nothing, repeated rows stay or go together."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return drop_contaminated(docs, benchmark)


@keeping_columns
def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep all documents, with credentials struck out of their texts; null texts stay null, repeated rows stay."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal all documents into training batches; null and empty texts get none, repeated rows one each."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training batches of all documents in ``data_dir``."""
    docs, before = documents(spark, data_dir), None
    for name, stage in STAGES:
        location = fresh_location(spark, name)
        with temporary_tables(spark):
            stage(spark, docs, data_dir).write.parquet(location)
        docs = spark.read.parquet(location)
        if before:
            delete_folder(spark, before)
        before = location
    return docs
