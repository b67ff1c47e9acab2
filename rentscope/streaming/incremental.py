"""Incremental versions of the reports, as Structured Streaming queries.

Each ``start_*`` function reads a folder of raw Parquet files as they
arrive, keeps its progress in ``checkpoint`` (so a stopped query resumes where
it stopped) and maintains a result under ``sink``; the matching ``read_*``
function returns the result.  Sinks are written from ``foreachBatch`` keyed
by the micro-batch id, so a batch replayed after a failure rewrites exactly
what it wrote before: nothing is counted twice or lost across restarts.

Reviews and current listings keep one row per id and batch, and a reader merges
them.  A batch therefore costs what it brings, however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rentscope.functions import mean_half_up
from rentscope.operators.cleaning import clean_calendar, clean_listings, clean_reviews
from rentscope.plans import history

# One batch in so many also takes in all earlier ones, to keep reads short.
COMPACT_EVERY = 50


def _reader(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(
    stream: DataFrame,
    write,
    checkpoint: str,
    mode: str,
    available_now: bool,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``stream`` into ``write``.  ``state_partitions`` sets the number of
    state-store partitions of a new query (a restarted query keeps the
    number recorded in its checkpoint); the session setting is restored."""
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if not state_partitions:
        return writer.start()
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


# Daily availability.

def start_daily_availability(
    spark: SparkSession,
    source: str,
    schema: StructType,
    checkpoint: str,
    sink: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep calendar rows and available rows per calendar date up to date.

    The per-date counts live in the streaming state store; every batch
    writes the complete (small, one row per date) table to ``sink``.
    """
    calendar = clean_calendar(_reader(spark, source, schema, files_per_batch))
    counts = (
        calendar.filter(F.col("calendar_date").isNotNull())
        .groupBy("calendar_date")
        .agg(
            F.count(F.lit(1)).alias("total_listings"),
            F.count_if(F.col("available")).alias("available_listings"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return _start(counts, write, checkpoint, "complete", available_now, state_partitions)


def read_daily_availability(spark: SparkSession, sink: str) -> DataFrame:
    """The maintained daily availability, every date."""
    counts = spark.read.parquet(sink)
    return counts.select(
        "calendar_date",
        "total_listings",
        "available_listings",
        mean_half_up(F.col("available_listings") * 100, F.col("total_listings"), scale=0).alias(
            "pct_available"
        ),
    )


# One row per id, merged over batches.

def _batches(spark: SparkSession, base: str) -> list[int]:
    """The batches stored completely under ``base``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("batch_id=") and fs.exists(done):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _compacts(batch_id: int) -> bool:
    return (batch_id + 1) % COMPACT_EVERY == 0


def _rows(spark: SparkSession, base: str, batches: list[int]) -> DataFrame:
    """The rows of ``batches`` from the last one on that takes in all before it."""
    first = max((b for b in batches if _compacts(b)), default=0)
    return spark.read.parquet(*(f"{base}/batch_id={b}" for b in batches if b >= first))


def _merging_writer(
    spark: SparkSession, base: str, prepare: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Write each batch as one row per id.  ``merge`` gives the same result
    in whatever order and however often it meets a row."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch)
        if _compacts(batch_id) and (earlier := [b for b in _batches(spark, base) if b < batch_id]):
            rows = _rows(spark, base, earlier).unionByName(rows)
        merge(rows).write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")

    return write


def _merged(spark: SparkSession, base: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    batches = _batches(spark, base)
    if not batches:
        raise ValueError(f"no complete batch under {base}")
    return merge(_rows(spark, base, batches))


# Monthly distinct reviews.

def _earliest_copies(copies: DataFrame) -> DataFrame:
    """One row per review id: its copy in the earliest snapshot (ties: smallest source file)."""
    first = F.min(F.struct("snapshot_date", "source_file", "listing_id", "review_date")).alias("first")
    return copies.groupBy("id").agg(first).select("id", "first.*")


def _review_copies(raw: DataFrame) -> DataFrame:
    return (
        clean_reviews(raw)
        .filter(F.col("id").isNotNull())
        .select("id", "snapshot_date", "source_file", "listing_id", "review_date")
    )


def start_monthly_reviews(
    spark: SparkSession,
    source: str,
    schema: StructType,
    checkpoint: str,
    sink: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the earliest copy of every review that arrives, in any order."""
    write = _merging_writer(spark, sink, _review_copies, _earliest_copies)
    return _start(_reader(spark, source, schema, files_per_batch), write, checkpoint, "append", available_now)


def read_monthly_reviews(spark: SparkSession, sink: str) -> DataFrame:
    """Distinct reviews per month of their review date, each counted once with
    the date of its copy in the earliest snapshot."""
    return (
        _merged(spark, sink, _earliest_copies)
        .filter(F.col("review_date").isNotNull())
        .groupBy(F.date_format("review_date", "yyyy-MM").alias("review_month"))
        .agg(F.count("*").alias("total_reviews"))
    )


# Current listings.

def start_listing_upsert(
    spark: SparkSession,
    source: str,
    schema: StructType,
    checkpoint: str,
    table: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Merge arriving listing rows into the current-state table.  An older
    snapshot that arrives late only lowers ``first_seen``."""

    def prepare(raw: DataFrame) -> DataFrame:
        return history.listing_states(clean_listings(raw))

    write = _merging_writer(spark, table, prepare, history.latest_states)
    return _start(_reader(spark, source, schema, files_per_batch), write, checkpoint, "append", available_now)


def read_listing_upsert(spark: SparkSession, table: str) -> DataFrame:
    """The current-state listings table with ``active``."""
    return history.with_active_flag(_merged(spark, table, history.latest_states))
