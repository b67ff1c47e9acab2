"""Continuous ingestion of landed files.

Landed files (a binary file listing stored as Parquet rows) are read as a
stream in modification order.  For every micro-batch the job records each
file's facts (dataset, partition keys, readability) in a registry keyed by
batch id, loads the readable dataset files that no later readable copy
supersedes, and writes their cleaned rows.  Tables are partitioned by
``city``, ``snapshot_date`` and the landed ``source_file`` name, so a newer
copy of a file replaces exactly the rows of the copy it supersedes and a
replayed batch rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rentscope.plans.flows import TABLES, load_files, report_files
from rentscope.plans.ingest import with_status
from rentscope.sources import landing as lf

STREAM_PARTITIONS = ("city", "snapshot_date", "source_file")


def start_landing_ingest(
    spark: SparkSession,
    source: str,
    schema: StructType,
    checkpoint: str,
    warehouse: str,
    *,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest landed files from ``source`` as they arrive into cleaned tables
    under ``warehouse``, recording every file in ``{warehouse}/_registry``."""
    base = warehouse.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        lf.file_facts(batch).write.mode("overwrite").parquet(f"{base}/_registry/batch_id={batch_id}")
        registry = spark.read.parquet(f"{base}/_registry").filter(F.col("batch_id") <= batch_id)
        loaded = with_status(registry).filter((F.col("status") == "loaded") & (F.col("batch_id") == batch_id))
        listings, calendar, reviews = (
            load_files(
                batch, loaded, name, f"{base}/{name}", f"{base}/_landed_records/{name}-{batch_id}", STREAM_PARTITIONS
            )
            for name in TABLES
        )
        listings.unionByName(calendar).unionByName(reviews).write.mode("overwrite").parquet(
            f"{base}/_rows/batch_id={batch_id}"
        )

    files = spark.readStream.schema(schema)
    if files_per_batch:
        files = files.option("maxFilesPerTrigger", files_per_batch)
    stream = files.parquet(source)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landing_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per landed path: dataset, city, snapshot date, status and the rows
    loaded from it (0 unless loaded)."""
    base = warehouse.rstrip("/")
    status = with_status(spark.read.parquet(f"{base}/_registry"))
    # The batch that loaded a file name last holds the copy that counts.
    rows = spark.read.parquet(f"{base}/_rows").groupBy("file_name").agg(F.max_by("rows", "batch_id").alias("rows"))
    return report_files(status, rows)
