"""Readers for the raw rental tables as landed in a data directory.

A data directory holds one parquet dataset per table: ``listings_raw``,
``calendar_raw``, ``reviews_raw`` (every field text except integer ids, plus
``source_file``), ``scrape_manifest`` and ``landing_files`` (a binary file
listing of newly landed files).  Reads are lazy, so column pruning and
filters reach the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("listings_raw", "calendar_raw", "reviews_raw", "scrape_manifest", "landing_files")

# Well-spread columns to redistribute a table on.  Hash partitioning needs no
# sort, unlike round-robin (which sorts each partition to stay deterministic
# on retry), and these keys spread even the hottest listing's rows.
SPREAD_KEYS = {
    "listings_raw": ("id", "source_file"),
    "calendar_raw": ("listing_id", "date"),
    "reviews_raw": ("id", "source_file"),
}


def read_table(spark: SparkSession, data_dir: str, name: str, *, spread: int | None = None) -> DataFrame:
    """The parquet table ``name`` under ``data_dir``.

    ``spread`` redistributes the rows over that many partitions on
    ``SPREAD_KEYS``, for tables that lie in a few large row groups.  By default
    the scan's own splits are kept.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if spread:
        return df.repartition(spread, *(k for k in SPREAD_KEYS.get(name, ()) if k in df.columns))
    return df
