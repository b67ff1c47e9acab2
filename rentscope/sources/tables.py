"""Stored tables: partitioned writes, catalog registration, partition
discovery, partition-pruned scans and quoted CSV export.

Cleaned tables are stored as Parquet under ``{location}/city=…/snapshot_date=…``.
Writes use dynamic partition overwrite, so re-running a load replaces only
the partitions it writes.  Tables are declared as external tables over those
locations; files survive a dropped database, and partitions written outside
the catalog become visible after discovery.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTITIONS = ("city", "snapshot_date")


def write_partitioned(df: DataFrame, location: str, partitions: tuple[str, ...] = PARTITIONS) -> None:
    """Write ``df`` as Parquet partitioned by ``partitions``, replacing only
    the partitions present in ``df`` and leaving all others intact.

    Rows are gathered by partition first: a small partition becomes one file,
    and a large one is split over several tasks."""
    (
        df.hint("rebalance", *partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(location)
    )


def _folder_value(value: object) -> str:
    """A partition value as Spark spells it in folder names."""
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    return re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(value))


def write_empty_partitions(
    keys: DataFrame, schema: StructType, location: str, partitions: tuple[str, ...] = PARTITIONS
) -> None:
    """Replace the partitions listed in ``keys`` by partitions without rows.

    A dynamic overwrite leaves a partition alone when there are no new rows
    for it; this is for the few loads that bring none."""
    data = StructType([f for f in schema.fields if f.name not in partitions])
    for row in keys.select(*partitions).collect():
        folder = "/".join(f"{p}={_folder_value(row[p])}" for p in partitions)
        keys.sparkSession.createDataFrame([], data).write.mode("overwrite").parquet(f"{location}/{folder}")


def _ddl_columns(schema: StructType, partitions: tuple[str, ...]) -> str:
    data = [f for f in schema.fields if f.name not in partitions]
    parts = [schema[p] for p in partitions]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + parts)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def register_table(
    spark: SparkSession,
    database: str,
    name: str,
    schema: StructType,
    location: str,
    partitions: tuple[str, ...] = PARTITIONS,
) -> str:
    """Declare an external Parquet table partitioned by ``partitions`` over
    ``location`` unless it exists; returns its qualified name.  Existing
    partitions stay invisible until ``recover_partitions``."""
    qualified = f"`{database}`.`{name}`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified} ({_ddl_columns(schema, partitions)}) "
        f"USING parquet PARTITIONED BY ({', '.join(partitions)}) LOCATION '{location}'"
    )
    return qualified


def recover_partitions(spark: SparkSession, qualified: str) -> None:
    """Discover partition folders written outside the catalog."""
    spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")


def reset_database(spark: SparkSession, database: str) -> None:
    """Drop ``database`` and its tables; external table files remain."""
    spark.sql(f"DROP DATABASE IF EXISTS `{database}` CASCADE")


def partition_scan(table: DataFrame, city: str, snapshot_date) -> DataFrame:
    """Rows of one city and snapshot; the filters prune partitions, so no
    other partition's files are listed or read."""
    same_city = F.col("city") == F.lit(city)
    same_day = F.col("snapshot_date") == F.lit(snapshot_date).cast("date")
    return table.filter(same_city & same_day)


# NULL marker of the quoted CSV export.  With every field quoted, Spark
# writes NULL through the same quoting as any value, so NULL needs a marker
# distinct from the empty string.  A lone tab cannot come out of the text
# cleaner (it collapses and trims whitespace), nor from ids or dates.
NULL_MARKER = "\t"


def csv_options(null_marker: str = NULL_MARKER) -> dict[str, str]:
    """Writer and reader settings of the quoted CSV export (RFC 4180 quoting,
    whitespace kept, UTF-8, ISO dates)."""
    return {
        "header": "true",
        "quoteAll": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
        "nullValue": null_marker,
        "dateFormat": "yyyy-MM-dd",
    }


def write_quoted_csv(df: DataFrame, location: str, null_marker: str = NULL_MARKER) -> None:
    """Write headered UTF-8 CSV with every field quoted.  A NULL is written as
    ``null_marker``, which must not occur as a whole value of ``df``."""
    df.write.mode("overwrite").options(**csv_options(null_marker)).csv(location)


def read_quoted_csv(
    spark: SparkSession, location: str, schema: StructType, null_marker: str = NULL_MARKER
) -> DataFrame:
    """Read CSV written by ``write_quoted_csv`` back with ``schema``."""
    return spark.read.options(**csv_options(null_marker)).schema(schema).csv(location)
