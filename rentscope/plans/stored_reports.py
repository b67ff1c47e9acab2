"""All market analyses of every city and snapshot, from the stored tables.

Each analysis runs once for all cities and snapshots together, grouped by both,
so their number costs no extra passes.  A filter on city or snapshot date
prunes partitions before anything is read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from rentscope.operators.rollup import listing_price_rollup
from rentscope.plans.flows import ANALYSES, TABLES
from rentscope.sources.storage import fresh_location, scratch_folder
from rentscope.sources.tables import PARTITIONS


def _as_text(name: str, kind: DataType) -> Column:
    """A report field as text; measures have two decimals."""
    value = F.col(name)
    return (value.cast("decimal(38,2)") if isinstance(kind, DoubleType) else value).cast("string")


def _with_empty_groups(overview: DataFrame, partitions: DataFrame) -> DataFrame:
    """One summary row for every partition: counts are 0 where no listing has a priced day."""
    counts = [name for name, kind in overview.dtypes if kind == "bigint"]
    return partitions.join(overview, list(PARTITIONS), "left").fillna(0, counts).withColumn("position", F.lit(1))


def market_reports(
    spark: SparkSession, database: str = "rentals", *, city: str | None = None, snapshot_date: dt.date | None = None
) -> DataFrame:
    """``city, snapshot_date, report, position, fields``: every row of every analysis.

    Each of ``ANALYSES`` covers one city and snapshot of the tables published in
    ``database``.  ``position`` is the row's place in its report and ``fields``
    its columns as text.  The result is stored and returned from there.
    """

    def stored(table: str) -> DataFrame:
        rows = spark.table(f"`{database}`.`{table}`")
        if city is not None:
            rows = rows.filter(F.col("city") == city)
        return rows if snapshot_date is None else rows.filter(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))

    tables = {name: stored(name) for name in TABLES}
    partitions = reduce(DataFrame.union, (rows.select(*PARTITIONS).distinct() for rows in tables.values())).distinct()
    with scratch_folder(spark, "listing_prices") as location:
        # Seven analyses read prices per listing; the calendar is reduced to them once.
        listing_price_rollup(tables["calendar"], PARTITIONS).write.parquet(location)
        prices = spark.read.parquet(location)
        parts = []
        for name, (analysis, needed) in ANALYSES.items():
            by_price = "calendar" in needed and "listings" in needed
            report = analysis(*(prices if by_price and t == "calendar" else tables[t] for t in needed), per=PARTITIONS)
            if name == "market_overview":
                report = _with_empty_groups(report, partitions)
            fields = [_as_text(f.name, f.dataType) for f in report.schema if f.name not in (*PARTITIONS, "position")]
            parts.append(report.select(*PARTITIONS, F.lit(name).alias("report"), "position", F.array(*fields).alias("fields")))
        result = fresh_location(spark, "market_reports")
        reduce(DataFrame.unionByName, parts).write.parquet(result)
    return spark.read.parquet(result)
