"""What a load lost: raw cells against their cleaned values.

Each table is read once.  Its rows are counted per listing first, where rows of
a hot listing merge before the shuffle, and the listings of the snapshot join
the same grouping, so that orphans need no join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope import sql as _sql
from rentscope.functions import normalize_nulls
from rentscope.operators.cleaning import clean_calendar, clean_listings, clean_reviews, with_partition_keys

# Audited columns of each raw table, and those that cleaning renames.
AUDITED = {
    "listings": (
        "name", "host_name", "neighbourhood_cleansed", "property_type", "room_type", "accommodates", "price",
        "number_of_reviews", "review_scores_rating",
    ),
    "calendar": ("listing_id", "date", "available", "price", "adjusted_price", "minimum_nights", "maximum_nights"),
    "reviews": ("listing_id", "date", "reviewer_name", "comments"),
}
RENAMED = {("calendar", "date"): "calendar_date", ("reviews", "date"): "review_date"}
CLEANERS = {"listings": clean_listings, "calendar": clean_calendar, "reviews": clean_reviews}


def audit_table(dataset: str, raw: DataFrame, listings_raw: DataFrame) -> DataFrame:
    """The audit of one raw table, one row per city, snapshot and column."""
    columns = AUDITED[dataset]
    listing = "id" if dataset == "listings" else "listing_id"
    texts = {name for name, kind in raw.dtypes if kind == "string"}
    missing = {
        f"missing_{c}": (normalize_nulls(F.col(c)) if c in texts else F.col(c)).isNull() for c in columns
    }
    cleaned = CLEANERS[dataset](raw.select(*{listing, *columns, "source_file"}).withColumns(missing))
    counted = cleaned.select(
        "city",
        "snapshot_date",
        F.col(listing).alias("listing"),
        F.lit(1).alias("rows"),
        *(F.col(f"missing_{c}").cast("int").alias(f"missing_{c}") for c in columns),
        *(
            (~F.col(f"missing_{c}") & F.col(RENAMED.get((dataset, c), c)).isNull()).cast("int").alias(f"lost_{c}")
            for c in columns
        ),
    )
    if listing == "listing_id":
        known = with_partition_keys(listings_raw.select(F.col("id").alias("listing"), "source_file"))
        present = known.select("city", "snapshot_date", "listing", F.lit(True).alias("present"))
        counted = counted.unionByName(present, allowMissingColumns=True)
    else:
        counted = counted.withColumn("present", F.lit(True))
    sums = [c for c in counted.columns if c.startswith(("missing_", "lost_"))]
    per_listing = counted.groupBy("city", "snapshot_date", "listing").agg(
        F.sum("rows").alias("rows"), F.max("present").alias("present"), *(F.sum(c).alias(c) for c in sums)
    )
    totals = (
        per_listing.groupBy("city", "snapshot_date")
        .agg(
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("present").isNull(), F.col("rows"))), F.lit(0)).alias("orphans"),
            *(F.sum(c).alias(c) for c in sums),
        )
        .filter("rows > 0")
    )
    per_column = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"missing_{c}").alias("missing"),
            F.col(f"lost_{c}").alias("lost"),
            (F.col("orphans") if c == "listing_id" else F.lit(None).cast("bigint")).alias("orphans"),
        )
        for c in columns
    ]
    return totals.select("city", "snapshot_date", "rows", F.inline(F.array(*per_column))).select(
        F.lit(dataset).alias("dataset"), "city", "snapshot_date", "column_name", "rows", "missing", "lost", "orphans"
    )


def load_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Per dataset, city, snapshot and column: rows, missing cells and lost values.

    A cell is missing if the raw file leaves it empty or spells a missing value,
    and lost if it holds anything else but cleaning gives NULL.  ``orphans`` are
    the rows whose listing the same snapshot's listings lack.
    """
    return reduce(DataFrame.unionByName, (audit_table(name, df, raw["listings"]) for name, df in raw.items()))


_CLEAN = {
    "name": _sql.clean_text, "host_name": _sql.clean_text, "neighbourhood_cleansed": _sql.clean_text,
    "property_type": _sql.clean_text, "room_type": _sql.clean_text, "reviewer_name": _sql.clean_text,
    "comments": _sql.clean_text, "price": lambda c: _sql.price(_sql.nn(c)),
    "adjusted_price": lambda c: _sql.price(_sql.nn(c)), "date": lambda c: _sql.as_date(_sql.nn(c)),
    "available": lambda c: _sql.availability(_sql.nn(c)), "listing_id": str,
    "review_scores_rating": lambda c: _sql.as_double(_sql.nn(c)),
}


def _audited(dataset: str, column: str) -> str:
    cell = column if column == "listing_id" else _sql.nn(column)
    value = _CLEAN.get(column, lambda c: _sql.as_int(_sql.nn(c)))(column)
    orphans = "CAST(NULL AS BIGINT)"
    if column == "listing_id":
        orphans = (
            "count(*) FILTER (WHERE (listing_id, regexp_extract(source_file, '^.*_[0-9-]{10}_')) NOT IN "
            "(SELECT (id, regexp_extract(source_file, '^.*_[0-9-]{10}_')) FROM listings_raw))"
        )
    return (
        f"SELECT '{dataset}' AS dataset, {_sql.city('source_file')} AS city, {_sql.snapshot('source_file')} AS snapshot_date, "
        f"'{column}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {cell} IS NULL) AS missing, "
        f"count(*) FILTER (WHERE {cell} IS NOT NULL AND {value} IS NULL) AS lost, {orphans} AS orphans "
        f"FROM {dataset}_raw GROUP BY ALL"
    )


LOAD_AUDIT_SQL = " UNION ALL ".join(_audited(d, c) for d, columns in AUDITED.items() for c in columns)
