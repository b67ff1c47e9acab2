"""Batch flows: publishing partitioned tables, re-running one snapshot,
curating a landed snapshot and the whole raw-to-reports run.

Every flow writes under a caller-given ``warehouse`` folder (on a cluster, a
shared file system or object store): one Parquet folder per table,
partitioned by ``city`` and ``snapshot_date``, with dynamic partition
overwrite so that a load replaces only what it writes.  Tables are declared
in the catalog as external tables over those folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import schemas
from rentscope import sql as _sql
from rentscope.operators.cleaning import clean_calendar, clean_listings, clean_reviews, keys_by_file
from rentscope.operators.rollup import listing_price_rollup
from rentscope.plans import ingest, market
from rentscope.functions import partition_keys, route_dataset
from rentscope.sources import landing as lf
from rentscope.sources import tables

TABLES = ("listings", "calendar", "reviews")
CLEANERS = {
    "listings": clean_listings,
    "calendar": clean_calendar,
    "reviews": clean_reviews,
}


def table_location(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def write_clean_tables(raw: dict[str, DataFrame], warehouse: str) -> dict[str, DataFrame]:
    """Clean each raw table and write it partitioned by city and snapshot
    date; returns the cleaned frames that were written."""
    cleaned = {}
    for name, df in raw.items():
        cleaned[name] = keys_by_file(CLEANERS[name](df))
        tables.write_partitioned(cleaned[name], table_location(warehouse, name))
    return cleaned


def declare_tables(
    spark: SparkSession,
    warehouse: str,
    database: str,
    schemas_by_table: dict[str, object],
    *,
    reset: bool = False,
) -> dict[str, str]:
    """Create the database and external tables if absent (dropping the
    database first when ``reset``; files survive).  Returns qualified names."""
    if reset:
        tables.reset_database(spark, database)
    tables.ensure_database(spark, database, f"{warehouse.rstrip('/')}/_catalog/{database}.db")
    return {
        name: tables.register_table(
            spark, database, name, schema, table_location(warehouse, name)
        )
        for name, schema in schemas_by_table.items()
    }


def partition_counts(spark: SparkSession, qualified: dict[str, str]) -> DataFrame:
    """Rows per table and partition, read back through the catalog."""
    parts = [
        spark.table(q)
        .groupBy("city", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "city", "snapshot_date", "rows")
        for name, q in qualified.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_partitioned_tables(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    warehouse: str,
    database: str = "rentals",
    *,
    reset: bool = False,
) -> DataFrame:
    """Clean the raw tables, store them partitioned, declare them in the
    catalog and discover their partitions; report rows per partition."""
    cleaned = write_clean_tables(raw, warehouse)
    qualified = declare_tables(
        spark, warehouse, database, {n: df.schema for n, df in cleaned.items()}, reset=reset
    )
    for q in qualified.values():
        tables.recover_partitions(spark, q)
    return partition_counts(spark, qualified)


def recover_partitions_report(
    spark: SparkSession, raw: dict[str, DataFrame], warehouse: str, database: str = "rentals"
) -> DataFrame:
    """Write the cleaned tables first, then declare them and discover their
    partitions: rows visible before and after discovery, and partitions."""
    cleaned = write_clean_tables(raw, warehouse)
    qualified = declare_tables(spark, warehouse, database, {n: df.schema for n, df in cleaned.items()})
    before = {n: spark.table(q).count() for n, q in qualified.items()}
    rows = []
    for name, q in qualified.items():
        tables.recover_partitions(spark, q)
        stats = spark.table(q).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("city", "snapshot_date").alias("partitions"),
        ).first()
        rows.append((name, before[name], stats["rows"], stats["partitions"]))
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, partitions bigint"
    )


def files_of(raw: DataFrame, city: str) -> DataFrame:
    """``source_file, snapshot_date`` of each file of ``city``; every name is parsed once.

    Both keys also depend on the number of rows: conditions on names alone would
    be checked before they are grouped, for every row."""
    files = raw.groupBy("source_file").agg(F.count("*").alias("rows"))
    c, s = (F.when(F.col("rows") > 0, key) for key in partition_keys(F.col("source_file")))
    return files.filter(c == city).select("source_file", s.alias("snapshot_date"))


def snapshot_rows(raw: DataFrame, city: str, snapshot_date) -> DataFrame:
    """The raw rows of one city's snapshot, found by the names of its files."""
    files = files_of(raw, city).filter(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    return raw.join(F.broadcast(files.select("source_file")), "source_file", "left_semi")


def newest_snapshot(raw: dict[str, DataFrame], city: str) -> object:
    """The newest snapshot date of ``city`` among the file names of all raw tables."""
    listings, calendar, reviews = (files_of(raw[name], city) for name in TABLES)
    return listings.unionByName(calendar).unionByName(reviews).agg(F.max("snapshot_date")).first()[0]


def rerun_snapshot(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    warehouse: str,
    city: str,
    snapshot_date=None,
    database: str = "rentals",
) -> DataFrame:
    """Publish all tables, then load one city snapshot again from its raw
    rows, replacing only that partition; report rows per partition."""
    if snapshot_date is None:
        snapshot_date = newest_snapshot(raw, city)
    publish_partitioned_tables(spark, raw, warehouse, database)
    for name, df in raw.items():
        part = snapshot_rows(df, city, snapshot_date)
        tables.write_partitioned(CLEANERS[name](part), table_location(warehouse, name))
    qualified = {n: f"`{database}`.`{n}`" for n in raw}
    for q in qualified.values():
        tables.recover_partitions(spark, q)
    return partition_counts(spark, qualified)


def snapshot_filtered_scan(
    spark: SparkSession, calendar_raw: DataFrame, warehouse: str, city: str, snapshot_date=None
) -> DataFrame:
    """Store the cleaned calendar partitioned, then read back one city and
    snapshot only (default: the city's earliest snapshot)."""
    cleaned = clean_calendar(calendar_raw)
    location = table_location(warehouse, "calendar")
    tables.write_partitioned(cleaned, location)
    if snapshot_date is None:
        snapshot_date = (
            cleaned.filter(F.col("city") == city).agg(F.min("snapshot_date")).first()[0]
        )
    stored = spark.read.schema(cleaned.schema).parquet(location)
    from rentscope.operators.cleaning import CLEAN_CALENDAR_COLUMNS

    if snapshot_date is None:
        return stored.select(*CLEAN_CALENDAR_COLUMNS).limit(0)
    return tables.partition_scan(stored, city, snapshot_date).select(*CLEAN_CALENDAR_COLUMNS)


def quoted_csv_export(spark: SparkSession, reviews_raw: DataFrame, location: str) -> DataFrame:
    """Write cleaned reviews as quoted CSV and return the rows read back."""
    cleaned = clean_reviews(reviews_raw).select(
        "listing_id", "id", "review_date", "reviewer_id", "reviewer_name", "comments"
    )
    tables.write_quoted_csv(cleaned, location)
    return tables.read_quoted_csv(spark, location, cleaned.schema)


def _missing_files(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Required files of each city's newest snapshot with no landed file of that
    city, snapshot and dataset.

    The newest snapshot is the latest that the manifest or a landed file names;
    files are expected only if the manifest lists that snapshot for the city."""
    listed = manifest.select("city", F.col("snapshot").try_cast("date").alias("snapshot_date")).dropna()
    known = listed.unionByName(landed.select("city", "snapshot_date"))
    newest = known.groupBy("city").agg(F.max("snapshot_date").alias("snapshot_date"))
    required = F.array(*[F.lit(f) for f in ingest.REQUIRED_FILES])
    expected = (
        newest.join(listed, ["city", "snapshot_date"], "left_semi")
        .withColumn("file", F.explode(required))
        .withColumn("dataset", route_dataset(F.col("file")))
    )
    present = landed.select("city", "snapshot_date", "dataset").distinct()
    return expected.join(present, ["city", "snapshot_date", "dataset"], "left_anti").select(
        F.lit(None).cast("string").alias("path"),
        "dataset",
        "city",
        "snapshot_date",
        F.lit("missing").alias("status"),
        F.lit(0).cast("bigint").alias("rows"),
    )


def report_files(status: DataFrame, counts: DataFrame) -> DataFrame:
    """Landed files with their status and the rows loaded from each (0 unless loaded)."""
    rows = F.when(F.col("status") == "loaded", F.col("rows"))
    return status.join(counts, "file_name", "left").select(
        "path", "dataset", "city", "snapshot_date", "status", F.coalesce(rows, F.lit(0)).cast("bigint").alias("rows")
    )


def landed_raw(current: DataFrame, dataset: str, spread: int | None) -> DataFrame:
    """Raw text rows of the loaded files of one dataset, bound by header
    name, with ``source_file`` set to the landed file name."""
    files = current.filter(route_dataset(F.col("file_name")) == dataset)
    records = lf.repaired_records(
        lf.landed_records(files, spread, checked=True), rejoin=dataset == "listings"
    )
    columns = schemas.EXPECTED_HEADERS[dataset]
    return records.select(*lf.bind_columns(records, columns), F.col("file_name").alias("source_file"))


def load_files(
    landing: DataFrame,
    loaded: DataFrame,
    dataset: str,
    location: str,
    parsed: str,
    partitions: tuple[str, ...] = tables.PARTITIONS,
    spread: int | None = None,
) -> DataFrame:
    """Replace one dataset's partitions at ``location`` by the rows of the
    ``loaded`` files (of ``landing``); returns ``file_name, rows`` for each.

    Records are tokenized once and kept at ``parsed``, where they are counted
    and cleaned from.  A file with only its header empties its partition.
    """
    spark = landing.sparkSession
    raw = landed_raw(landing.join(loaded.select("path"), "path", "left_semi"), dataset, spread)
    raw.write.mode("overwrite").parquet(parsed)
    records = spark.read.schema(raw.schema).parquet(parsed)
    cleaned = CLEANERS[dataset](records)
    tables.write_partitioned(cleaned, location, partitions)
    files = loaded.filter(F.col("dataset") == dataset).select(
        F.col("file_name").alias("source_file"), "city", "snapshot_date"
    )
    counts = (
        files.distinct()
        .join(records.groupBy("source_file").agg(F.count("*").alias("rows")), "source_file", "left")
        .fillna(0, "rows")
    )
    without_rows = counts.groupBy(*partitions).agg(F.sum("rows").alias("rows")).filter("rows = 0")
    tables.write_empty_partitions(without_rows, cleaned.schema, location, partitions)
    return counts.select(F.col("source_file").alias("file_name"), "rows")


def curate_batch(
    spark: SparkSession,
    landing: DataFrame,
    manifest: DataFrame,
    warehouse: str,
    *,
    spread: int | None = None,
) -> DataFrame:
    """Load every landed file of the newest snapshot into the cleaned tables
    and report each file (and each expected file that never landed).

    Broken, foreign and superseded files write nothing.  Each loaded file is
    tokenized once, in parallel across files, and only the partitions of this
    batch are replaced.  The report is stored as a table under
    ``{warehouse}/curate_report`` and returned from there.
    """
    base = warehouse.rstrip("/")
    ingest.file_status(landing, spread).write.mode("overwrite").parquet(f"{base}/_landed_files")
    status = spark.read.parquet(f"{base}/_landed_files")
    loaded = status.filter(F.col("status") == "loaded")
    listings, calendar, reviews = (
        load_files(
            landing, loaded, name, table_location(warehouse, name), f"{base}/_landed_records/{name}", spread=spread
        )
        for name in TABLES
    )
    counts = listings.unionByName(calendar).unionByName(reviews)
    report = report_files(status, counts).unionByName(_missing_files(manifest, status))
    report_location = f"{base}/curate_report"
    report.write.mode("overwrite").parquet(report_location)
    return spark.read.parquet(report_location)


# The market analyses and the stored tables each of them reads.
ANALYSES = {
    "price_by_room_and_neighbourhood": (market.price_by_room_and_neighbourhood, ("listings", "calendar")),
    "daily_availability": (market.daily_availability, ("calendar",)),
    "most_reviewed_listings": (market.most_reviewed_listings, ("listings", "calendar", "reviews")),
    "top_reviewers": (market.top_reviewers, ("reviews",)),
    "property_mix": (market.property_mix, ("listings",)),
    "price_by_capacity": (market.price_by_capacity, ("listings", "calendar")),
    "least_reviewed_listings": (market.least_reviewed_listings, ("listings", "calendar")),
    "multi_listing_hosts": (market.multi_listing_hosts, ("listings", "calendar")),
    "market_overview": (market.market_overview, ("listings", "calendar")),
    "priciest_neighbourhoods": (market.priciest_neighbourhoods, ("listings", "calendar")),
    "monthly_reviews": (market.monthly_reviews, ("reviews",)),
}


def stored_analysis(
    spark: SparkSession,
    name: str,
    database: str = "rentals",
    *,
    city: str | None = None,
    snapshot_date=None,
    prices: DataFrame | None = None,
) -> DataFrame:
    """One of ``ANALYSES`` over the published tables of ``database``; with a
    city or snapshot date, only their partitions are read.

    ``prices`` is the ``listing_price_rollup`` of the same calendar rows, if it
    is there already; analyses that need prices per listing then start from it."""
    analysis, needed = ANALYSES[name]
    stored = []
    for table in needed:
        if prices is not None and table == "calendar" and "listings" in needed:
            stored.append(prices)
            continue
        rows = spark.table(f"`{database}`.`{table}`")
        if city is not None:
            rows = rows.filter(F.col("city") == city)
        if snapshot_date is not None:
            rows = rows.filter(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
        stored.append(rows)
    return analysis(*stored)


def raw_to_reports(
    spark: SparkSession,
    history: dict[str, DataFrame],
    landing: DataFrame,
    manifest: DataFrame,
    warehouse: str,
    database: str = "rentals",
    *,
    spread: int | None = None,
) -> DataFrame:
    """The whole flow in one application.

    Past snapshots (raw tables) are cleaned and stored, the newest landed
    snapshot is curated into the same tables, the tables are declared in the
    catalog and their partitions discovered, and the eleven market analyses
    run over the catalog tables.  Seven of them read prices per listing, to
    which the calendar is reduced once.  Each analysis is stored under
    ``{warehouse}/reports/{name}``; the result lists every report with its
    row count, followed by the curation report's status counts.
    """
    cleaned = write_clean_tables(history, warehouse)
    files = curate_batch(spark, landing, manifest, warehouse, spread=spread)
    qualified = declare_tables(spark, warehouse, database, {n: df.schema for n, df in cleaned.items()})
    for q in qualified.values():
        tables.recover_partitions(spark, q)
    priced = f"{warehouse.rstrip('/')}/_listing_prices"
    listing_price_rollup(spark.table(qualified["calendar"])).write.mode("overwrite").parquet(priced)
    prices = spark.read.parquet(priced)
    summary = []
    for name in ANALYSES:
        location = f"{warehouse.rstrip('/')}/reports/{name}"
        stored_analysis(spark, name, database, prices=prices).write.mode("overwrite").parquet(location)
        summary.append(
            spark.read.parquet(location).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit("report").alias("kind"), F.lit(name).alias("name"), "rows"
            )
        )
    summary.append(
        files.groupBy("status").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("landed_files").alias("kind"), F.col("status").alias("name"), "rows"
        )
    )
    out = summary[0]
    for part in summary[1:]:
        out = out.unionByName(part)
    return out


# DuckDB statements of the results the flows must read back.


_PARTITION_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {_sql.city('source_file')} AS city, "
    f"{_sql.snapshot('source_file')} AS snapshot_date, count(*) AS rows FROM {name}_raw GROUP BY ALL"
    for name in TABLES
)

PUBLISH_PARTITIONED_TABLES_SQL = _PARTITION_ROWS
RERUN_SNAPSHOT_SQL = _PARTITION_ROWS

RECOVER_PARTITIONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(0 AS BIGINT) AS rows_before, count(*) AS rows_after, "
    f"count(DISTINCT source_file) AS partitions FROM {name}_raw"
    for name in TABLES
)

SNAPSHOT_FILTERED_SCAN_SQL = f"""
WITH c AS ({_sql.CLEAN_CALENDAR})
SELECT listing_id, calendar_date, available, price, adjusted_price, minimum_nights, maximum_nights,
       city, snapshot_date
FROM c WHERE city = 'vila_marisol'
  AND snapshot_date = (SELECT min(snapshot_date) FROM c WHERE city = 'vila_marisol')"""

QUOTED_CSV_EXPORT_SQL = f"""
SELECT listing_id, id, review_date, reviewer_id, reviewer_name, comments FROM ({_sql.CLEAN_REVIEWS})"""
