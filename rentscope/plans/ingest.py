"""Ingestion of a newly landed snapshot: file checks, CSV scans and curation.

The landing area holds one file per city, snapshot and dataset, plus dirt:
retried copies, a plain CSV among gzip files, truncated or mislabelled
archives, files of no dataset, an upper-case name, column orders that differ
per city, invalid UTF-8 bytes and records split at literal quotes.  These
jobs report on every file and load the good ones into cleaned, typed tables
partitioned by city and snapshot date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope import schemas
from rentscope.functions import partition_keys, route_dataset
from rentscope.sources import landing as lf

REQUIRED_FILES = ("listings.csv.gz", "calendar.csv.gz", "reviews.csv.gz")


def landing_file_decode(landing: DataFrame, spread: int | None = None) -> DataFrame:
    """Readability and decompressed size of every landed file; ``spread``
    repartitions the listing first so files decode in parallel."""
    return lf.decode_files(landing.repartition(spread, "path") if spread else landing)


def _routed(landing: DataFrame, dataset: str) -> DataFrame:
    """The landed files of one dataset, chosen by name before any is read."""
    return landing.filter(route_dataset(F.col("file_name")) == dataset)


def header_check(landing: DataFrame, spread: int | None = None) -> DataFrame:
    """Header of each readable dataset file against its expected columns.

    An empty file has no header: every expected column is missing."""
    files = (
        lf.file_facts(landing.repartition(spread, "path") if spread else landing)
        .filter(F.col("readable") & (F.col("dataset") != "other"))
        .select("path", "dataset")
    )
    named = landing.filter(route_dataset(F.col("file_name")) != "other")
    headers = lf.landed_headers(named, spread).select("path", "header")
    expected = F.lit(None).cast("array<string>")
    for name, cols in schemas.EXPECTED_HEADERS.items():
        expected = F.when(F.col("dataset") == name, F.array(*[F.lit(c) for c in cols])).otherwise(expected)
    checked = files.join(headers, "path", "left").select(
        "path",
        "dataset",
        F.coalesce("header", F.array().cast("array<string>")).alias("header"),
        expected.alias("expected"),
    )
    return checked.select(
        "path",
        "dataset",
        F.array_sort(F.array_except("expected", "header")).alias("missing"),
        F.array_sort(F.array_except("header", "expected")).alias("extra"),
        (F.col("header") == F.col("expected")).alias("same_order"),
    )


def _scan(landing: DataFrame, dataset: str, spread: int | None, *, rejoin: bool) -> DataFrame:
    records = lf.landed_records(_routed(landing, dataset), spread)
    return lf.repaired_records(records, rejoin=rejoin)


def csv_scan(landing: DataFrame, spread: int | None = None) -> DataFrame:
    """Landed calendar records bound by header name, as text."""
    rows = _scan(landing, "calendar", spread, rejoin=False)
    return rows.select("path", *lf.bind_columns(rows, schemas.CALENDAR_COLUMNS))


def tolerant_csv_scan(landing: DataFrame, spread: int | None = None) -> DataFrame:
    """Landed reviews records bound by header name, invalid bytes dropped."""
    rows = _scan(landing, "reviews", spread, rejoin=False)
    return rows.select("path", *lf.bind_columns(rows, schemas.REVIEWS_COLUMNS))


def rejoin_split_fields(landing: DataFrame, spread: int | None = None) -> DataFrame:
    """Landed listings records wider than their header, before and after the
    split-field repair, with the repaired name."""
    rows = _scan(landing, "listings", spread, rejoin=True)
    wide = rows.filter(F.col("width_before") > F.col("header_width"))
    return wide.select(
        "path",
        "record_no",
        F.col("width_before").cast("int").alias("width_before"),
        F.col("width_after").cast("int").alias("width_after"),
        *lf.bind_columns(wide, ("name",)),
    )


def fit_row_width(landing: DataFrame, spread: int | None = None) -> DataFrame:
    """Landed listings records padded or truncated to their header width."""
    rows = _scan(landing, "listings", spread, rejoin=True)
    off = rows.filter(F.col("width_after") != F.col("header_width"))
    return off.select(
        "path",
        "record_no",
        F.col("width_after").cast("int").alias("width"),
        F.when(F.col("width_after") < F.col("header_width"), F.lit("padded"))
        .otherwise(F.lit("truncated"))
        .alias("action"),
    )


def file_status(landing: DataFrame, spread: int | None = None) -> DataFrame:
    """Per landed file: dataset, city, snapshot date, readability and status
    (see ``with_status``).  ``spread`` repartitions the listing first so
    files decode in parallel."""
    return with_status(lf.file_facts(landing.repartition(spread, "path") if spread else landing))


def with_status(facts: DataFrame) -> DataFrame:
    """Add each file's ``status``: ``ignored``, ``unreadable``, ``superseded``
    or ``loaded``.  Among readable copies of one file name the latest
    modification loads."""
    latest = Window.partitionBy("file_name")
    newest_readable = F.max(
        F.when(F.col("readable"), F.struct("modification_time", F.col("path")))
    ).over(latest)
    status = (
        F.when(F.col("dataset") == "other", F.lit("ignored"))
        .when(~F.col("readable"), F.lit("unreadable"))
        .when(
            newest_readable != F.struct(F.col("modification_time"), F.col("path")),
            F.lit("superseded"),
        )
        .otherwise(F.lit("loaded"))
    )
    return facts.withColumn("status", status)


def landed_listings_scan(landing: DataFrame, spread: int | None = None) -> DataFrame:
    """Landed listings of the current copies, repaired and bound by header
    name into raw text columns ready for cleaning."""
    loaded = file_status(landing).filter(F.col("status") == "loaded").select("path")
    current = landing.join(loaded, "path", "left_semi")
    rows = _scan(current, "listings", spread, rejoin=True)
    city, snapshot = partition_keys(F.col("file_name"))
    return rows.select(
        "path",
        city.alias("city"),
        snapshot.alias("snapshot_date"),
        *lf.bind_columns(rows, schemas.LISTINGS_COLUMNS),
    )


def manifest_scan(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Expected files of each city's newest listed snapshot against the
    landed files: landed or missing, which copy, and how many copies."""
    listed = manifest.filter(
        F.col("city").isNotNull() & F.col("base_url").isNotNull() & (F.col("base_url") != "")
    )
    newest = listed.groupBy("city").agg(F.max("snapshot").alias("snapshot"))
    expected = (
        listed.join(newest, ["city", "snapshot"])
        .select("snapshot", "city", F.explode("files").alias("file"))
        .distinct()
        .withColumn("file_name", F.concat_ws("_", "city", "snapshot", "file"))
    )
    copies = landing.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("int").alias("copies"),
        F.min_by("path", F.struct(-F.unix_micros("modification_time"), F.col("path"))).alias("best"),
    )
    best_path = F.col("best")
    return expected.join(copies, "file_name", "left").select(
        "snapshot",
        "city",
        "file",
        F.when(F.col("copies") > 0, F.lit("landed")).otherwise(F.lit("missing")).alias("status"),
        best_path.alias("path"),
        F.coalesce("copies", F.lit(0)).cast("int").alias("copies"),
    )


MANIFEST_SCAN_SQL = """
WITH m AS (SELECT * FROM scrape_manifest WHERE city IS NOT NULL AND base_url IS NOT NULL AND base_url <> ''),
n AS (SELECT city, max(snapshot) AS snapshot FROM m GROUP BY city),
e AS (SELECT DISTINCT m.snapshot, m.city, unnest(m.files) AS file FROM m JOIN n ON m.city = n.city AND m.snapshot = n.snapshot)
SELECT e.snapshot, e.city, e.file,
       CASE WHEN count(l.path) > 0 THEN 'landed' ELSE 'missing' END AS status,
       first(l.path ORDER BY l.modification_time DESC, l.path) AS path,
       CAST(count(l.path) AS INTEGER) AS copies
FROM e LEFT JOIN landing_files l ON l.file_name = e.city || '_' || e.snapshot || '_' || e.file
GROUP BY e.snapshot, e.city, e.file"""
