"""One entry point per report: ``job(spark, data_dir) -> DataFrame``.

Each job reads the raw tables it needs from ``data_dir`` (see
``rentscope.sources.raw``), applies the cleaning jobs and returns the report
with its published columns.  Nothing is collected; the caller triggers it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import cleaning as clean_ops
from rentscope.plans import (
    activity,
    approx,
    audit,
    cleaning,
    comparables,
    flows,
    history,
    ingest,
    market,
    price_model,
    prices,
    relisting,
    stored_reports,
    timelines,
)
from rentscope.sources.raw import read_table
from rentscope.sources.storage import fresh_location, shared_root


# Listing columns the market analyses read; cleaning only these (plus the
# file name) keeps the plans small.
ANALYSIS_COLUMNS = (
    "id", "name", "host_id", "host_name", "neighbourhood_cleansed", "property_type", "room_type",
    "accommodates", "number_of_reviews", "review_scores_rating", "price", "source_file",
)


def listings(
    spark: SparkSession,
    data_dir: str,
    columns: tuple[str, ...] | None = ANALYSIS_COLUMNS,
) -> DataFrame:
    """Cleaned listings of every snapshot (``columns`` of them; all if None)."""
    raw = read_table(spark, data_dir, "listings_raw")
    if columns is not None:
        raw = raw.select(*columns)
    return clean_ops.clean_listings(raw)


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned calendar of every snapshot."""
    return clean_ops.clean_calendar(read_table(spark, data_dir, "calendar_raw"))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews of every snapshot."""
    return clean_ops.clean_reviews(read_table(spark, data_dir, "reviews_raw"))


def price_by_room_and_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_by_room_and_neighbourhood(listings(spark, data_dir), calendar(spark, data_dir))


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.daily_availability(calendar(spark, data_dir))


def most_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.most_reviewed_listings(
        listings(spark, data_dir), calendar(spark, data_dir), reviews(spark, data_dir)
    )


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_reviewers(reviews(spark, data_dir))


def property_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.property_mix(listings(spark, data_dir))


def price_by_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_by_capacity(listings(spark, data_dir), calendar(spark, data_dir))


def least_reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.least_reviewed_listings(listings(spark, data_dir), calendar(spark, data_dir))


def multi_listing_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.multi_listing_hosts(listings(spark, data_dir), calendar(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_overview(listings(spark, data_dir), calendar(spark, data_dir))


def priciest_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.priciest_neighbourhoods(listings(spark, data_dir), calendar(spark, data_dir))


def monthly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.monthly_reviews(reviews(spark, data_dir))


def most_reviewed_listings_true_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.most_reviewed_listings_true_count(
        listings(spark, data_dir), calendar(spark, data_dir), reviews(spark, data_dir)
    )


def listing_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.listing_price_rollup_report(calendar(spark, data_dir))


# Cleaning rules, one report per rule.

def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_text(read_table(spark, data_dir, "listings_raw"))


def parse_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_price(read_table(spark, data_dir, "calendar_raw"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_numeric(read_table(spark, data_dir, "listings_raw"))


def normalize_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_availability(read_table(spark, data_dir, "calendar_raw"))


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_date(read_table(spark, data_dir, "reviews_raw"))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_listings_report(read_table(spark, data_dir, "listings_raw"))


def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_calendar_report(read_table(spark, data_dir, "calendar_raw"))


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_reviews_report(read_table(spark, data_dir, "reviews_raw"))


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_nulls(read_table(spark, data_dir, "listings_raw"))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.strip_urls(read_table(spark, data_dir, "reviews_raw"))


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_whitespace(read_table(spark, data_dir, "reviews_raw"))


def double_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.double_quotes(read_table(spark, data_dir, "reviews_raw"))


def partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    names = (
        read_table(spark, data_dir, "listings_raw").select(F.col("source_file").alias("file_name"))
        .unionByName(read_table(spark, data_dir, "calendar_raw").select(F.col("source_file").alias("file_name")))
        .unionByName(read_table(spark, data_dir, "reviews_raw").select(F.col("source_file").alias("file_name")))
        .unionByName(read_table(spark, data_dir, "landing_files").select("file_name"))
    )
    return cleaning.partition_keys(names)


def route_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.route_dataset(read_table(spark, data_dir, "landing_files"))


# Snapshot history.

def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.listing_churn(listings(spark, data_dir))


def inferred_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.inferred_bookings(calendar(spark, data_dir))


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.upsert_current_listings(
        spark, listings(spark, data_dir), fresh_location(spark, "current_listings")
    )


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.distinct_reviews(reviews(spark, data_dir)).drop("city")


def late_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_reviews(reviews(spark, data_dir), listings(spark, data_dir))


def review_sentiment_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.review_sentiment_keywords(reviews(spark, data_dir), listings(spark, data_dir))


def host_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.host_churn(listings(spark, data_dir))


def occupancy_by_neighbourhood_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.occupancy_by_neighbourhood_month(listings(spark, data_dir), calendar(spark, data_dir))


def listing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.listing_activity(
        listings(spark, data_dir, ("id", "source_file")), calendar(spark, data_dir), reviews(spark, data_dir)
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.load_audit(_raw_tables(spark, data_dir))


def calendar_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.calendar_duplicates(read_table(spark, data_dir, "calendar_raw"))


def availability_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.availability_by_city_month(calendar(spark, data_dir))


def snapshot_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.snapshot_price_change(calendar(spark, data_dir))


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.host_portfolio(listings(spark, data_dir))


def neighbourhood_supply_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.neighbourhood_supply_by_snapshot(listings(spark, data_dir))


def snapshot_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.snapshot_market_overview(listings(spark, data_dir), calendar(spark, data_dir))


def city_snapshot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.city_snapshot_counts(
        read_table(spark, data_dir, "listings_raw"),
        read_table(spark, data_dir, "calendar_raw"),
        read_table(spark, data_dir, "reviews_raw"),
    )


# Landed files of the newest snapshot.

def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def _spread(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def landing_file_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.landing_file_decode(_landing(spark, data_dir), _spread(spark))


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.header_check(_landing(spark, data_dir), _spread(spark))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.csv_scan(_landing(spark, data_dir), _spread(spark))


def tolerant_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.tolerant_csv_scan(_landing(spark, data_dir), _spread(spark))


def rejoin_split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rejoin_split_fields(_landing(spark, data_dir), _spread(spark))


def fit_row_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.fit_row_width(_landing(spark, data_dir), _spread(spark))


def landed_listings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ("path", "city", "snapshot_date", "id", "name", "host_id", "neighbourhood_cleansed", "room_type", "price")
    return ingest.landed_listings_scan(_landing(spark, data_dir), _spread(spark)).select(*cols)


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.manifest_scan(read_table(spark, data_dir, "scrape_manifest"), _landing(spark, data_dir))


def curate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.curate_batch(
        spark,
        _landing(spark, data_dir),
        read_table(spark, data_dir, "scrape_manifest"),
        fresh_location(spark, "curate"),
        spread=_spread(spark),
    )


# Stored, partitioned tables.

def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, f"{name}_raw") for name in flows.TABLES}


def _database() -> str:
    return f"rentals_{uuid.uuid4().hex[:8]}"


def publish_partitioned_tables(
    spark: SparkSession, data_dir: str, location: str | None = None, database: str | None = None
) -> DataFrame:
    return flows.publish_partitioned_tables(
        spark, _raw_tables(spark, data_dir), location or fresh_location(spark, "publish"), database or _database()
    )


def stored_market_reports(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    database: str | None = None,
    city: str | None = None,
    snapshot_date: str | None = None,
) -> DataFrame:
    """Publish the tables, then run all market analyses on them per city and snapshot.

    Without names, a data folder always has the same database and location, so
    that a further run reuses them.
    """
    place = f"market_{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
    location = location or f"{shared_root(spark)}/rentscope/{place}"
    database = database or place
    flows.publish_partitioned_tables(spark, _raw_tables(spark, data_dir), location, database)
    return stored_reports.market_reports(spark, database, city=city, snapshot_date=snapshot_date)


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.recover_partitions_report(
        spark, _raw_tables(spark, data_dir), fresh_location(spark, "recover"), _database()
    )


def rerun_snapshot(spark: SparkSession, data_dir: str, city: str = "vila_marisol") -> DataFrame:
    return flows.rerun_snapshot(
        spark, _raw_tables(spark, data_dir), fresh_location(spark, "rerun"), city, database=_database()
    )


def snapshot_filtered_scan(spark: SparkSession, data_dir: str, city: str = "vila_marisol") -> DataFrame:
    return flows.snapshot_filtered_scan(
        spark, read_table(spark, data_dir, "calendar_raw"), fresh_location(spark, "scan"), city
    )


def quoted_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.quoted_csv_export(
        spark, read_table(spark, data_dir, "reviews_raw"), fresh_location(spark, "reviews_csv")
    )


# Approximate variants and price quality.

def approx_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_market_overview(listings(spark, data_dir), calendar(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_price_quantiles(listings(spark, data_dir), calendar(spark, data_dir))


def approx_reviewers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_reviewers_by_month(reviews(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_outliers(calendar(spark, data_dir))


def price_comparables(spark: SparkSession, data_dir: str, radius_km: float = 2.0) -> DataFrame:
    columns = ("id", "room_type", "accommodates", "latitude", "longitude", "price", "source_file")
    return comparables.price_comparables(listings(spark, data_dir, columns), radius_km=radius_km)


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("id", "price", "source_file", *price_model.FEATURES)
    return price_model.listing_price_model(listings(spark, data_dir, columns))


def price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.price_forecast(listings(spark, data_dir), calendar(spark, data_dir))


def city_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.city_price_index(calendar(spark, data_dir))


def listing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("id", "source_file", *timelines.TRACKED)
    return timelines.listing_versions(
        spark, listings(spark, data_dir, columns), fresh_location(spark, "listing_versions")
    )


def booked_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("listing_id", "city", "snapshot_date", "previous_snapshot", "check_in", "check_out", "nights")
    return timelines.booked_stays(calendar(spark, data_dir)).select(*columns)


def review_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    prices_only = listings(spark, data_dir, ("id", "price", "source_file"))
    return timelines.review_price_asof(reviews(spark, data_dir), prices_only)


def estimated_income(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("id", "price", "minimum_nights", "source_file")
    return timelines.estimated_income(listings(spark, data_dir, columns), reviews(spark, data_dir))


def relisted_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("id", "latitude", "longitude", "source_file", *relisting.FIELDS)
    return relisting.relisted_homes(listings(spark, data_dir, columns))


def raw_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.raw_to_reports(
        spark,
        _raw_tables(spark, data_dir),
        _landing(spark, data_dir),
        read_table(spark, data_dir, "scrape_manifest"),
        fresh_location(spark, "raw_to_reports"),
        _database(),
        spread=_spread(spark),
    )
