"""Reports that show one cleaning rule at work on a raw table.

Each returns one row per raw row with the raw value next to the cleaned one,
so a data team can audit a rule over a whole table.  The ``*_SQL`` constants
state the same results in DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope import sql
from rentscope.functions import (
    clean_text as clean_text_expr,
    coerce_date as coerce_date_expr,
    coerce_double,
    coerce_int,
    double_quotes as double_quotes_expr,
    normalize_availability as availability_expr,
    normalize_nulls as normalize_nulls_expr,
    normalize_whitespace as normalize_whitespace_expr,
    parse_price as parse_price_expr,
    partition_keys as partition_keys_expr,
    route_dataset as route_dataset_expr,
    strip_urls as strip_urls_expr,
)
from rentscope.operators.cleaning import (
    CLEAN_CALENDAR_COLUMNS,
    CLEAN_REVIEWS_COLUMNS,
    clean_calendar,
    clean_listings,
    clean_reviews,
)


def clean_text(listings_raw: DataFrame) -> DataFrame:
    """Listing names and descriptions through the free-text cleaner."""
    return listings_raw.select(
        "id",
        "source_file",
        clean_text_expr(F.col("name")).alias("name"),
        clean_text_expr(F.col("description")).alias("description"),
    )


def _sql_text(col: str) -> str:
    stripped = f"regexp_replace({col}, '{sql.URL}', '', 'g')"
    return f"NULLIF(trim(regexp_replace({stripped}, '{sql.WHITESPACE}+', ' ', 'g'), ' '), '')"


CLEAN_TEXT_SQL = f"""
SELECT id, source_file, {_sql_text('name')} AS name, {_sql_text('description')} AS description
FROM listings_raw"""


def parse_price(calendar_raw: DataFrame) -> DataFrame:
    """Calendar price text next to its two-place decimal amount."""
    return calendar_raw.select(
        "listing_id",
        "date",
        "source_file",
        F.col("price").alias("price_text"),
        parse_price_expr(F.col("price")).alias("price"),
    )


PARSE_PRICE_SQL = f"""
SELECT listing_id, date, source_file, price AS price_text, {sql.price('price')} AS price
FROM calendar_raw"""


def coerce_numeric(listings_raw: DataFrame) -> DataFrame:
    """Listing counts as int and measures and scores as double."""
    return listings_raw.select(
        "id",
        "source_file",
        coerce_int(F.col("accommodates")).alias("accommodates"),
        coerce_int(F.col("number_of_reviews")).alias("number_of_reviews"),
        coerce_double(F.col("bedrooms")).alias("bedrooms"),
        coerce_double(F.col("beds")).alias("beds"),
        coerce_double(F.col("review_scores_rating")).alias("review_scores_rating"),
    )


COERCE_NUMERIC_SQL = f"""
SELECT id, source_file, {sql.as_int('accommodates')} AS accommodates,
       {sql.as_int('number_of_reviews')} AS number_of_reviews, {sql.as_double('bedrooms')} AS bedrooms,
       {sql.as_double('beds')} AS beds, {sql.as_double('review_scores_rating')} AS review_scores_rating
FROM listings_raw"""


def normalize_availability(calendar_raw: DataFrame) -> DataFrame:
    """Calendar availability text next to its boolean."""
    return calendar_raw.select(
        "listing_id",
        "date",
        "source_file",
        F.col("available").alias("available_text"),
        availability_expr(F.col("available")).alias("available"),
    )


NORMALIZE_AVAILABILITY_SQL = f"""
SELECT listing_id, date, source_file, available AS available_text,
       {sql.availability('available')} AS available
FROM calendar_raw"""


def coerce_date(reviews_raw: DataFrame) -> DataFrame:
    """Review date text next to the parsed date."""
    return reviews_raw.select(
        "id", "source_file", "date", coerce_date_expr(F.col("date")).alias("review_date")
    )


COERCE_DATE_SQL = f"""
SELECT id, source_file, date, {sql.as_date('date')} AS review_date FROM reviews_raw"""


LISTINGS_REPORT_COLUMNS = (
    "id", "name", "host_id", "host_name", "neighbourhood_cleansed", "property_type", "room_type",
    "accommodates", "price", "number_of_reviews", "review_scores_rating", "listing_url", "city",
    "snapshot_date", "processed_date",
)


def clean_listings_report(listings_raw: DataFrame, run_date=None) -> DataFrame:
    """Cleaned listings with the analysis-relevant columns."""
    return clean_listings(listings_raw, run_date).select(*LISTINGS_REPORT_COLUMNS)


CLEAN_LISTINGS_SQL = f"""
SELECT id, name, host_id, host_name, neighbourhood_cleansed, property_type, room_type, accommodates,
       price, number_of_reviews, review_scores_rating, listing_url, city, snapshot_date,
       current_date AS processed_date
FROM ({sql.CLEAN_LISTINGS})"""


def clean_calendar_report(calendar_raw: DataFrame) -> DataFrame:
    return clean_calendar(calendar_raw).select(*CLEAN_CALENDAR_COLUMNS)


CLEAN_CALENDAR_SQL = f"""
SELECT {', '.join(CLEAN_CALENDAR_COLUMNS)} FROM ({sql.CLEAN_CALENDAR})"""


def clean_reviews_report(reviews_raw: DataFrame) -> DataFrame:
    return clean_reviews(reviews_raw).select(*CLEAN_REVIEWS_COLUMNS)


CLEAN_REVIEWS_SQL = f"""
SELECT {', '.join(CLEAN_REVIEWS_COLUMNS)} FROM ({sql.CLEAN_REVIEWS})"""


NULLS_SAMPLE_COLUMNS = (
    "host_name", "neighbourhood_cleansed", "room_type", "price", "bedrooms", "license",
    "review_scores_value",
)


def normalize_nulls(listings_raw: DataFrame) -> DataFrame:
    """Listing text cells spelling a missing value turned into NULL."""
    return listings_raw.select(
        "id",
        "source_file",
        *[normalize_nulls_expr(F.col(c)).alias(c) for c in NULLS_SAMPLE_COLUMNS],
    )


NORMALIZE_NULLS_SQL = f"""
SELECT id, source_file, {', '.join(sql.nn(c) + ' AS ' + c for c in NULLS_SAMPLE_COLUMNS)}
FROM listings_raw"""


def strip_urls(reviews_raw: DataFrame) -> DataFrame:
    """Review comments without web addresses."""
    return reviews_raw.select("id", "source_file", strip_urls_expr(F.col("comments")).alias("comments"))


STRIP_URLS_SQL = f"""
SELECT id, source_file, regexp_replace(comments, '{sql.URL}', '', 'g') AS comments FROM reviews_raw"""


def normalize_whitespace(reviews_raw: DataFrame) -> DataFrame:
    """Review comments with whitespace runs collapsed and ends trimmed."""
    return reviews_raw.select(
        "id", "source_file", normalize_whitespace_expr(F.col("comments")).alias("comments")
    )


NORMALIZE_WHITESPACE_SQL = f"""
SELECT id, source_file, trim(regexp_replace(comments, '{sql.WHITESPACE}+', ' ', 'g'), ' ') AS comments
FROM reviews_raw"""


def double_quotes(reviews_raw: DataFrame) -> DataFrame:
    """Review comments with every double quote doubled."""
    return reviews_raw.select(
        "id", "source_file", double_quotes_expr(F.col("comments")).alias("comments")
    )


DOUBLE_QUOTES_SQL = """
SELECT id, source_file, replace(comments, '"', '""') AS comments FROM reviews_raw"""


def partition_keys(names: DataFrame) -> DataFrame:
    """City and snapshot date of each distinct file name in column ``file_name``."""
    city, snapshot = partition_keys_expr(F.col("file_name"))
    return names.select("file_name").distinct().select(
        "file_name", city.alias("city"), snapshot.alias("snapshot_date")
    )


PARTITION_KEYS_SQL = f"""
SELECT file_name, {sql.city('file_name')} AS city, {sql.snapshot('file_name')} AS snapshot_date
FROM (SELECT source_file AS file_name FROM listings_raw UNION SELECT source_file FROM calendar_raw
      UNION SELECT source_file FROM reviews_raw UNION SELECT file_name FROM landing_files)"""


def route_dataset(landing: DataFrame) -> DataFrame:
    """Dataset of each landed file, from its name."""
    return landing.select("path", route_dataset_expr(F.col("file_name")).alias("dataset"))


ROUTE_DATASET_SQL = """
SELECT path, CASE WHEN contains(lower(file_name), 'listings') THEN 'listings'
                  WHEN contains(lower(file_name), 'calendar') THEN 'calendar'
                  WHEN contains(lower(file_name), 'reviews') THEN 'reviews' ELSE 'other' END AS dataset
FROM landing_files"""
