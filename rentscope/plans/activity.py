"""How booked and how reviewed each listing is, from the rows of its own snapshot.

Scraped listings report such figures themselves, often late or not at all.
Here they are derived from the calendar and the reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope import sql as _sql

SNAPSHOT = ("id", "city", "snapshot_date")
HORIZONS = (30, 60, 90, 365)
# Days ahead, cut so that each range fits the bits of a long and ends at every horizon.
_RANGES = (0, 30, 60, 90, 150, 210, 270, 330, 365)


def available_days(calendar: DataFrame) -> DataFrame:
    """Distinct available days per listing and snapshot, within each of ``HORIZONS``.

    Every day ahead is one bit, set if any row offers the day.  Bits merge
    before the shuffle, so a listing with millions of rows costs a few numbers.
    """
    ahead = F.date_diff("calendar_date", "snapshot_date")
    bits = {}
    for low, high in zip(_RANGES, _RANGES[1:], strict=False):
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), ahead - low)
        offered = F.col("available") & (ahead >= low) & (ahead < high)
        bits[low] = F.coalesce(F.bit_count(F.bit_or(F.when(offered, bit))), F.lit(0))

    def within(days: int) -> Column:
        return sum((count for low, count in bits.items() if low < days), F.lit(0)).cast("int")

    return calendar.groupBy(F.col("listing_id").alias("id"), "city", "snapshot_date").agg(
        *(within(days).alias(f"availability_{days}") for days in HORIZONS)
    )


def review_counts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per listing and snapshot: all, of the last year and of the last 30 days."""
    age = F.date_diff("snapshot_date", "review_date")
    once = reviews.groupBy(F.col("listing_id").alias("id"), "city", "snapshot_date", F.col("id").alias("review_id")).agg(
        F.min("review_date").alias("first"),
        F.max("review_date").alias("last"),
        F.max((age >= 0) & (age < 365)).alias("in_year"),
        F.max((age >= 0) & (age < 30)).alias("in_month"),
    )
    return once.groupBy(*SNAPSHOT).agg(
        F.count("review_id").cast("int").alias("number_of_reviews"),
        F.count_if("in_year").cast("int").alias("number_of_reviews_ltm"),
        F.count_if("in_month").cast("int").alias("number_of_reviews_l30d"),
        F.min("first").alias("first_review"),
        F.max("last").alias("last_review"),
    )


def listing_activity(listings: DataFrame, calendar: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per listing and snapshot with its available days and reviews.

    Availability is NULL for a listing that the snapshot's calendar lacks;
    review counts are 0 for one without reviews.
    """
    keys = list(SNAPSHOT)
    return (
        listings.select(*SNAPSHOT)
        .distinct()
        .join(available_days(calendar), keys, "left")
        .join(review_counts(reviews), keys, "left")
        .fillna(0, ["number_of_reviews", "number_of_reviews_ltm", "number_of_reviews_l30d"])
    )


_DAYS = ", ".join(
    f"CAST(count(DISTINCT calendar_date) FILTER (WHERE available AND calendar_date >= snapshot_date "
    f"AND calendar_date < snapshot_date + {n}) AS INTEGER) AS availability_{n}"
    for n in HORIZONS
)
_RECENT = "review_date <= snapshot_date AND review_date > snapshot_date -"

LISTING_ACTIVITY_SQL = f"""
WITH l AS (SELECT DISTINCT id, city, snapshot_date FROM ({_sql.CLEAN_LISTINGS})),
c AS (SELECT listing_id AS id, city, snapshot_date, {_DAYS} FROM ({_sql.CLEAN_CALENDAR}) GROUP BY ALL),
r AS (SELECT listing_id, city, snapshot_date, count(DISTINCT id) AS n,
             count(DISTINCT id) FILTER (WHERE {_RECENT} 365) AS n_year,
             count(DISTINCT id) FILTER (WHERE {_RECENT} 30) AS n_month,
             min(review_date) AS first_review, max(review_date) AS last_review
      FROM ({_sql.CLEAN_REVIEWS}) GROUP BY ALL)
SELECT l.id, l.city, l.snapshot_date, availability_30, availability_60, availability_90, availability_365,
       CAST(coalesce(n, 0) AS INTEGER) AS number_of_reviews, CAST(coalesce(n_year, 0) AS INTEGER) AS number_of_reviews_ltm,
       CAST(coalesce(n_month, 0) AS INTEGER) AS number_of_reviews_l30d, first_review, last_review
FROM l LEFT JOIN c ON l.id = c.id AND l.city = c.city AND l.snapshot_date = c.snapshot_date
LEFT JOIN r ON l.id = r.listing_id AND l.city = r.city AND l.snapshot_date = r.snapshot_date"""
