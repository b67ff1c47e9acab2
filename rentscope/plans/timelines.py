"""What became of each listing over time: its versions, the stays booked in it,
and the price it asked when a guest reviewed it.

A listing appears in many snapshots, one of each scrape of its city.  Snapshots
per city are few, so each listing's own history is small, while the listings,
reviews and calendar days are spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope import sql as _sql
from rentscope.operators.spread import join_in_parts, tasks_for
from rentscope.plans.history import dated_days, day_steps, distinct_reviews, snapshot_pairs
from rentscope.sources.tables import write_partitioned

TRACKED = ("host_id", "neighbourhood_cleansed", "property_type", "room_type", "accommodates", "minimum_nights")
VERSION_COLUMNS = ("id", "city", "valid_from", "valid_to", "snapshots", *TRACKED)
# New snapshots end versions only at their own dates, so closed partitions are never written again.
VERSION_PARTITIONS = ("city", "valid_to")


def _appearances(listings: DataFrame) -> DataFrame:
    """Each listing of each snapshot as a version of its own (ties: greatest source file)."""
    row = F.max(F.struct("source_file", *TRACKED)).alias("row")
    return (
        listings.filter(F.col("city").isNotNull() & F.col("snapshot_date").isNotNull())
        .groupBy("id", "city", "snapshot_date")
        .agg(row)
        .select(
            "id",
            "city",
            F.col("snapshot_date").alias("valid_from"),
            F.col("snapshot_date").alias("last_seen"),
            F.lit(1).alias("snapshots"),
            F.struct(*(F.col(f"row.{c}") for c in TRACKED)).alias("fields"),
        )
    )


def extend_versions(current: DataFrame | None, listings: DataFrame) -> DataFrame:
    """Versions after the snapshots in ``listings``, which follow those in ``current``.

    ``current`` holds the versions still valid before, in the shape returned here,
    or is None at first.  Only cities with new snapshots are returned.  Snapshots
    that are not newer than a city's known ones are passed over, so the same load
    can run again.
    """
    spans = _appearances(listings)
    if current is not None:
        known = current.groupBy("city").agg(F.max("last_seen").alias("known"))
        spans = spans.join(known, "city", "left").filter(
            F.col("known").isNull() | (F.col("last_seen") > F.col("known"))
        ).drop("known")
        still_valid = current.select("id", "city", "valid_from", "last_seen", "snapshots", F.struct(*TRACKED).alias("fields"))
        spans = spans.unionByName(still_valid.join(spans.select("city").distinct(), "city", "left_semi"))
    by_city = Window.partitionBy("city").orderBy("last_seen")
    dates = spans.select("city", "last_seen").distinct().withColumn("next_snapshot", F.lead("last_seen").over(by_city))
    by_listing = Window.partitionBy("id", "city").orderBy("last_seen")
    # A span goes on if the listing was in the city's preceding snapshot with equal fields.
    goes_on = (F.lag("next_snapshot").over(by_listing) == F.col("last_seen")) & F.lag("fields").over(by_listing).eqNullSafe(
        F.col("fields")
    )
    versions = (
        spans.join(dates, ["city", "last_seen"])
        .withColumn("starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("version", F.sum("starts").over(by_listing))
        .groupBy("id", "city", "version")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max(F.struct("last_seen", "next_snapshot", "fields")).alias("last"),
            F.sum("snapshots").cast("int").alias("snapshots"),
        )
    )
    return versions.select(
        "id",
        "city",
        "valid_from",
        F.col("last.next_snapshot").alias("valid_to"),
        "snapshots",
        *(F.col(f"last.fields.{c}").alias(c) for c in TRACKED),
        F.col("last.last_seen").alias("last_seen"),
    )


def listing_versions(
    spark: SparkSession, listings: DataFrame, location: str, *, extend: bool = False
) -> DataFrame:
    """One row per period in which a listing's ``TRACKED`` fields stayed the same.

    The versions are stored at ``location``.  With ``extend``, ``listings`` brings
    newer snapshots for the table that is already there: only versions that were
    still valid in their cities are read and written again.  A version ends at
    the city's first snapshot without it; ``valid_to`` is NULL while it is valid.
    """
    stored = None
    schema = extend_versions(None, listings).schema
    if extend:
        stored = spark.read.schema(schema).parquet(location).filter(F.col("valid_to").isNull())
    write_partitioned(extend_versions(stored, listings), location, VERSION_PARTITIONS)
    return spark.read.schema(schema).parquet(location).select(*VERSION_COLUMNS)


def booked_stays(calendar: DataFrame) -> DataFrame:
    """Stays booked between consecutive snapshots of a city.

    A day is booked if it was available in the preceding snapshot and is not any
    more.  A stay is a longest run of booked days of one listing; two bookings
    without a free day between them look like one.
    """
    booked = day_steps(calendar).filter((F.col("state_before") == "A") & (F.col("state") == "U"))
    # One row per snapshot: sent to the booked days, which would else meet it in a few crowded tasks.
    pairs = F.broadcast(snapshot_pairs(dated_days(calendar)))
    consecutive = booked.withColumnRenamed("shared_with", "previous_snapshot").join(
        pairs, ["city", "snapshot_date", "previous_snapshot"]
    )
    listing = ["listing_id", "city", "snapshot_date"]
    nth = F.row_number().over(Window.partitionBy(*listing).orderBy("calendar_date"))
    # Days of one run are all equally far ahead of their numbers.
    return (
        consecutive.repartition(tasks_for(calendar), *listing)
        .withColumn("run", F.date_sub("calendar_date", nth))
        .groupBy(*listing, "previous_snapshot", "run")
        .agg(
            F.min("calendar_date").alias("check_in"),
            F.date_add(F.max("calendar_date"), 1).alias("check_out"),
            F.count("*").cast("int").alias("nights"),
        )
        .drop("run")
    )


def asked_prices(listings: DataFrame) -> DataFrame:
    """Per listing the list ``asked`` of its positive prices by snapshot (ties: greatest source file)."""
    return (
        listings.filter((F.col("price") > 0) & F.col("snapshot_date").isNotNull())
        .groupBy(F.col("id").alias("listing_id"), "snapshot_date")
        .agg(F.max(F.struct("source_file", "price")).alias("latest"))
        .groupBy("listing_id")
        .agg(F.collect_list(F.struct("snapshot_date", F.col("latest.price").alias("price"))).alias("asked"))
    )


def review_price_asof(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Every review once, with the price its listing asked in the latest snapshot up to the review's date."""
    firsts = distinct_reviews(reviews).select("id", "listing_id", "review_date")
    known = join_in_parts(firsts, asked_prices(listings), ["listing_id"], "left")
    then = F.array_max(F.filter("asked", lambda a: a["snapshot_date"] <= F.col("review_date")))
    return known.withColumn("then", then).select(
        "id", "listing_id", "review_date", F.col("then.price").alias("price"), F.col("then.snapshot_date").alias("price_snapshot")
    )


def estimated_income(
    listings: DataFrame,
    reviews: DataFrame,
    *,
    review_rate: float = 0.5,
    stay_nights: int = 3,
    max_nights: int = 255,
) -> DataFrame:
    """Nights booked and income over the year before each city's newest snapshot, per listing.

    A share ``review_rate`` of stays gets a review, and a stay lasts ``stay_nights``
    or the listing's minimum, whichever is longer.  Nights are paid at the mean price
    asked when the reviews were written, or else in the first snapshot after them.
    """
    newest = listings.groupBy("city").agg(F.max("snapshot_date").alias("snapshot_date"))
    current = (
        listings.join(newest, ["city", "snapshot_date"])
        .groupBy("id", "city", "snapshot_date")
        .agg(F.max(F.struct("source_file", "minimum_nights"))["minimum_nights"].alias("minimum_nights"))
    )
    # Reviews of one day share their price, so days and not reviews are joined.
    days = (
        distinct_reviews(reviews)
        .filter(F.col("review_date").isNotNull())
        .groupBy("listing_id", "review_date")
        .agg(F.count("*").alias("n"))
        .join(asked_prices(listings), "listing_id", "left")
    )
    then = F.array_max(F.filter("asked", lambda a: a["snapshot_date"] <= F.col("review_date")))
    later = F.array_min(F.filter("asked", lambda a: a["snapshot_date"] > F.col("review_date")))
    priced = days.select(F.col("listing_id").alias("id"), "review_date", "n", F.coalesce(then, later)["price"].alias("price"))
    in_year = (
        current.join(priced, "id")
        .filter((F.col("review_date") > F.date_sub("snapshot_date", 365)) & (F.col("review_date") <= F.col("snapshot_date")))
        .groupBy("id", "city")
        .agg(
            F.sum("n").alias("reviews"),
            F.sum(F.when(F.col("price").isNotNull(), F.col("n"))).alias("priced"),
            F.sum(F.col("price") * F.col("n")).cast("double").alias("total"),
        )
    )
    nights = F.greatest(F.lit(stay_nights), "minimum_nights")
    return (
        current.join(in_year, ["id", "city"], "left")
        .withColumn("reviews", F.coalesce("reviews", F.lit(0)))
        .withColumn("avg_price", F.col("total") / F.col("priced"))
        .withColumn(
            "estimated_occupancy_l365d", F.least(F.col("reviews") / F.lit(review_rate) * nights, F.lit(float(max_nights)))
        )
        .select(
            "id",
            "city",
            "snapshot_date",
            "reviews",
            "avg_price",
            "estimated_occupancy_l365d",
            F.when(F.col("reviews") == 0, 0.0)
            .otherwise(F.col("estimated_occupancy_l365d") * F.col("avg_price"))
            .alias("estimated_revenue_l365d"),
        )
    )


# DuckDB statements of the same reports over the raw tables.

_FIELDS = ", ".join(TRACKED)

LISTING_VERSIONS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (id, city, snapshot_date) * FROM ({_sql.CLEAN_LISTINGS})
           WHERE city IS NOT NULL AND snapshot_date IS NOT NULL
           ORDER BY id, city, snapshot_date, source_file DESC),
s AS (SELECT city, snapshot_date, row_number() OVER w AS nth, lead(snapshot_date) OVER w AS next
      FROM (SELECT DISTINCT city, snapshot_date FROM l) WINDOW w AS (PARTITION BY city ORDER BY snapshot_date)),
r AS (SELECT l.*, nth, next, nth - row_number() OVER (PARTITION BY id, l.city, {_FIELDS} ORDER BY nth) AS run
      FROM l JOIN s ON l.city = s.city AND l.snapshot_date = s.snapshot_date)
SELECT id, city, min(snapshot_date) AS valid_from, arg_max_null(next, nth) AS valid_to,
       CAST(count(*) AS INTEGER) AS snapshots, {_FIELDS}
FROM r GROUP BY id, city, run, {_FIELDS}"""

BOOKED_STAYS_SQL = f"""
WITH d AS (SELECT listing_id, city, snapshot_date, calendar_date, bool_or(available) AS free
           FROM ({_sql.CLEAN_CALENDAR}) WHERE calendar_date IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY ALL),
s AS (SELECT city, snapshot_date, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS previous_snapshot
      FROM (SELECT DISTINCT city, snapshot_date FROM d)),
b AS (SELECT d.listing_id, d.city, d.snapshot_date, previous_snapshot, d.calendar_date FROM d
      JOIN s ON d.city = s.city AND d.snapshot_date = s.snapshot_date
      JOIN d o ON o.listing_id = d.listing_id AND o.city = d.city AND o.snapshot_date = previous_snapshot
              AND o.calendar_date = d.calendar_date
      WHERE o.free AND NOT d.free),
starts AS (SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM b p WHERE p.listing_id = b.listing_id AND p.city = b.city
             AND p.snapshot_date = b.snapshot_date AND p.calendar_date = b.calendar_date - 1)),
ends AS (SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM b p WHERE p.listing_id = b.listing_id AND p.city = b.city
             AND p.snapshot_date = b.snapshot_date AND p.calendar_date = b.calendar_date + 1))
SELECT starts.listing_id, starts.city, starts.snapshot_date, starts.previous_snapshot, starts.calendar_date AS check_in,
       min(ends.calendar_date) + 1 AS check_out,
       CAST(min(ends.calendar_date) - starts.calendar_date + 1 AS INTEGER) AS nights
FROM starts JOIN ends ON ends.listing_id = starts.listing_id AND ends.city = starts.city
 AND ends.snapshot_date = starts.snapshot_date AND ends.calendar_date >= starts.calendar_date
GROUP BY 1, 2, 3, 4, starts.calendar_date"""

_REVIEWS_AND_PRICES = f"""
WITH f AS (SELECT DISTINCT ON (id) id, listing_id, review_date FROM ({_sql.CLEAN_REVIEWS})
           ORDER BY id, snapshot_date NULLS FIRST, source_file),
l AS ({_sql.CLEAN_LISTINGS}),
p AS (SELECT DISTINCT ON (id, snapshot_date) id, snapshot_date, price FROM l
      WHERE price > 0 AND snapshot_date IS NOT NULL ORDER BY id, snapshot_date, source_file DESC)"""

REVIEW_PRICE_ASOF_SQL = f"""{_REVIEWS_AND_PRICES}
SELECT f.id, listing_id, review_date, price, snapshot_date AS price_snapshot
FROM f ASOF LEFT JOIN p ON f.listing_id = p.id AND f.review_date >= p.snapshot_date"""

ESTIMATED_INCOME_SQL = f"""{_REVIEWS_AND_PRICES},
a AS (SELECT f.*, coalesce(p.price, q.price) AS price FROM f
      ASOF LEFT JOIN p ON f.listing_id = p.id AND f.review_date >= p.snapshot_date
      ASOF LEFT JOIN p q ON f.listing_id = q.id AND f.review_date < q.snapshot_date),
n AS (SELECT DISTINCT ON (id, city) id, city, snapshot_date, greatest(3, coalesce(minimum_nights, 3)) AS nights FROM l
      WHERE (city, snapshot_date) IN (SELECT (city, max(snapshot_date)) FROM l GROUP BY city)
      ORDER BY id, city, source_file DESC),
t AS (SELECT n.id, city, snapshot_date, nights, count(a.id) AS reviews,
             CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
      FROM n LEFT JOIN a ON a.listing_id = n.id AND review_date > snapshot_date - 365 AND review_date <= snapshot_date
      GROUP BY ALL)
SELECT id, city, snapshot_date, reviews, avg_price,
       least(reviews / 0.5::DOUBLE * nights, 255) AS estimated_occupancy_l365d,
       CASE WHEN reviews = 0 THEN 0 ELSE least(reviews / 0.5::DOUBLE * nights, 255) * avg_price END AS estimated_revenue_l365d
FROM t"""
