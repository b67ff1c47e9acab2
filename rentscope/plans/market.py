"""The market analyses over cleaned listings, calendar and reviews.

Prices always mean calendar prices.  Means are day-weighted over the rows of
the id-only join of listings with the calendar (so a listing weighs as much
as it has priced days, and repeated listing rows multiply), computed exactly
from decimal sums and rounded half up to two places.  ``total_listings`` is a
distinct count of listing ids.  Top-k reports break ties on their group keys
so that results are deterministic.

By default each analysis covers all rows it is given.  With ``per``, columns
that all its tables have (such as ``city`` and ``snapshot_date``), it runs within
every group of them in the same pass: tables are joined on these columns too,
and the result starts with them and ends with each row's ``position`` in its
group.  ``calendar`` may be a calendar or its ``listing_price_rollup``.

Each function has a DuckDB statement beside it (``*_SQL``) computing the same
result over the raw tables with a direct join; the test-suite compares both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope import sql
from rentscope.functions import mean_half_up, round_half_up
from rentscope.operators.rollup import join_priced_days, listing_price_rollup

_L = f"l AS ({sql.CLEAN_LISTINGS})"
_C = f"c AS ({sql.CLEAN_CALENDAR})"
_R = f"r AS ({sql.CLEAN_REVIEWS})"


def _first(rows: DataFrame, order: list[Column | str], limit: int | None, per: tuple[str, ...]) -> DataFrame:
    """The first ``limit`` rows in ``order``, of all rows or of each group ``per``."""
    if not per:
        ordered = rows.orderBy(*order)
        return ordered if limit is None else ordered.limit(limit)
    position = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    ranked = rows.withColumn("position", position)
    return ranked if limit is None else ranked.filter(F.col("position") <= limit)


def _day_weighted(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("price_sum").alias("total"),
        F.sum("days").alias("days"),
        F.count_distinct("id").alias("total_listings"),
    )


def price_by_room_and_neighbourhood(
    listings: DataFrame, calendar: DataFrame, *, limit: int = 50, per: tuple[str, ...] = ()
) -> DataFrame:
    """Mean positive calendar price and distinct listings per room type and
    neighbourhood, the ``limit`` priciest groups."""
    keyed = listings.filter(
        F.col("room_type").isNotNull() & F.col("neighbourhood_cleansed").isNotNull()
    ).select(*per, "id", "room_type", "neighbourhood_cleansed")
    rows = join_priced_days(keyed, listing_price_rollup(calendar, per), positive=True, per=per)
    out = _day_weighted(rows, [*per, "room_type", "neighbourhood_cleansed"]).select(
        *per,
        "room_type",
        "neighbourhood_cleansed",
        mean_half_up(F.col("total"), F.col("days")).alias("avg_price"),
        "total_listings",
    )
    return _first(out, [F.col("avg_price").desc(), "room_type", "neighbourhood_cleansed"], limit, per)


PRICE_BY_ROOM_AND_NEIGHBOURHOOD_SQL = f"""
WITH {_L}, {_C}
SELECT l.room_type, l.neighbourhood_cleansed,
       {sql.half_up('sum(c.price)', 'count(c.price)')} AS avg_price,
       count(DISTINCT l.id) AS total_listings
FROM l JOIN c ON l.id = c.listing_id
WHERE c.price > 0 AND l.room_type IS NOT NULL AND l.neighbourhood_cleansed IS NOT NULL
GROUP BY l.room_type, l.neighbourhood_cleansed
ORDER BY avg_price DESC, l.room_type, l.neighbourhood_cleansed
LIMIT 50"""


def daily_availability(
    calendar: DataFrame, *, limit: int | None = 30, per: tuple[str, ...] = ()
) -> DataFrame:
    """Rows, available rows and percent available per calendar date, earliest
    ``limit`` dates (all dates when ``limit`` is None).  Rows of unknown
    availability count in the denominator."""
    # Grouping first and dropping the NULL date afterwards keeps the date
    # parse from being evaluated twice (once in a pushed-down filter).
    out = (
        calendar.groupBy(*per, "calendar_date")
        .agg(
            F.count(F.lit(1)).alias("total_listings"),
            F.count_if(F.col("available")).alias("available_listings"),
        )
        .filter(F.col("calendar_date").isNotNull())
        .select(
            *per,
            "calendar_date",
            "total_listings",
            "available_listings",
            mean_half_up(F.col("available_listings") * 100, F.col("total_listings"), scale=0).alias(
                "pct_available"
            ),
        )
    )
    return _first(out, ["calendar_date"], limit, per)


DAILY_AVAILABILITY_SQL = f"""
WITH {_C}
SELECT calendar_date, count(*) AS total_listings,
       count(*) FILTER (WHERE available) AS available_listings,
       {sql.half_up('(count(*) FILTER (WHERE available)) * 100', 'count(*)')} AS pct_available
FROM c WHERE calendar_date IS NOT NULL
GROUP BY calendar_date ORDER BY calendar_date LIMIT 30"""


def most_reviewed_listings(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame, *, limit: int = 10, per: tuple[str, ...] = ()
) -> DataFrame:
    """Top listings by review count as the chained join counts it.

    Listings are left-joined to reviews and then joined to priced calendar
    rows, so the count is listing rows x review rows x priced days of the
    (id, name) group: deliberately inflated, kept for comparability.  It is
    computed as that product from three roll-ups, never by expanding rows.
    """
    groups = listings.groupBy(*per, "id", "name").agg(F.count(F.lit(1)).alias("listing_rows"))
    per_listing = (
        reviews.filter(F.col("id").isNotNull())
        .groupBy(*per, "listing_id")
        .agg(F.count("id").alias("review_rows"))
        .withColumnRenamed("listing_id", "id")
    )
    rows = join_priced_days(groups, listing_price_rollup(calendar, per), positive=False, per=per).join(
        per_listing, [*per, "id"]
    )
    out = rows.select(
        *per,
        "id",
        "name",
        (F.col("listing_rows") * F.col("review_rows") * F.col("days")).alias("num_reviews"),
        mean_half_up(F.col("price_sum"), F.col("days")).alias("avg_price"),
    ).filter(F.col("num_reviews") > 0)
    return _first(out, [F.col("num_reviews").desc(), "id", F.col("name").asc_nulls_last()], limit, per)


MOST_REVIEWED_LISTINGS_SQL = f"""
WITH {_L}, {_C}, {_R}
SELECT l.id, l.name, CAST(count(r.id) AS BIGINT) AS num_reviews,
       {sql.half_up('sum(c.price)', 'count(c.price)')} AS avg_price
FROM l LEFT JOIN r ON l.id = r.listing_id JOIN c ON l.id = c.listing_id
WHERE c.price IS NOT NULL
GROUP BY l.id, l.name HAVING count(r.id) > 0
ORDER BY num_reviews DESC, l.id, l.name NULLS LAST LIMIT 10"""


def top_reviewers(
    reviews: DataFrame, *, limit: int = 5, per: tuple[str, ...] = ()
) -> DataFrame:
    """The most active reviewers: review rows, first and last review date."""
    out = (
        reviews.filter(F.col("reviewer_id").isNotNull() & F.col("review_date").isNotNull())
        .groupBy(*per, "reviewer_id", "reviewer_name")
        .agg(
            F.count(F.lit(1)).alias("num_reviews"),
            F.min("review_date").alias("first_review"),
            F.max("review_date").alias("last_review"),
        )
    )
    order = [F.col("num_reviews").desc(), "reviewer_id", F.col("reviewer_name").asc_nulls_last()]
    return _first(out, order, limit, per)


TOP_REVIEWERS_SQL = f"""
WITH {_R}
SELECT reviewer_id, reviewer_name, count(*) AS num_reviews,
       min(review_date) AS first_review, max(review_date) AS last_review
FROM r WHERE reviewer_id IS NOT NULL AND review_date IS NOT NULL
GROUP BY reviewer_id, reviewer_name
ORDER BY num_reviews DESC, reviewer_id, reviewer_name NULLS LAST LIMIT 5"""


def property_mix(
    listings: DataFrame, *, limit: int = 50, per: tuple[str, ...] = ()
) -> DataFrame:
    """Distinct listings per neighbourhood and property type, top ``limit``."""
    out = (
        listings.filter(
            F.col("neighbourhood_cleansed").isNotNull() & F.col("property_type").isNotNull()
        )
        .groupBy(*per, "neighbourhood_cleansed", "property_type")
        .agg(F.count_distinct("id").alias("total_listings"))
    )
    return _first(out, [F.col("total_listings").desc(), "neighbourhood_cleansed", "property_type"], limit, per)


PROPERTY_MIX_SQL = f"""
WITH {_L}
SELECT neighbourhood_cleansed, property_type, count(DISTINCT id) AS total_listings
FROM l WHERE neighbourhood_cleansed IS NOT NULL AND property_type IS NOT NULL
GROUP BY neighbourhood_cleansed, property_type
ORDER BY total_listings DESC, neighbourhood_cleansed, property_type LIMIT 50"""


def price_by_capacity(listings: DataFrame, calendar: DataFrame, *, per: tuple[str, ...] = ()) -> DataFrame:
    """Mean positive calendar price and distinct listings per guest capacity
    and room type, every group, priciest first."""
    keyed = listings.filter(
        F.col("accommodates").isNotNull() & F.col("room_type").isNotNull()
    ).select(*per, "id", F.col("accommodates").cast("int").alias("accommodates_num"), "room_type")
    rows = join_priced_days(keyed, listing_price_rollup(calendar, per), positive=True, per=per)
    out = _day_weighted(rows, [*per, "accommodates_num", "room_type"]).select(
        *per,
        "accommodates_num",
        "room_type",
        mean_half_up(F.col("total"), F.col("days")).alias("avg_price"),
        "total_listings",
    )
    return _first(out, [F.col("avg_price").desc(), "accommodates_num", "room_type"], None, per)


PRICE_BY_CAPACITY_SQL = f"""
WITH {_L}, {_C}
SELECT CAST(l.accommodates AS INTEGER) AS accommodates_num, l.room_type,
       {sql.half_up('sum(c.price)', 'count(c.price)')} AS avg_price,
       count(DISTINCT l.id) AS total_listings
FROM l JOIN c ON l.id = c.listing_id
WHERE c.price > 0 AND l.accommodates IS NOT NULL AND l.room_type IS NOT NULL
GROUP BY 1, 2 ORDER BY avg_price DESC, accommodates_num, room_type"""


def least_reviewed_listings(
    listings: DataFrame, calendar: DataFrame, *, limit: int = 20, per: tuple[str, ...] = ()
) -> DataFrame:
    """Listings with the fewest reported reviews (the listing's own count),
    with their mean calendar price over priced days (zero included)."""
    groups = (
        listings.filter(F.col("number_of_reviews").isNotNull() & F.col("name").isNotNull())
        .select(*per, "id", "name", F.col("number_of_reviews").cast("int").alias("total_reviews"))
        .distinct()
    )
    rows = join_priced_days(groups, listing_price_rollup(calendar, per), positive=False, per=per)
    out = rows.select(
        *per,
        "id",
        "name",
        "total_reviews",
        mean_half_up(F.col("price_sum"), F.col("days")).alias("avg_price"),
    )
    return _first(out, ["total_reviews", "id", "name"], limit, per)


LEAST_REVIEWED_LISTINGS_SQL = f"""
WITH {_L}, {_C}
SELECT l.id, l.name, CAST(l.number_of_reviews AS INTEGER) AS total_reviews,
       {sql.half_up('sum(c.price)', 'count(c.price)')} AS avg_price
FROM l JOIN c ON l.id = c.listing_id
WHERE l.number_of_reviews IS NOT NULL AND l.name IS NOT NULL AND c.price IS NOT NULL
GROUP BY l.id, l.name, l.number_of_reviews
ORDER BY total_reviews, l.id, l.name LIMIT 20"""


def multi_listing_hosts(
    listings: DataFrame, calendar: DataFrame, *, limit: int = 10, per: tuple[str, ...] = ()
) -> DataFrame:
    """Hosts with more than one listing: mean positive calendar price, listing
    count and mean rating weighted by priced days, best rated first."""
    keyed = listings.filter(F.col("host_id").isNotNull()).select(
        *per,
        "id",
        "host_id",
        "host_name",
        F.col("review_scores_rating").cast("decimal(16,6)").alias("rating"),
    )
    rows = join_priced_days(keyed, listing_price_rollup(calendar, per), positive=True, per=per)
    rated_days = F.when(F.col("rating").isNotNull(), F.col("days"))
    out = (
        rows.groupBy(*per, "host_id", "host_name")
        .agg(
            F.sum("price_sum").alias("total"),
            F.sum("days").alias("days"),
            F.count_distinct("id").alias("total_listings"),
            F.sum(F.col("rating") * F.col("days")).alias("rating_total"),
            F.sum(rated_days).alias("rated_days"),
        )
        .filter(F.col("total_listings") > 1)
        .select(
            *per,
            "host_id",
            "host_name",
            mean_half_up(F.col("total"), F.col("days")).alias("avg_price_per_host"),
            "total_listings",
            mean_half_up(F.col("rating_total"), F.col("rated_days"), scale=6).alias("avg_rating"),
        )
    )
    order = [F.col("avg_rating").desc_nulls_last(), "host_id", F.col("host_name").asc_nulls_last()]
    return _first(out, order, limit, per)


MULTI_LISTING_HOSTS_SQL = f"""
WITH {_L}, {_C}
SELECT l.host_id, l.host_name,
       {sql.half_up('sum(c.price)', 'count(c.price)')} AS avg_price_per_host,
       count(DISTINCT l.id) AS total_listings,
       CASE WHEN count(l.review_scores_rating) > 0 THEN sign(sum(CAST(l.review_scores_rating AS DECIMAL(16,6)))) *
         ((2 * CAST(abs(sum(CAST(l.review_scores_rating AS DECIMAL(16,6)))) * 1000000 AS HUGEINT)
           + 10000 * count(l.review_scores_rating)) // (20000 * count(l.review_scores_rating))) / 100.0 END AS avg_rating
FROM l JOIN c ON l.id = c.listing_id
WHERE l.host_id IS NOT NULL AND c.price > 0
GROUP BY l.host_id, l.host_name HAVING count(DISTINCT l.id) > 1
ORDER BY avg_rating DESC NULLS LAST, l.host_id, l.host_name NULLS LAST LIMIT 10"""


def market_overview(listings: DataFrame, calendar: DataFrame, *, per: tuple[str, ...] = ()) -> DataFrame:
    """One-row summary over listings with a priced day: distinct listings,
    mean, minimum and maximum calendar price, distinct room types,
    neighbourhoods and hosts.  With ``per``, groups without a priced day have no
    row."""
    rows = join_priced_days(
        listings.select(*per, "id", "room_type", "neighbourhood_cleansed", "host_id"),
        listing_price_rollup(calendar, per),
        positive=False,
        per=per,
    )
    return rows.groupBy(*per).agg(
        F.count_distinct("id").alias("total_listings"),
        mean_half_up(F.sum("price_sum"), F.sum("days")).alias("avg_price"),
        round_half_up(F.min("price_min")).alias("min_price"),
        round_half_up(F.max("price_max")).alias("max_price"),
        F.count_distinct("room_type").alias("unique_room_types"),
        F.count_distinct("neighbourhood_cleansed").alias("unique_neighbourhoods"),
        F.count_distinct("host_id").alias("unique_hosts"),
    )


MARKET_OVERVIEW_SQL = f"""
WITH {_L}, {_C}
SELECT count(DISTINCT l.id) AS total_listings,
       {sql.half_up('sum(c.price)', 'count(c.price)')} AS avg_price,
       CAST(min(c.price) AS DOUBLE) AS min_price, CAST(max(c.price) AS DOUBLE) AS max_price,
       count(DISTINCT l.room_type) AS unique_room_types,
       count(DISTINCT l.neighbourhood_cleansed) AS unique_neighbourhoods,
       count(DISTINCT l.host_id) AS unique_hosts
FROM l JOIN c ON l.id = c.listing_id WHERE c.price IS NOT NULL"""


def priciest_neighbourhoods(
    listings: DataFrame, calendar: DataFrame, *, min_listings: int = 5, limit: int = 20, per: tuple[str, ...] = ()
) -> DataFrame:
    """Neighbourhoods with at least ``min_listings`` listings by mean positive
    calendar price, with the price range."""
    keyed = listings.filter(F.col("neighbourhood_cleansed").isNotNull()).select(
        *per, "id", "neighbourhood_cleansed"
    )
    rows = join_priced_days(keyed, listing_price_rollup(calendar, per), positive=True, per=per)
    out = (
        rows.groupBy(*per, "neighbourhood_cleansed")
        .agg(
            F.count_distinct("id").alias("total_listings"),
            F.sum("price_sum").alias("total"),
            F.sum("days").alias("days"),
            F.min("price_min").alias("low"),
            F.max("price_max").alias("high"),
        )
        .filter(F.col("total_listings") >= min_listings)
        .select(
            *per,
            "neighbourhood_cleansed",
            "total_listings",
            mean_half_up(F.col("total"), F.col("days")).alias("avg_price"),
            round_half_up(F.col("low")).alias("min_price"),
            round_half_up(F.col("high")).alias("max_price"),
        )
    )
    return _first(out, [F.col("avg_price").desc(), "neighbourhood_cleansed"], limit, per)


PRICIEST_NEIGHBOURHOODS_SQL = f"""
WITH {_L}, {_C}
SELECT l.neighbourhood_cleansed, count(DISTINCT l.id) AS total_listings,
       {sql.half_up('sum(c.price)', 'count(c.price)')} AS avg_price,
       CAST(min(c.price) AS DOUBLE) AS min_price, CAST(max(c.price) AS DOUBLE) AS max_price
FROM l JOIN c ON l.id = c.listing_id
WHERE l.neighbourhood_cleansed IS NOT NULL AND c.price > 0
GROUP BY l.neighbourhood_cleansed HAVING count(DISTINCT l.id) >= 5
ORDER BY avg_price DESC, l.neighbourhood_cleansed LIMIT 20"""


def monthly_reviews(
    reviews: DataFrame, *, limit: int | None = 24, per: tuple[str, ...] = ()
) -> DataFrame:
    """Review rows per month of the review date, latest ``limit`` months."""
    out = (
        reviews.groupBy(*per, F.date_format("review_date", "yyyy-MM").alias("review_month"))
        .agg(F.count(F.lit(1)).alias("total_reviews"))
        .filter(F.col("review_month").isNotNull())
    )
    return _first(out, [F.col("review_month").desc()], limit, per)


MONTHLY_REVIEWS_SQL = f"""
WITH {_R}
SELECT strftime(review_date, '%Y-%m') AS review_month, count(*) AS total_reviews
FROM r WHERE review_date IS NOT NULL
GROUP BY 1 ORDER BY review_month DESC LIMIT 24"""


def most_reviewed_listings_true_count(
    listings: DataFrame, calendar: DataFrame, reviews: DataFrame, *, limit: int = 10
) -> DataFrame:
    """Top listings by their real number of distinct reviews across all
    snapshot files, with the mean price over their priced calendar days."""
    groups = listings.select("id", "name").distinct()
    distinct_reviews = (
        reviews.filter(F.col("id").isNotNull())
        .groupBy(F.col("listing_id").alias("id"))
        .agg(F.count_distinct("id").alias("num_reviews"))
    )
    rows = join_priced_days(groups, listing_price_rollup(calendar), positive=False).join(
        distinct_reviews, "id"
    )
    out = rows.select(
        "id",
        "name",
        "num_reviews",
        mean_half_up(F.col("price_sum"), F.col("days")).alias("avg_price"),
    )
    return out.orderBy(
        F.col("num_reviews").desc(), "id", F.col("name").asc_nulls_last()
    ).limit(limit)


MOST_REVIEWED_LISTINGS_TRUE_COUNT_SQL = f"""
WITH {_L}, {_C}, {_R},
g AS (SELECT DISTINCT id, name FROM l),
p AS (SELECT listing_id, sum(price) AS s, count(price) AS n FROM c WHERE price IS NOT NULL GROUP BY 1),
n AS (SELECT listing_id, count(DISTINCT id) AS num_reviews FROM r GROUP BY 1)
SELECT g.id, g.name, n.num_reviews, {sql.half_up('p.s', 'p.n')} AS avg_price
FROM g JOIN p ON g.id = p.listing_id JOIN n ON g.id = n.listing_id
ORDER BY num_reviews DESC, g.id, g.name NULLS LAST LIMIT 10"""


def listing_price_rollup_report(calendar: DataFrame) -> DataFrame:
    """The per-listing roll-up with its published columns."""
    return listing_price_rollup(calendar).select(
        "listing_id", "priced_days", "priced_sum", "positive_days", "positive_sum",
        "positive_min", "positive_max",
    )


LISTING_PRICE_ROLLUP_SQL = f"""
WITH {_C}
SELECT listing_id, count(price) AS priced_days, sum(price) AS priced_sum,
       count(price) FILTER (WHERE price > 0) AS positive_days,
       sum(price) FILTER (WHERE price > 0) AS positive_sum,
       min(price) FILTER (WHERE price > 0) AS positive_min,
       max(price) FILTER (WHERE price > 0) AS positive_max
FROM c WHERE price IS NOT NULL GROUP BY listing_id"""
