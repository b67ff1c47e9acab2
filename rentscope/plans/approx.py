"""Approximate and robust variants of the market reports for very large inputs.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``,
lgConfigK 14, about 0.8% relative error, exact in its list and set modes for
small counts), so partial aggregates stay a few kilobytes per group no matter
how many distinct ids flow through.  Price quantiles are computed as exact
weighted ranks over distinct prices, which are far fewer than calendar rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions import mean_half_up, round_half_up
from rentscope import sql as _sql
from rentscope.plans.market import MARKET_OVERVIEW_SQL
from rentscope.operators.rollup import join_priced_days, listing_price_rollup

LG_CONFIG_K = 14


def approx_distinct(col: str, lg_config_k: int = LG_CONFIG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k))


def approx_market_overview(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """The one-row market summary with sketch-based distinct counts."""
    rows = join_priced_days(
        listings.select("id", "room_type", "neighbourhood_cleansed", "host_id"),
        listing_price_rollup(calendar),
        positive=False,
    )
    return rows.agg(
        approx_distinct("id").alias("total_listings"),
        mean_half_up(F.sum("price_sum"), F.sum("days")).alias("avg_price"),
        round_half_up(F.min("price_min")).alias("min_price"),
        round_half_up(F.max("price_max")).alias("max_price"),
        approx_distinct("room_type").alias("unique_room_types"),
        approx_distinct("neighbourhood_cleansed").alias("unique_neighbourhoods"),
        approx_distinct("host_id").alias("unique_hosts"),
    ).select(
        F.coalesce("total_listings", F.lit(0)).alias("total_listings"),
        "avg_price",
        "min_price",
        "max_price",
        F.coalesce("unique_room_types", F.lit(0)).alias("unique_room_types"),
        F.coalesce("unique_neighbourhoods", F.lit(0)).alias("unique_neighbourhoods"),
        F.coalesce("unique_hosts", F.lit(0)).alias("unique_hosts"),
    )


def approx_reviewers_by_month(reviews: DataFrame) -> DataFrame:
    """Review rows (exact) and distinct reviewers (sketch) per review month."""
    return (
        reviews.filter(F.col("review_date").isNotNull())
        .groupBy(F.date_format("review_date", "yyyy-MM").alias("review_month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            approx_distinct("reviewer_id").alias("reviewers"),
        )
    )


def approx_price_quantiles(
    listings: DataFrame, calendar: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9)
) -> DataFrame:
    """Median and 90th percentile of positive calendar prices per
    neighbourhood over the id-only join of listings with the calendar.

    Each calendar price is weighted by the number of listing rows of its id
    in the neighbourhood, so the join is never expanded; the quantile is the
    first distinct price whose cumulative weight reaches ``ceil(q * rows)``.
    """
    # The positive-price test is applied to an aggregate of the group (equal
    # to its price), so it is not pushed below the aggregation, where it would
    # parse every calendar price a second time.
    prices = (
        calendar.groupBy("listing_id", "price")
        .agg(F.count(F.lit(1)).alias("days"), F.max("price").alias("group_price"))
        .filter(F.col("group_price") > 0)
        .drop("group_price")
    )
    copies = (
        listings.filter(F.col("neighbourhood_cleansed").isNotNull())
        .groupBy(F.col("id").alias("listing_id"), "neighbourhood_cleansed")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    weighted = (
        prices.join(copies, "listing_id")
        .groupBy("neighbourhood_cleansed", "price")
        .agg(F.sum(F.col("days") * F.col("copies")).alias("weight"))
    )
    ordered = Window.partitionBy("neighbourhood_cleansed").orderBy("price").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("neighbourhood_cleansed")
    ranked = weighted.select(
        "neighbourhood_cleansed",
        "price",
        F.sum("weight").over(ordered).alias("cumulative"),
        F.sum("weight").over(whole).alias("rows"),
    )
    picks = [
        F.min(F.when(F.col("cumulative") >= F.ceil(F.col("rows") * q), F.col("price")))
        .cast("double")
        .alias(f"p{round(q * 100)}")
        for q in quantiles
    ]
    return ranked.groupBy("neighbourhood_cleansed").agg(
        F.max("rows").cast("bigint").alias("rows"), *picks
    )




# DuckDB statements giving the exact values the estimates approximate.


APPROX_MARKET_OVERVIEW_SQL = MARKET_OVERVIEW_SQL

APPROX_REVIEWERS_BY_MONTH_SQL = f"""
WITH r AS ({_sql.CLEAN_REVIEWS})
SELECT strftime(review_date, '%Y-%m') AS review_month, count(*) AS reviews,
       count(DISTINCT reviewer_id) AS reviewers
FROM r WHERE review_date IS NOT NULL GROUP BY 1"""

APPROX_PRICE_QUANTILES_SQL = f"""
WITH l AS ({_sql.CLEAN_LISTINGS}), c AS ({_sql.CLEAN_CALENDAR}),
j AS (SELECT l.neighbourhood_cleansed, c.price FROM l JOIN c ON l.id = c.listing_id
      WHERE c.price > 0 AND l.neighbourhood_cleansed IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY neighbourhood_cleansed ORDER BY price) AS rk,
             count(*) OVER (PARTITION BY neighbourhood_cleansed) AS n FROM j)
SELECT neighbourhood_cleansed, max(n) AS rows,
       CAST(min(price) FILTER (WHERE rk = ceil(0.5 * n)) AS DOUBLE) AS p50,
       CAST(min(price) FILTER (WHERE rk = ceil(0.9 * n)) AS DOUBLE) AS p90
FROM r GROUP BY neighbourhood_cleansed"""
