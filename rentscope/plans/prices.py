"""Price quality and price outlook.

``price_outliers`` flags calendar prices that cannot be real nightly rates
(scraper placeholders, non-positive amounts, amounts far from the listing's
own median) so that analyses can drop them first.  ``price_forecast``
projects each neighbourhood's asking price and occupancy to the next
snapshot with a least-squares trend over its snapshot history.
``city_price_index`` follows a city's prices like for like.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope import sql as _sql
from rentscope.functions import mean_half_up
from rentscope.operators.spread import join_in_parts, tasks_for
from rentscope.plans.history import snapshot_pairs

# Scrapers publish $500,000.00 and above as a placeholder for "no price".
PLACEHOLDER_PRICE = 500000
# A positive price more than this factor away from its listing's median is implausible.
MEDIAN_FACTOR = 10


def listing_medians(calendar: DataFrame) -> DataFrame:
    """Median positive price per listing (placeholders excluded; the lower of two middle prices).

    A listing repeats few prices over its days, so days are counted per price
    first and only these counts are sorted.
    """
    plausible = (F.col("price") > 0) & (F.col("price") < PLACEHOLDER_PRICE)
    alike = calendar.filter(plausible).groupBy("listing_id", "price").agg(F.count("*").alias("days"))
    listing = Window.partitionBy("listing_id")
    up_to = F.sum("days").over(listing.orderBy("price"))
    return (
        alike.select("listing_id", "price", up_to.alias("up_to"), F.sum("days").over(listing).alias("total"))
        .filter(F.col("up_to") * 2 >= F.col("total"))
        .groupBy("listing_id")
        .agg(F.min("price").cast("double").alias("listing_median"))
    )


def price_flag(*, placeholder: float = PLACEHOLDER_PRICE, factor: float = MEDIAN_FACTOR) -> Column:
    """``placeholder``, ``non_positive``, ``far_from_median`` or NULL for a
    plausible (or missing) ``price``, given its ``listing_median``."""
    price = F.col("price")
    median = F.col("listing_median")
    return (
        F.when(price.isNull(), F.lit(None).cast("string"))
        .when(price >= placeholder, F.lit("placeholder"))
        .when(price <= 0, F.lit("non_positive"))
        .when(
            median.isNotNull() & ((price > median * factor) | (price * factor < median)),
            F.lit("far_from_median"),
        )
    )


def flag_prices(calendar: DataFrame, **kwargs) -> DataFrame:
    """The calendar with each price's ``price_flag`` and its listing's median
    positive price."""
    priced = join_in_parts(calendar, listing_medians(calendar), ["listing_id"], "left", tasks_for(calendar))
    return priced.withColumn("price_flag", price_flag(**kwargs))


def drop_implausible_prices(calendar: DataFrame, **kwargs) -> DataFrame:
    """The calendar with flagged prices set to NULL (rows are kept)."""
    flagged = flag_prices(calendar, **kwargs)
    cols = [F.when(F.col("price_flag").isNull(), F.col("price")).alias("price") if c == "price" else F.col(c) for c in calendar.columns]
    return flagged.select(*cols)


def price_outliers(calendar: DataFrame, **kwargs) -> DataFrame:
    """Flagged calendar rows with the reason and the listing's median."""
    return flag_prices(calendar, **kwargs).filter(F.col("price_flag").isNotNull()).select(
        "listing_id",
        "calendar_date",
        "city",
        "snapshot_date",
        "price",
        "price_flag",
        "listing_median",
    )


def neighbourhood_history(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per city, neighbourhood and snapshot: mean plausible asking price over
    the snapshot's own calendar days and the share of days not available."""
    keys = ["listing_id", "city", "snapshot_date"]
    # A listing repeats few prices over its days, so days are counted per
    # price first and only these counts meet the medians.
    alike = calendar.groupBy(*keys, "price", "available").agg(F.count("*").alias("days"))
    plausible = price_flag().isNull() & F.col("price").isNotNull()
    days = (
        alike.join(listing_medians(calendar), "listing_id", "left")
        .groupBy(*keys)
        .agg(
            F.sum(F.when(plausible, (F.col("price") * F.col("days")).cast("decimal(28,2)"))).alias("price_sum"),
            F.coalesce(F.sum(F.when(plausible, F.col("days"))), F.lit(0)).alias("priced_days"),
            F.coalesce(F.sum(F.when(F.col("available").isNotNull(), F.col("days"))), F.lit(0)).alias("known_days"),
            F.coalesce(F.sum(F.when(~F.col("available"), F.col("days"))), F.lit(0)).alias("taken_days"),
        )
        .withColumnRenamed("listing_id", "id")
    )
    homes = listings.filter(F.col("neighbourhood_cleansed").isNotNull()).select(
        "id", "city", "snapshot_date", "neighbourhood_cleansed"
    ).distinct()
    return (
        homes.join(days, ["id", "city", "snapshot_date"])
        .groupBy("city", "neighbourhood_cleansed", "snapshot_date")
        .agg(
            F.sum("price_sum").alias("price_sum"),
            F.sum("priced_days").alias("priced_days"),
            F.sum("known_days").alias("known_days"),
            F.sum("taken_days").alias("taken_days"),
        )
        .select(
            "city",
            "neighbourhood_cleansed",
            "snapshot_date",
            mean_half_up(F.col("price_sum"), F.col("priced_days")).alias("avg_price"),
            F.try_divide(F.col("taken_days"), F.col("known_days")).alias("occupancy"),
        )
    )


def price_forecast(listings: DataFrame, calendar: DataFrame, horizon_days: int | None = None) -> DataFrame:
    """Next-snapshot forecast of mean asking price and occupancy per
    neighbourhood: a least-squares line over (days since epoch, value) of
    every snapshot, evaluated ``horizon_days`` after the last snapshot
    (default: the neighbourhood's mean gap between snapshots).  With a
    single snapshot the forecast is that snapshot's value."""
    hist = neighbourhood_history(listings, calendar).withColumn(
        "x", F.datediff("snapshot_date", F.lit(dt.date(1970, 1, 1))).cast("double")
    )
    fit = hist.groupBy("city", "neighbourhood_cleansed").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
        F.max_by("avg_price", "snapshot_date").alias("last_avg_price"),
        F.max_by("occupancy", "snapshot_date").alias("last_occupancy"),
        F.regr_slope("avg_price", "x").alias("price_slope"),
        F.regr_intercept("avg_price", "x").alias("price_intercept"),
        F.regr_slope("occupancy", "x").alias("occupancy_slope"),
        F.regr_intercept("occupancy", "x").alias("occupancy_intercept"),
    )
    gap = (
        F.lit(horizon_days)
        if horizon_days is not None
        else F.when(
            F.col("snapshots") > 1,
            F.round(F.datediff("last_snapshot", "first_snapshot") / (F.col("snapshots") - 1)),
        ).otherwise(F.lit(0))
    ).cast("int")
    target = F.date_add("last_snapshot", gap)
    tx = F.datediff(target, F.lit(dt.date(1970, 1, 1))).cast("double")
    price = F.coalesce(F.col("price_intercept") + F.col("price_slope") * tx, F.col("last_avg_price"))
    occupancy = F.coalesce(
        F.col("occupancy_intercept") + F.col("occupancy_slope") * tx, F.col("last_occupancy")
    )
    return fit.select(
        "city",
        "neighbourhood_cleansed",
        "snapshots",
        "last_snapshot",
        "last_avg_price",
        "last_occupancy",
        target.alias("forecast_date"),
        F.round(price, 2).alias("forecast_avg_price"),
        F.least(F.greatest(occupancy, F.lit(0.0)), F.lit(1.0)).alias("forecast_occupancy"),
    )


def city_price_index(calendar: DataFrame) -> DataFrame:
    """Each city's price level over its snapshots; its first is 100.

    Only nights that a listing priced in two consecutive snapshots count, so
    listings that come or go don't move the index.  ``change`` is the geometric
    mean of their new prices over their old ones.
    """
    night = ["city", "listing_id", "calendar_date"]
    by_night = Window.partitionBy(*night).orderBy("snapshot_date")
    mean_price = F.sum("price").cast("double") / F.count("price")
    priced = (
        calendar.filter((F.col("price") > 0) & F.col("calendar_date").isNotNull() & F.col("snapshot_date").isNotNull())
        .select(*night, "snapshot_date", "price")
        # One shuffle serves the mean prices and the step from snapshot to snapshot.
        .repartition(tasks_for(calendar), *night)
        .groupBy(*night, "snapshot_date")
        .agg(F.log(mean_price).alias("level"))
    )
    steps = priced.select(
        "city",
        "snapshot_date",
        F.lag("snapshot_date").over(by_night).alias("shared_with"),
        (F.col("level") - F.lag("level").over(by_night)).alias("growth"),
    )
    matched = steps.groupBy("city", "snapshot_date", F.col("shared_with").alias("previous_snapshot")).agg(
        F.count("growth").alias("matched_days"), F.avg("growth").alias("growth")
    )
    so_far = Window.partitionBy("city").orderBy("snapshot_date")
    return (
        snapshot_pairs(calendar)
        .join(matched, ["city", "snapshot_date", "previous_snapshot"], "left")
        .select(
            "city",
            "snapshot_date",
            F.coalesce("matched_days", F.lit(0)).alias("matched_days"),
            F.exp("growth").alias("change"),
            (100 * F.exp(F.coalesce(F.sum("growth").over(so_far), F.lit(0.0)))).alias("price_index"),
        )
    )


CITY_PRICE_INDEX_SQL = f"""
WITH c AS ({_sql.CLEAN_CALENDAR}),
d AS (SELECT city, snapshot_date, listing_id, calendar_date, avg(CAST(price AS DOUBLE)) AS price
      FROM c WHERE price > 0 AND calendar_date IS NOT NULL GROUP BY ALL),
s AS (SELECT city, snapshot_date, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS prev
      FROM (SELECT DISTINCT city, snapshot_date FROM c WHERE snapshot_date IS NOT NULL)),
m AS (SELECT s.city, s.snapshot_date, count(o.price) AS matched_days, exp(avg(ln(n.price / o.price))) AS change
      FROM s LEFT JOIN (d n JOIN d o ON n.city = o.city AND n.listing_id = o.listing_id AND n.calendar_date = o.calendar_date)
        ON n.city = s.city AND n.snapshot_date = s.snapshot_date AND o.snapshot_date = s.prev
      GROUP BY ALL)
SELECT *, 100 * product(coalesce(change, 1)) OVER (PARTITION BY city ORDER BY snapshot_date) AS price_index FROM m"""
