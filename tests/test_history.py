"""Laws and brute-force checks of the snapshot-history and price reports."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from rentscope import jobs
from rentscope.plans import history, prices

D = dt.date


def test_merge_one_snapshot_at_a_time_equals_all_at_once(spark, data_root):
    listings = jobs.listings(spark, os.path.join(data_root, "sf0.001"), None)
    dates = sorted(r[0] for r in listings.select("snapshot_date").distinct().collect())
    current = None
    for day in reversed(dates):  # any order gives the same table
        current = history.merge_current_listings(current, listings.filter(F.col("snapshot_date") == day))
        current = spark.createDataFrame(current.collect(), current.schema)
    stepwise = sorted(history.with_active_flag(current).collect())
    assert stepwise == sorted(history.current_listings(listings).collect())


def test_inferred_bookings_small_case(spark):
    # Made-up calendar of one listing over two snapshots of one city.
    rows = [
        (1, D(2025, 1, 5), True, "c", D(2025, 1, 1)),
        (1, D(2025, 1, 6), False, "c", D(2025, 1, 1)),
        (1, D(2025, 1, 7), None, "c", D(2025, 1, 1)),
        (1, D(2025, 1, 5), False, "c", D(2025, 4, 1)),
        (1, D(2025, 1, 6), True, "c", D(2025, 4, 1)),
        (1, D(2025, 1, 6), False, "c", D(2025, 4, 1)),
        (1, D(2025, 5, 1), True, "c", D(2025, 4, 1)),
        (2, D(2025, 5, 1), True, "c", D(2025, 4, 1)),
    ]
    cal = spark.createDataFrame(rows, "listing_id long, calendar_date date, available boolean, city string, snapshot_date date")
    got = [tuple(r) for r in history.inferred_bookings(cal).collect()]
    assert got == [(1, "c", D(2025, 4, 1), D(2025, 1, 1), 2, 1, 1)]


def test_hosts_entering_and_leaving(spark):
    # Made-up hosts of one city: 8 stays, 9 leaves and returns, 7 enters last.
    first, second, third = D(2025, 1, 1), D(2025, 4, 1), D(2025, 7, 1)
    rows = [(1, 8, first), (1, 8, second), (1, 8, third), (2, 9, first), (3, 9, first), (2, 9, third), (4, 7, third)]
    listings = spark.createDataFrame([("c", *r) for r in rows], "city string, id long, host_id long, snapshot_date date")
    got = sorted(tuple(r)[1:] for r in history.host_churn(listings).collect())
    assert got == [
        (second, 9, first, "left", 2),
        (third, 7, second, "entered", 1),
        (third, 9, second, "entered", 1),
    ]


def test_keywords_are_whole_words_of_first_copies(spark):
    # Made-up reviews: 1 is edited in a later snapshot, 2 holds words that only look alike.
    old, new = D(2025, 1, 1), D(2025, 4, 1)
    rows = [
        (1, 5, "GREAT, great. Ótimo!", old, "a"),
        (1, 5, "dirty", new, "b"),
        (2, 5, "otimo greatest cleané unclean noise2", new, "b"),
        (3, 5, None, new, "b"),
        (4, 6, "great", new, "b"),
    ]
    reviews = spark.createDataFrame(rows, "id long, listing_id long, comments string, snapshot_date date, source_file string")
    listings = spark.createDataFrame(
        [(5, "c", "North", old, "a"), (5, "c", None, new, "b"), (6, "c", None, new, "b")],
        "id long, city string, neighbourhood_cleansed string, snapshot_date date, source_file string",
    )
    got = sorted(tuple(r) for r in history.review_sentiment_keywords(reviews, listings).collect())
    assert got == [("c", "North", "great", "positive", 1), ("c", "North", "ótimo", "positive", 1)]


def test_late_review_small_case(spark):
    # Made-up rows: review 1 is missing from the snapshot of April, review 2 is not.
    reviews = spark.createDataFrame(
        [(1, 5, D(2025, 3, 1), 0, "c", D(2025, 7, 1), "b"), (2, 5, D(2025, 3, 1), 0, "c", D(2025, 4, 1), "a")],
        "id long, listing_id long, review_date date, reviewer_id long, city string, snapshot_date date, source_file string",
    )
    listings = spark.createDataFrame(
        [("c", d, 5) for d in (D(2025, 1, 1), D(2025, 4, 1), D(2025, 7, 1))], "city string, snapshot_date date, id long"
    )
    got = [tuple(r) for r in history.late_reviews(reviews, listings).collect()]
    assert got == [(1, 5, "c", D(2025, 3, 1), D(2025, 4, 1), D(2025, 7, 1), 122)]


def test_price_outliers_flags(spark):
    rows = [(1, D(2025, 1, d), Decimal(p), "c", D(2025, 1, 1)) for d, p in
            [(1, "100"), (2, "110"), (3, "90"), (4, "500000"), (5, "0"), (6, "5000"), (7, "105")]]
    cal = spark.createDataFrame(rows, "listing_id long, calendar_date date, price decimal(18,2), city string, snapshot_date date")
    got = {r.calendar_date.day: r.price_flag for r in prices.price_outliers(cal).collect()}
    assert got == {4: "placeholder", 5: "non_positive", 6: "far_from_median"}
    kept = prices.drop_implausible_prices(cal).filter(F.col("price").isNotNull()).count()
    assert kept == 4


def test_price_forecast_matches_least_squares(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    listings, calendar = jobs.listings(spark, data), jobs.calendar(spark, data)
    hist = prices.neighbourhood_history(listings, calendar).toPandas()
    out = prices.price_forecast(listings, calendar).toPandas()
    epoch = dt.date(1970, 1, 1)
    for _, row in out.iterrows():
        h = hist[(hist.city == row.city) & (hist.neighbourhood_cleansed == row.neighbourhood_cleansed)]
        h = h.dropna(subset=["avg_price"])
        x = np.array([(d - epoch).days for d in h.snapshot_date], dtype=float)
        target = (row.forecast_date - epoch).days
        if len(set(x)) > 1:
            slope, intercept = np.polyfit(x, h.avg_price.to_numpy(), 1)
            assert abs(round(intercept + slope * target, 2) - row.forecast_avg_price) < 0.02
        elif len(x) == 1:
            assert abs(row.forecast_avg_price - h.avg_price.iloc[0]) < 0.01


def test_forecast_with_unknown_availability(spark):
    # Made-up rows: one listing whose availability is never known.
    listings = spark.createDataFrame(
        [(1, "c", D(2025, 1, 1), "N"), (1, "c", D(2025, 4, 1), "N")],
        "id long, city string, snapshot_date date, neighbourhood_cleansed string",
    )
    calendar = spark.createDataFrame(
        [(1, "c", D(2025, 1, 1), None, Decimal("100")), (1, "c", D(2025, 4, 1), None, Decimal("110"))],
        "listing_id long, city string, snapshot_date date, available boolean, price decimal(18,2)",
    )
    (row,) = prices.price_forecast(listings, calendar).collect()
    assert row.last_occupancy is None and row.forecast_avg_price == 120.0
