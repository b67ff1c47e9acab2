"""Large tables are shuffled to tasks by their number of rows, not by their compressed size."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from rentscope.operators import spread
from rentscope.plans import history, prices, timelines

ROWS = 4000


@pytest.fixture
def calendar(spark, monkeypatch):
    """Made-up calendar rows for 40 tasks."""
    monkeypatch.setattr(spread, "ROWS_PER_TASK", ROWS // 40)
    return spark.range(ROWS).select(
        (F.col("id") % 20).alias("listing_id"),
        F.lit("porto").alias("city"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 4 * 90).cast("int")).alias("snapshot_date"),
        F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 50).cast("int")).alias("calendar_date"),
        (F.col("id") % 3 == 0).alias("available"),
        (F.col("id") % 7 + 50).cast("decimal(18,2)").alias("price"),
    )


def tasks(df) -> list[int]:
    """The numbers of tasks that the plan of ``df`` fixes for its shuffles."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan)]


# Booked stays shuffle twice: by day to compare snapshots, and by listing to find runs of days.
@pytest.mark.parametrize(
    ("report", "shuffles"), [(history.inferred_bookings, [40]), (timelines.booked_stays, [40, 40]), (prices.city_price_index, [40])]
)
def test_calendar_days_are_dealt_by_rows(calendar, report, shuffles):
    assert tasks(report(calendar)) == shuffles


def test_raw_calendar_days_are_dealt_by_rows(calendar):
    raw = calendar.select("listing_id", F.col("calendar_date").cast("string").alias("date"), "price", F.lit("f").alias("source_file"))
    assert tasks(history.calendar_duplicates(raw)) == [40]


def test_prices_meet_their_medians_dealt_by_rows(calendar):
    assert set(tasks(prices.price_outliers(calendar))) == {40}


def test_median_counts_every_day_of_a_price(spark):
    """Days with made-up prices; without the placeholder and the free night, listing 1 has 10, 10, 10, 40 and 50."""
    rows = [(1, p) for p in (10, 10, 10, 40, 50, 0, 900_000)] + [(2, 30), (2, 20), (3, None)]
    calendar = spark.createDataFrame(rows, "listing_id bigint, price int")
    assert {r["listing_id"]: r["listing_median"] for r in prices.listing_medians(calendar).collect()} == {1: 10.0, 2: 20.0}
