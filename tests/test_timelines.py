"""Worked cases and laws of listing versions, stays, prices at review time, income
and the price index."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import duck
from rentscope import jobs
from rentscope.plans import history, prices, timelines

D = dt.date
S1, S2, S3, S4 = D(2025, 1, 1), D(2025, 4, 1), D(2025, 7, 1), D(2025, 10, 1)


def appearances(spark, rows):
    """Made-up listings ``(id, snapshot, capacity)`` of one city."""
    fixed = {"neighbourhood_cleansed": "n", "property_type": "p", "room_type": "r"}
    df = spark.createDataFrame(rows, "id long, snapshot_date date, accommodates int")
    return df.withColumns(
        {k: F.lit(v) for k, v in fixed.items()}
        | {"host_id": F.lit(7).cast("long"), "minimum_nights": F.lit(None).cast("int"), "city": F.lit("c")}
        | {"source_file": F.concat(F.lit("c_"), "snapshot_date")}
    )


def versions(df):
    return sorted((r.id, r.valid_from, r.valid_to, r.snapshots, r.accommodates) for r in df.collect())


def test_versions_end_with_changes_and_gaps(spark, tmp_path):
    rows = [(1, S1, 2), (1, S2, 2), (1, S3, 3), (1, S4, 2), (2, S1, None), (2, S2, None), (2, S4, None), (3, S3, 1), (3, S3, 1)]
    found = timelines.listing_versions(spark, appearances(spark, rows), str(tmp_path / "versions"))
    assert versions(found) == [
        (1, S1, S3, 2, 2),
        (1, S3, S4, 1, 3),
        (1, S4, None, 1, 2),
        (2, S1, S3, 2, None),
        (2, S4, None, 1, None),
        (3, S3, S4, 1, 1),
    ]


def test_versions_extended_by_each_snapshot_equal_all_at_once(spark, data_root, tmp_path):
    listings = jobs.listings(spark, os.path.join(data_root, "sf0.001"), ("id", "source_file", *timelines.TRACKED)).cache()
    dates = sorted(r[0] for r in listings.select("snapshot_date").distinct().collect() if r[0])
    location = str(tmp_path / "versions")
    for n, day in enumerate(dates):
        one = listings.filter(F.col("snapshot_date") == day)
        stepwise = timelines.listing_versions(spark, one, location, extend=n > 0)
    again = timelines.listing_versions(spark, one, location, extend=True)
    at_once = timelines.listing_versions(spark, listings, str(tmp_path / "at_once"))
    expected = sorted(map(str, at_once.collect()))
    assert sorted(map(str, stepwise.collect())) == expected
    assert sorted(map(str, again.collect())) == expected
    for day in dates:
        valid = at_once.filter((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
        here = listings.filter(F.col("snapshot_date") == day)
        cities = here.select("city").distinct()
        ids = here.select("id", "city").distinct()
        assert sorted(valid.join(cities, "city", "left_semi").select("id", "city").collect()) == sorted(ids.collect())


def test_stays_are_runs_of_booked_days(spark):
    # Made-up calendar of one listing: days 1-3 and 5 are booked, day 4 is unknown, day 6 was never free.
    first = D(2024, 12, 30)
    before = [True, True, True, True, True, False]
    after = [False, False, False, None, False, False]
    rows = [
        (1, "c", snapshot, first + dt.timedelta(days=n), state)
        for snapshot, states in ((S1, before), (S2, after))
        for n, state in enumerate(states)
    ]
    schema = "listing_id long, city string, snapshot_date date, calendar_date date, available boolean"
    stays = timelines.booked_stays(spark.createDataFrame(rows * 2, schema))
    got = sorted((r.check_in, r.check_out, r.nights, r.previous_snapshot) for r in stays.collect())
    assert got == [(first, D(2025, 1, 2), 3, S1), (D(2025, 1, 3), D(2025, 1, 4), 1, S1)]


def test_nights_of_stays_add_up_to_booked_days(spark, data_root):
    calendar = jobs.calendar(spark, os.path.join(data_root, "sf0.001"))
    keys = ["listing_id", "city", "snapshot_date"]
    nights = timelines.booked_stays(calendar).groupBy(*keys).agg(F.sum("nights").alias("n"))
    booked = history.inferred_bookings(calendar).filter("booked > 0").select(*keys, F.col("booked").alias("n"))
    assert sorted(nights.collect()) == sorted(booked.collect())


def priced(spark, rows):
    """Made-up listings ``(id, snapshot, price, minimum_nights)`` of one city."""
    df = spark.createDataFrame(rows, "id long, snapshot_date date, price int, minimum_nights int")
    return df.withColumns(
        {"price": F.col("price").cast("decimal(18,2)"), "city": F.lit("c"), "source_file": F.concat(F.lit("c_"), "snapshot_date")}
    )


def reviewed(spark, rows):
    """Made-up reviews ``(id, listing, date)``, each published twice."""
    df = spark.createDataFrame(rows * 2, "id long, listing_id long, review_date date")
    return df.withColumns({"city": F.lit("c"), "reviewer_id": F.lit(1), "snapshot_date": F.lit(S4), "source_file": F.lit("f")})


def test_price_at_review_time(spark):
    listings = priced(spark, [(1, S1, 100, 1), (1, S2, None, 1), (1, S3, 300, 1), (1, S3, 300, 1), (2, S1, 0, 1)])
    dates = [(10, 1, D(2024, 12, 31)), (11, 1, S1), (12, 1, S2), (13, 1, S3), (14, 1, None), (15, 2, S3), (16, None, S3)]
    got = {r.id: (r.price, r.price_snapshot) for r in timelines.review_price_asof(reviewed(spark, dates), listings).collect()}
    assert got == {
        10: (None, None),
        11: (Decimal(100), S1),
        12: (Decimal(100), S1),
        13: (Decimal(300), S3),
        14: (None, None),
        15: (None, None),
        16: (None, None),
    }


def test_income_of_the_past_year(spark):
    listings = priced(
        spark,
        [(1, S2, 100, 9), (1, S4, 200, 5), (2, S4, 50, None), (3, S4, None, 1), (4, S4, 10, 100), (5, S2, 10, 1)],
    )
    dates = [
        (10, 1, S1),  # before any price: takes the first later one, 100
        (11, 1, S4),
        (12, 1, D(2024, 10, 1)),  # a year earlier: too old
        (13, 1, D(2025, 10, 2)),  # after the snapshot
        (14, 3, S2),
        *((20 + n, 4, S4) for n in range(5)),
    ]
    got = {r.id: tuple(r)[3:] for r in timelines.estimated_income(listings, reviewed(spark, dates)).collect()}
    assert got == {
        1: (2, 150.0, 20.0, 3000.0),
        2: (0, None, 0.0, 0.0),
        3: (1, None, 6.0, None),
        4: (5, 10.0, 255.0, 2550.0),
    }


def test_price_index_follows_matched_nights_only(spark):
    # Made-up prices: night 1 doubles and night 2 rises eightfold; listing 2 comes and goes.
    nights = [
        (1, S1, 1, 10), (1, S1, 2, 10), (2, S1, 1, 999),
        (1, S2, 1, 20), (1, S2, 2, 70), (1, S2, 2, 90), (3, S2, 1, 5),
        (3, S3, 2, 5), (3, S3, 1, 0),
        (3, S4, 2, 10),
    ]
    calendar = spark.createDataFrame(nights, "listing_id long, snapshot_date date, day int, price int").withColumns(
        {"city": F.lit("c"), "calendar_date": F.date_add(F.lit(S4), F.col("day")), "price": F.col("price").cast("decimal(18,2)")}
    )
    got = [tuple(r)[1:] for r in prices.city_price_index(calendar).orderBy("snapshot_date").collect()]
    assert [(r[0], r[1]) for r in got] == [(S1, 0), (S2, 2), (S3, 0), (S4, 1)]
    assert [r[2] for r in got] == [None, pytest.approx(4.0), None, pytest.approx(2.0)]
    assert [r[3] for r in got] == pytest.approx([100, 400, 400, 800])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_index_against_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip("no such copy of the tables")
    got = sorted((tuple(r) for r in jobs.city_price_index(spark, data_dir).collect()), key=str)
    expected = sorted(duck(data_dir).sql(prices.CITY_PRICE_INDEX_SQL).fetchall(), key=str)
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    for one, other in zip(got, expected, strict=True):
        assert one[3] == (other[3] if other[3] is None else pytest.approx(other[3], rel=1e-9))
        assert one[4] == pytest.approx(other[4], rel=1e-9)
