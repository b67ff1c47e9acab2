"""Worked cases and laws of comparable prices, learned prices, activity, the load
audit and the stored market reports."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope import jobs
from rentscope.plans import activity, comparables, flows, price_model, stored_reports

D = dt.date
OLD, NEW = D(2025, 1, 1), D(2025, 4, 1)


def test_comparables_worked_by_hand(spark):
    # Made-up homes around one crossing; 0.01 degrees of latitude are 1.11 km.
    rows = [
        (1, NEW, "home", 2, 10.0, 20.0, "100.00"),
        (2, NEW, "home", 2, 10.01, 20.0, "200.00"),
        (3, NEW, "home", 2, 10.0, 20.01, "100.01"),
        (4, NEW, "home", 2, 10.03, 20.0, "900.00"),  # near 2 only within 2.3 km
        (5, NEW, "home", 4, 10.0, 20.0, "50.00"),  # other capacity
        (6, NEW, "home", 2, 10.0, 20.0, None),
        (7, NEW, None, 2, 10.0, 20.0, "70.00"),
        (1, OLD, "home", 2, 10.0, 20.0, "1.00"),
        (2, NEW, "home", 2, 10.01, 20.0, "200.00"),
    ]
    schema = "id long, snapshot_date date, room_type string, accommodates int, latitude double, longitude double, price string"
    listings = spark.createDataFrame(rows, schema).withColumns(
        {"city": F.lit("c"), "price": F.col("price").cast("decimal(18,2)")}
    )
    got = {r.id: tuple(r)[3:] for r in comparables.price_comparables(listings).collect()}
    assert got == {
        1: (2, 150.01, -33.34),  # 100.01 and 200.00 give 150.005
        2: (2, 100.01, 99.98),
        3: (2, 150.0, -33.33),
        4: (0, None, None),
        5: (0, None, None),
        6: (3, 100.01, None),
        7: (0, None, None),
    }


@pytest.mark.parametrize("crowd", [4096, 3])
def test_comparables_across_the_date_line_match_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(comparables, "_CROWD", crowd)
    rng = np.random.default_rng(5)
    places = [(i, 60 + rng.normal(0, 0.02), (180 + rng.normal(0, 0.04) + 180) % 360 - 180, int(rng.integers(1, 9))) for i in range(150)]
    listings = spark.createDataFrame(places, "id long, latitude double, longitude double, price int").withColumns(
        {"city": F.lit("c"), "snapshot_date": F.lit(NEW), "room_type": F.lit("r"), "accommodates": F.lit(1), "price": F.col("price").cast("decimal(18,2)")}
    )
    lat, lon = np.radians([p[1] for p in places]), np.radians([p[2] for p in places])
    chord = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    near = 2 * 6371 * np.arcsin(np.sqrt(chord)) <= 2
    np.fill_diagonal(near, False)
    price = np.array([p[3] for p in places])
    for row in comparables.price_comparables(listings).collect():
        others = price[near[row.id]]
        assert (row.comparables, row.median_price) == (len(others), float(np.median(others)) if len(others) else None)


def most_rows(plan):
    """The most rows that any step of an executed plan gave."""
    kind, made = plan.getClass().getSimpleName(), plan.metrics().get("numOutputRows")
    if kind == "AdaptiveSparkPlanExec":
        inner = [plan.executedPlan()]
    elif kind.endswith("QueryStageExec"):
        inner = [plan.plan()]
    else:
        inner = [plan.children().apply(i) for i in range(plan.children().size())]
    return max([made.get().value() if made.isDefined() else 0, *map(most_rows, inner)])


def test_comparables_make_no_row_per_pair(spark):
    """300 made-up homes on one street, each with another price, are 90,000 pairs."""
    price = (F.col("id") + 1).cast("decimal(18,2)")
    listings = spark.range(300).withColumns(
        {"city": F.lit("c"), "snapshot_date": F.lit(NEW), "room_type": F.lit("r"), "accommodates": F.lit(1), "price": price}
        | {"latitude": F.lit(10.0), "longitude": 20 + F.col("id") / 1e6}
    )
    compared = comparables.price_comparables(listings)
    assert {r.comparables for r in compared.collect()} == {299}
    assert 300 <= most_rows(compared._jdf.queryExecution().executedPlan()) < 30_000


def test_activity_horizons_and_repeats(spark):
    # Made-up calendar and reviews of listing 1; listing 2 has neither.
    def day(n):
        return NEW + dt.timedelta(days=n)

    listings = spark.createDataFrame([(1, "c", NEW), (1, "c", NEW), (2, "c", NEW)], "id long, city string, snapshot_date date")
    days = [(0, True), (29, True), (30, True), (30, False), (59, None), (60, True), (89, True), (364, True), (365, True), (-1, True)]
    calendar = spark.createDataFrame([(1, "c", NEW, day(n), a) for n, a in days] * 2, "listing_id long, city string, snapshot_date date, calendar_date date, available boolean")
    ages = [(10, 0), (11, 29), (12, 30), (13, 364), (14, 365), (15, -3)]
    dated = [(1, "c", NEW, i, day(-n)) for i, n in ages] + [(1, "c", NEW, 16, None)]
    reviews = spark.createDataFrame(dated * 2, "listing_id long, city string, snapshot_date date, id long, review_date date")
    got = {r.id: tuple(r)[3:] for r in activity.listing_activity(listings, calendar, reviews).collect()}
    assert got == {1: (2, 3, 5, 6, 7, 4, 2, day(-365), day(3)), 2: (None,) * 4 + (0, 0, 0, None, None)}


def priced_listings(spark, factor):
    """Made-up listings whose price depends on capacity and neighbourhood; every tenth is a placeholder."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        size, place = int(rng.integers(1, 9)), int(rng.integers(0, 5))
        price = 500_000 if i % 10 == 0 else round(40 * size * (1 + place) * float(np.exp(rng.normal(0, 0.1))), 2)
        for when in ((OLD,), (OLD, NEW), (NEW,))[i % 3]:
            asked = price if when == OLD else price * factor
            rows.append((i, "c", when, Decimal(str(round(asked, 2))), None if i % 7 == 0 else size, f"n{place}" if when == OLD or i % 5 else "unseen"))
    table = spark.createDataFrame(rows, "id long, city string, snapshot_date date, price decimal(18,2), accommodates int, neighbourhood_cleansed string")
    others = {c: F.lit(None).cast("string") for c in price_model.FEATURES if c not in table.columns}
    return table.withColumns(others)


def test_learned_prices(spark):
    listings = priced_listings(spark, 1)
    got = price_model.listing_price_model(listings).toPandas()
    assert len(got) == 266 and got["is_new"].sum() == 133 and (got["suggested_price"] > 0).all()
    fair = got[got["is_new"] & (got["price"] < 100_000)]
    price = fair["price"].astype(float)
    learned = listings.filter(F.col("snapshot_date") == OLD).agg(F.median("price")).first()[0]
    error = np.abs(np.log(fair["suggested_price"] / price)).mean()
    assert error < 0.6 * np.abs(np.log(float(learned) / price)).mean()
    raised = price_model.listing_price_model(priced_listings(spark, 3)).toPandas()
    before, after = (t.set_index("id")["suggested_price"].sort_index() for t in (got, raised))
    assert np.allclose(before, after, rtol=1e-6)


def test_learned_prices_with_little_to_learn_from(spark):
    rows = priced_listings(spark, 1)
    nothing = price_model.listing_price_model(rows.filter(F.col("snapshot_date") == NEW))
    assert nothing.filter("suggested_price IS NOT NULL OR NOT is_new").count() == 0
    single = price_model.listing_price_model(rows.filter((F.col("snapshot_date") == NEW) | (F.col("id") == 3)))
    assert single.select("suggested_price").distinct().count() == 1


def test_stored_reports_equal_single_runs(spark, data_root, tmp_path):
    data, name = os.path.join(data_root, "sf0.001"), f"test_{uuid.uuid4().hex[:8]}"
    reports = jobs.stored_market_reports(spark, data, str(tmp_path / "wh"), name)
    databases = spark.catalog.listDatabases()
    city, day = reports.filter("report = 'most_reviewed_listings'").select("city", "snapshot_date").orderBy("city", "snapshot_date").first()
    rows = sorted(tuple(r) for r in reports.collect() if (r.city, r.snapshot_date) == (city, day))
    for report in flows.ANALYSES:
        single = flows.stored_analysis(spark, report, name, city=city, snapshot_date=day).collect()
        texts = [[f"{v:.2f}" if isinstance(v, float) else v if v is None else str(v) for v in r] for r in single]
        assert [r[4] for r in rows if r[2] == report] == texts, report
    filtered = stored_reports.market_reports(spark, name, city=city, snapshot_date=day)
    assert sorted(tuple(r) for r in filtered.collect()) == rows
    assert spark.catalog.listDatabases() == databases


def test_a_snapshot_without_prices_has_an_overview(spark, tmp_path):
    # Made-up tables: only reviews exist for the snapshot.
    raw = {
        "listings": spark.createDataFrame([], "id long, name string, host_id long, host_name string, neighbourhood_cleansed string, property_type string, room_type string, accommodates string, number_of_reviews string, review_scores_rating string, source_file string"),
        "calendar": spark.createDataFrame([], "listing_id long, date string, available string, price string, source_file string"),
        "reviews": spark.createDataFrame([(1, 2, "2025-01-05", 3, "A", "ok", "c_2025-04-01_reviews.csv")], "listing_id long, id long, date string, reviewer_id long, reviewer_name string, comments string, source_file string"),
    }
    name = f"test_{uuid.uuid4().hex[:8]}"
    flows.publish_partitioned_tables(spark, raw, str(tmp_path / "wh"), name)
    got = sorted(tuple(r)[2:] for r in stored_reports.market_reports(spark, name).collect())
    assert got == [
        ("market_overview", 1, ["0", None, None, None, "0", "0", "0"]),
        ("monthly_reviews", 1, ["2025-01", "1"]),
        ("top_reviewers", 1, ["3", "A", "1", "2025-01-05", "2025-01-05"]),
    ]
