"""The eleven market analyses on a tiny cleaned dataset with hand-computed
answers.  The rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rentscope.plans import market

LISTINGS = [
    (1, "Loft", "h1", "Ana", "Centro", "Flat", "Entire", 2, 2, 5.0),
    (2, "Suite", "h1", "Ana", "Centro", "Flat", "Private", 1, 0, 4.0),
    (3, "Casa", "h2", "Bia", "Praia", "House", "Entire", 2, 1, None),
    (4, "Vazio", "h3", "Caio", None, "House", "Entire", 4, 0, 3.0),
]
LISTINGS_SCHEMA = (
    "id long, name string, host_id string, host_name string, neighbourhood_cleansed string, "
    "property_type string, room_type string, accommodates int, number_of_reviews int, "
    "review_scores_rating double"
)
D = dt.date
CALENDAR = [
    (1, D(2025, 3, 19), True, Decimal("100")),
    (1, D(2025, 3, 20), False, Decimal("100")),
    (1, D(2025, 3, 21), True, Decimal("130")),
    (2, D(2025, 3, 19), False, Decimal("50")),
    (2, D(2025, 3, 20), None, None),
    (3, D(2025, 3, 19), True, Decimal("0")),
    (3, D(2025, 3, 20), True, Decimal("300")),
]
CALENDAR_SCHEMA = "listing_id long, calendar_date date, available boolean, price decimal(18,2)"
REVIEWS = [
    (1, "r1", D(2025, 1, 5), "u1", "Rui"),
    (1, "r2", D(2025, 2, 1), "u2", "Eva"),
    (3, "r3", D(2025, 1, 20), "u1", "Rui"),
    (9, "r4", None, "u2", "Eva"),
]
REVIEWS_SCHEMA = "listing_id long, id string, review_date date, reviewer_id string, reviewer_name string"


@pytest.fixture(scope="module")
def tables(spark):
    return (
        spark.createDataFrame(LISTINGS, LISTINGS_SCHEMA),
        spark.createDataFrame(CALENDAR, CALENDAR_SCHEMA),
        spark.createDataFrame(REVIEWS, REVIEWS_SCHEMA),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_price_by_room_and_neighbourhood(tables):
    l, c, _ = tables
    assert rows(market.price_by_room_and_neighbourhood(l, c)) == [
        ("Entire", "Praia", 300.0, 1), ("Entire", "Centro", 110.0, 1), ("Private", "Centro", 50.0, 1)
    ]


def test_daily_availability_counts_unknown_in_denominator(tables):
    _, c, _ = tables
    assert rows(market.daily_availability(c)) == [
        (D(2025, 3, 19), 3, 2, 66.67), (D(2025, 3, 20), 3, 1, 33.33), (D(2025, 3, 21), 1, 1, 100.0)
    ]


def test_most_reviewed_listings_keeps_inflated_counts(tables):
    l, c, r = tables
    assert rows(market.most_reviewed_listings(l, c, r)) == [(1, "Loft", 6, 110.0), (3, "Casa", 2, 150.0)]


def test_true_count_corrects_inflation(tables):
    l, c, r = tables
    assert rows(market.most_reviewed_listings_true_count(l, c, r)) == [
        (1, "Loft", 2, 110.0), (3, "Casa", 1, 150.0)
    ]


def test_top_reviewers_excludes_undated(tables):
    _, _, r = tables
    assert rows(market.top_reviewers(r)) == [
        ("u1", "Rui", 2, D(2025, 1, 5), D(2025, 1, 20)),
        ("u2", "Eva", 1, D(2025, 2, 1), D(2025, 2, 1)),
    ]


def test_property_mix(tables):
    l, _, _ = tables
    assert rows(market.property_mix(l)) == [("Centro", "Flat", 2), ("Praia", "House", 1)]


def test_price_by_capacity_is_day_weighted(tables):
    l, c, _ = tables
    assert rows(market.price_by_capacity(l, c)) == [(2, "Entire", 157.5, 2), (1, "Private", 50.0, 1)]


def test_least_reviewed_includes_zero_price(tables):
    l, c, _ = tables
    assert rows(market.least_reviewed_listings(l, c)) == [
        (2, "Suite", 0, 50.0), (3, "Casa", 1, 150.0), (1, "Loft", 2, 110.0)
    ]


def test_multi_listing_hosts_weights_rating_by_days(tables):
    l, c, _ = tables
    assert rows(market.multi_listing_hosts(l, c)) == [("h1", "Ana", 95.0, 2, 4.75)]


def test_market_overview_counts_only_priced_listings(tables):
    l, c, _ = tables
    assert rows(market.market_overview(l, c)) == [(3, 113.33, 0.0, 300.0, 2, 2, 2)]


def test_market_overview_of_nothing(tables, spark):
    l, c, _ = tables
    assert rows(market.market_overview(l, c.limit(0))) == [(0, None, None, None, 0, 0, 0)]


def test_priciest_neighbourhoods_threshold(tables):
    l, c, _ = tables
    assert rows(market.priciest_neighbourhoods(l, c, min_listings=2)) == [("Centro", 2, 95.0, 50.0, 130.0)]
    assert rows(market.priciest_neighbourhoods(l, c)) == []


def test_monthly_reviews_newest_first(tables):
    _, _, r = tables
    assert rows(market.monthly_reviews(r)) == [("2025-02", 1), ("2025-01", 2)]
