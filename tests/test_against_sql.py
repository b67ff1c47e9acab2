"""Every report that has a DuckDB statement beside it must return the same
rows as that statement over the same raw tables: at the smallest scale, on
the odd copy (nulls, repeats, repeated keys) and, for the market analyses,
at the middle scale."""

from __future__ import annotations

import os

import pytest

from conftest import duck, normalized
from rentscope import jobs
from rentscope.plans import activity, approx, audit, cleaning, comparables, flows, history, ingest, market, timelines

MODULES = (market, cleaning, history, ingest, flows, approx, comparables, activity, audit, timelines)
ORDERED = {
    "price_by_room_and_neighbourhood", "daily_availability", "most_reviewed_listings",
    "top_reviewers", "property_mix", "price_by_capacity", "least_reviewed_listings",
    "multi_listing_hosts", "priciest_neighbourhoods", "monthly_reviews",
    "most_reviewed_listings_true_count",
}
SLOW = {"publish_partitioned_tables", "recover_partitions", "rerun_snapshot", "upsert_current_listings"}


def statements():
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                name = attr[: -len("_SQL")].lower()
                if hasattr(jobs, name):
                    yield name, getattr(module, attr)


CASES = sorted(statements())


def check(spark, data_dir, name, statement):
    df = getattr(jobs, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    result = duck(data_dir).sql(statement)
    expected = result.fetchall()
    assert df.columns == result.columns
    ordered = name in ORDERED
    assert normalized(got, ordered) == normalized(expected, ordered)


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_smallest_scale(spark, data_root, name, statement):
    check(spark, os.path.join(data_root, "sf0.001"), name, statement)


@pytest.mark.parametrize("name,statement", [c for c in CASES if c[0] not in SLOW], ids=[c[0] for c in CASES if c[0] not in SLOW])
def test_odd_rows(spark, data_root, name, statement):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd copy of the tables")
    check(spark, odd, name, statement)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_market_middle_scale(spark, data_root, name):
    statement = getattr(market, name.upper() + "_SQL")
    check(spark, os.path.join(data_root, "sf0.01"), name, statement)
