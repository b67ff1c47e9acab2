"""Plan checks: the analyses stay on the JVM, never form a cartesian product,
read only the columns they need and prune partitions where asked."""

from __future__ import annotations

import os

import pytest

from rentscope import jobs
from rentscope.plans import market

ANALYSES = [
    "price_by_room_and_neighbourhood", "daily_availability", "most_reviewed_listings", "top_reviewers",
    "property_mix", "price_by_capacity", "least_reviewed_listings", "multi_listing_hosts",
    "market_overview", "priciest_neighbourhoods", "monthly_reviews", "most_reviewed_listings_true_count",
    "listing_churn", "inferred_bookings", "snapshot_market_overview", "late_reviews",
    "price_forecast", "price_outliers", "host_churn", "occupancy_by_neighbourhood_month",
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = physical(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_calendar_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.price_by_room_and_neighbourhood(spark, os.path.join(data_root, "sf0.001"))
    plan = physical(df)
    calendar_scan = [line for line in plan.splitlines() if "calendar_raw" in line]
    assert calendar_scan and all("adjusted_price" not in line and "minimum_nights" not in line for line in calendar_scan)


def test_roll_up_happens_before_the_join(spark, data_root):
    listings = jobs.listings(spark, os.path.join(data_root, "sf0.001"))
    calendar = jobs.calendar(spark, os.path.join(data_root, "sf0.001"))
    plan = physical(market.market_overview(listings, calendar))
    join_at = plan.find("Join")
    assert join_at >= 0 and "HashAggregate" in plan[join_at:]


def test_filtered_scan_prunes_partitions(spark, data_root):
    df = jobs.snapshot_filtered_scan(spark, os.path.join(data_root, "sf0.001"))
    plan = physical(df)
    assert "city#" in plan.split("PartitionFilters:")[1].split("]")[0]
