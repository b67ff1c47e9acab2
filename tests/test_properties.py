"""Properties: cleaning keeps every row, and results do not depend on how
the input is partitioned."""

from __future__ import annotations

import os

import pytest

from rentscope.operators.cleaning import clean_calendar, clean_listings, clean_reviews
from rentscope.plans import market

CLEANERS = {"listings_raw": clean_listings, "calendar_raw": clean_calendar, "reviews_raw": clean_reviews}


@pytest.mark.parametrize("table", sorted(CLEANERS))
def test_cleaning_keeps_every_row(spark, data_root, table):
    for scale in ("sf0.001", "odd"):
        path = os.path.join(data_root, scale, f"{table}.parquet")
        if not os.path.exists(path):
            continue
        raw = spark.read.parquet(path)
        assert CLEANERS[table](raw).count() == raw.count()


def _cleaned(spark, data, parts):
    read = lambda name: spark.read.parquet(os.path.join(data, f"{name}.parquet")).repartition(parts)
    return (
        clean_listings(read("listings_raw")),
        clean_calendar(read("calendar_raw")),
        clean_reviews(read("reviews_raw")),
    )


def test_results_do_not_depend_on_partitioning(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    one, many = _cleaned(spark, data, 1), _cleaned(spark, data, 7)
    for report in (
        lambda l, c, r: market.price_by_room_and_neighbourhood(l, c),
        lambda l, c, r: market.most_reviewed_listings(l, c, r),
        lambda l, c, r: market.multi_listing_hosts(l, c),
        lambda l, c, r: market.market_overview(l, c),
        lambda l, c, r: market.top_reviewers(r),
    ):
        assert report(*one).collect() == report(*many).collect()


def test_approximate_counts_within_bounds(spark, data_root):
    from pyspark.sql import functions as F

    from rentscope import jobs
    from rentscope.plans import approx

    data = os.path.join(data_root, "sf0.1")
    reviews = jobs.reviews(spark, data)
    estimated = {r.review_month: r.reviewers for r in approx.approx_reviewers_by_month(reviews).collect()}
    exact = {
        r.m: r.n
        for r in reviews.filter(F.col("review_date").isNotNull())
        .groupBy(F.date_format("review_date", "yyyy-MM").alias("m"))
        .agg(F.count_distinct("reviewer_id").alias("n"))
        .collect()
    }
    assert estimated.keys() == exact.keys()
    for month, n in exact.items():
        if n < 100:
            assert estimated[month] == n
        else:
            assert abs(estimated[month] - n) <= 0.05 * n
