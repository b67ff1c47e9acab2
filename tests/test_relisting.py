"""Relisted homes in a made-up city."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rentscope.plans import relisting

OLD, NEW = dt.date(2025, 1, 1), dt.date(2025, 4, 1)


def test_homes_that_return_under_a_new_id(spark):
    # 40 listings 1 km apart stay. Each row: id, snapshot, place in km, what the listing says.
    rows = [(i, day, float(i), f"home {i}") for i in range(40) for day in (OLD, NEW)]
    rows += [(100, OLD, 50.0, "blue door"), (200, NEW, 50.1, "blue door")]  # returned
    rows += [(101, OLD, 60.0, "red door"), (201, NEW, 65.0, "red door")]  # too far away
    rows += [(102, OLD, 70.0, "old mill"), (202, NEW, 70.0, "new flat")]  # another home at the same place
    rows += [(103, OLD, None, "no place"), (203, NEW, None, "no place")]
    rows += [(104, OLD, 80.0, "twin"), (204, NEW, 80.2, "twin"), (205, NEW, 80.1, "twin")]  # the nearer one
    rows += rows[-3:]
    listings = spark.createDataFrame(rows, "id long, snapshot_date date, km double, text string").select(
        "id",
        "snapshot_date",
        F.lit("c").alias("city"),
        F.concat(F.lit("c_"), "snapshot_date").alias("source_file"),
        (F.col("km") / 111.2).alias("latitude"),
        F.when(F.col("km").isNotNull(), 20.0).alias("longitude"),
        *(F.col("text").alias(f) if f in relisting.TELLING else F.lit(1).alias(f) for f in relisting.FIELDS),
    )
    found = sorted(tuple(r) for r in relisting.relisted_homes(listings).collect())
    assert found == [(100, 200, "c", NEW), (104, 205, "c", NEW)]
    assert relisting.relisted_homes(listings.filter(F.col("snapshot_date") == NEW)).count() == 0
