"""Stored tables: partition overwrite, catalog declaration and discovery,
database reset, partition pruning and the quoted CSV round trip."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from rentscope import jobs
from rentscope.operators.cleaning import clean_calendar, keys_by_file
from rentscope.operators.rollup import listing_price_rollup
from rentscope.plans import flows, market
from rentscope.sources import tables

D = dt.date


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id long, v string, city string, snapshot_date date")


def test_rewrite_replaces_only_its_partitions(spark, tmp_path):
    loc = str(tmp_path / "t")
    tables.write_partitioned(_rows(spark, [(1, "a", "A", D(2025, 1, 1)), (2, "b", "B", D(2025, 1, 1))]), loc)
    tables.write_partitioned(_rows(spark, [(3, "c", "A", D(2025, 1, 1))]), loc)
    got = sorted(tuple(r) for r in spark.read.parquet(loc).select("id", "city").collect())
    assert got == [(2, "B"), (3, "A")]


def test_small_partitions_get_one_file_each(spark, tmp_path):
    loc = tmp_path / "t"
    rows = _rows(spark, [(i, "v", "AB"[i % 2], D(2025, 1, 1)) for i in range(64)]).repartition(8)
    tables.write_partitioned(rows, str(loc))
    assert [len(list(loc.glob(f"city={c}/*/*.parquet"))) for c in "AB"] == [1, 1]


def test_declare_discover_and_reset_keep_files(spark, tmp_path):
    loc = str(tmp_path / "t")
    df = _rows(spark, [(1, "a", "A", D(2025, 1, 1)), (2, "b", "B", D(2025, 2, 1))])
    tables.write_partitioned(df, loc)
    db = f"test_{uuid.uuid4().hex[:8]}"
    tables.ensure_database(spark, db, str(tmp_path / "db"))
    name = tables.register_table(spark, db, "t", df.schema, loc)
    assert spark.table(name).count() == 0
    tables.recover_partitions(spark, name)
    assert spark.table(name).count() == 2
    pruned = tables.partition_scan(spark.table(name), "B", D(2025, 2, 1))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "city" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert [r.id for r in pruned.collect()] == [2]
    tables.reset_database(spark, db)
    assert spark.read.parquet(loc).count() == 2


def test_quoted_csv_round_trip(spark, tmp_path):
    # Odd values made up for the test: quotes, backslashes, commas, padding,
    # newlines, non-ASCII text, empty strings and NULLs.
    rows = [
        (1, 'a"b', "p\\q", D(2025, 1, 2)),
        (2, "  padded  ", ",x,", None),
        (3, "", None, D(2024, 2, 29)),
        (4, None, "line1\nline2\r\nÉmile 😊", D(2025, 3, 19)),
        (5, '"', '""', None),
    ]
    df = spark.createDataFrame(rows, "id long, a string, b string, d date")
    loc = str(tmp_path / "csv")
    tables.write_quoted_csv(df, loc)
    back = tables.read_quoted_csv(spark, loc, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    lines = [ln for f in os.listdir(loc) if f.endswith(".csv") for ln in open(os.path.join(loc, f), encoding="utf-8")]
    assert lines[0].startswith('"id","a","b","d"')


def test_rerun_snapshot_equals_single_load(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    raw = {n: spark.read.parquet(f"{data}/{n}_raw.parquet") for n in flows.TABLES}
    once = flows.publish_partitioned_tables(spark, raw, str(tmp_path / "a"), f"a_{uuid.uuid4().hex[:8]}")
    again = flows.rerun_snapshot(spark, raw, str(tmp_path / "b"), "vila_marisol", database=f"b_{uuid.uuid4().hex[:8]}")
    assert sorted(once.collect()) == sorted(again.collect())
    raw_rows = sum(df.count() for df in raw.values())
    assert once.agg(F.sum("rows")).first()[0] == raw_rows


def test_analysis_of_one_city_reads_its_partitions(spark, data_root, tmp_path):
    data, database = os.path.join(data_root, "sf0.001"), f"s_{uuid.uuid4().hex[:8]}"
    jobs.publish_partitioned_tables(spark, data, str(tmp_path / "tables"), database)
    stored = flows.stored_analysis(spark, "market_overview", database, city="vila_marisol")
    listings, calendar = (df.filter("city = 'vila_marisol'") for df in (jobs.listings(spark, data), jobs.calendar(spark, data)))
    assert stored.collect() == market.market_overview(listings, calendar).collect()
    plan = stored._jdf.queryExecution().executedPlan().toString()
    filters = [part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:]]
    assert filters and all("vila_marisol" in f for f in filters)


def test_file_names_are_parsed_once_per_file(spark):
    """Made-up calendar days of three files, one without a date in its name."""
    names = ["a_b_2025-01-02_calendar.csv", "a_b_2025-04-02_calendar.csv", "calendar.csv", None]
    raw = spark.createDataFrame([(i, n) for i, n in enumerate(names * 2)], "listing_id long, source_file string")
    rows = flows.snapshot_rows(raw, "a_b", "2025-04-02")
    assert sorted(r.listing_id for r in rows.collect()) == [1, 5]
    plan = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()
    parsing = [i for i, line in enumerate(plan) if "Filter" in line and "regexp_extract" in line]
    assert parsing and all("Aggregate" in plan[i + 1] for i in parsing)
    cleaned = clean_calendar(raw)
    assert sorted(map(str, keys_by_file(cleaned).collect())) == sorted(map(str, cleaned.collect()))


def test_stored_analyses_start_from_given_prices(spark, tmp_path):
    """Two made-up homes; with their prices at hand no calendar file is read."""
    file = "c_2025-01-02_x.csv"
    homes = [(1, "room", "north", file), (2, "home", "north", file)]
    days = [(1, "$10.00", file), (1, "$21.00", file), (2, "$5.00", file), (2, None, file)]
    raw = {
        "listings": spark.createDataFrame(homes, "id long, room_type string, neighbourhood_cleansed string, source_file string"),
        "calendar": spark.createDataFrame(days, "listing_id long, price string, source_file string"),
    }
    database = f"p_{uuid.uuid4().hex[:8]}"
    flows.publish_partitioned_tables(spark, raw, str(tmp_path / "wh"), database)
    listing_price_rollup(spark.table(f"{database}.calendar")).write.parquet(str(tmp_path / "prices"))
    prices = spark.read.parquet(str(tmp_path / "prices"))
    report = flows.stored_analysis(spark, "price_by_room_and_neighbourhood", database, prices=prices)
    assert [tuple(r) for r in report.collect()] == [("room", "north", 15.5, 1), ("home", "north", 5.0, 1)]
    assert not any("/calendar/" in f for f in report.inputFiles())
