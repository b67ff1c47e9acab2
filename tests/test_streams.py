"""Streams over small made-up files: late older copies, restarts between files
and merged batches end with the rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from rentscope.streaming import incremental, landing

D = dt.date
REVIEWS = "listing_id string, id string, date string, reviewer_id string, reviewer_name string, comments string, source_file string"
LISTINGS = "id string, name string, host_id string, room_type string, neighbourhood_cleansed string, price string, source_file string"
FILES = "path string, file_name string, modification_time timestamp, length long, content binary"


def run(spark, tmp_path, files, schema, start):
    """Let each of ``files`` arrive alone; the query restarts for each."""
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    for rows in files:
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.mode("append").parquet(source)
        start(spark, source, df.schema, str(tmp_path / "checkpoint"), target).awaitTermination()
    return target


@pytest.fixture(params=[2, 50])
def compact_every(request, monkeypatch):
    monkeypatch.setattr(incremental, "COMPACT_EVERY", request.param)


def review(number, date, snapshot):
    return ("1", str(number), date, "7", "Ana", "ok", f"c_{snapshot}_reviews.csv.gz")


def test_reviews_count_once_with_their_earliest_copy(spark, tmp_path, compact_every):
    files = [
        [review(1, "2025-02-01", "2025-06-01"), review(2, "2025-02-03", "2025-06-01")],
        [review(1, "2025-01-31", "2025-03-01"), review(3, None, "2025-03-01")],
        [review(1, "2025-04-01", "2025-09-01"), review(2, "2025-02-03", "2025-06-01")],
    ]
    sink = run(spark, tmp_path, files, REVIEWS, incremental.start_monthly_reviews)
    got = sorted(tuple(r) for r in incremental.read_monthly_reviews(spark, sink).collect())
    assert got == [("2025-01", 1), ("2025-02", 1)]


def test_late_snapshot_only_widens_a_listing(spark, tmp_path, compact_every):
    def row(number, name, snapshot):
        return (str(number), name, "9", "Private room", "N", "$10.00", f"c_{snapshot}_listings.csv.gz")

    files = [
        [row(1, "new name", "2025-06-01")],
        [row(1, "old name", "2025-03-01"), row(2, "gone", "2025-03-01")],
        [row(3, "added", "2025-06-01")],
    ]
    table = run(spark, tmp_path, files, LISTINGS, incremental.start_listing_upsert)
    rows = incremental.read_listing_upsert(spark, table).select("id", "name", "first_seen", "last_seen", "active")
    assert sorted(tuple(r) for r in rows.collect()) == [
        (1, "new name", D(2025, 3, 1), D(2025, 6, 1), True),
        (2, "gone", D(2025, 3, 1), D(2025, 3, 1), False),
        (3, "added", D(2025, 6, 1), D(2025, 6, 1), True),
    ]


def test_newer_copy_without_records_empties_the_older_one(spark, tmp_path):
    name, header = "c_2025-06-01_calendar.csv.gz", "listing_id,date,available\n"

    def file(folder, hour, text):
        content = gzip.compress(text.encode())
        return (f"{folder}/{name}", name, dt.datetime(2025, 6, 2, hour), len(content), content)

    files = [[file("first", 1, header + "1,2025-06-05,t\n")], [file("retry", 2, header)]]
    warehouse = run(spark, tmp_path, files, FILES, landing.start_landing_ingest)
    report = landing.read_landing_report(spark, warehouse).select("path", "status", "rows")
    assert sorted(tuple(r) for r in report.collect()) == [
        (f"first/{name}", "superseded", 0),
        (f"retry/{name}", "loaded", 0),
    ]
    assert spark.read.parquet(f"{warehouse}/calendar").count() == 0
