"""Landed files: decoding, tokenizing, repair and curation.

Small files are built here (their rows are made up for the test, including a
truncated archive, a mislabelled one, invalid UTF-8 bytes and split records);
the real landing tables are checked against a plain Python reading of the
same bytes.
"""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import io
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
import pytest

from rentscope.plans import flows, ingest
from rentscope.sources import landing as lf

T0 = dt.datetime(2025, 6, 21, 8, 0, tzinfo=dt.timezone.utc)


def _gz(text: str) -> bytes:
    return gzip.compress(text.encode("utf-8"))


def _landing(spark, files):
    rows = [
        (path, os.path.basename(path), T0 + dt.timedelta(minutes=i), len(content), content)
        for i, (path, content) in enumerate(files)
    ]
    return spark.createDataFrame(
        rows, "path string, file_name string, modification_time timestamp, length long, content binary"
    )


CAL_HEADER = "listing_id,date,available,price,adjusted_price,minimum_nights,maximum_nights\n"
GOOD_CAL = CAL_HEADER + '1,2025-06-15,t,"$1,250.00",,2,30\n2,2025-06-15,f,"$""odd""\nline",,,\n'


@pytest.fixture(scope="module")
def crafted(spark):
    truncated = _gz(GOOD_CAL * 50)[:-20]
    reviews = (
        b"listing_id,id,date,reviewer_id,reviewer_name,comments\n"
        b"1,10,2025-01-02,7,bad\xff\xfebyte,ok\n"
    )
    listings_header = ",".join(lf_columns()) + "\n"
    split = '1,"""a","b""",rest\n'
    return _landing(
        spark,
        [
            ("in/x_2025-06-15_calendar.csv.gz", _gz(GOOD_CAL)),
            ("in/y_2025-06-15_calendar.csv.gz", truncated),
            ("in/z_2025-06-15_Reviews.csv.gz", b"not gzip at all"),
            ("in/z_2025-06-15_reviews.csv", reviews),
            ("in/z_2025-06-15_neighbourhoods.geojson", b"{}"),
            ("in/w_2025-06-15_listings.csv", (listings_header + split + "2,short\n").encode()),
        ],
    )


def lf_columns():
    return ("a", "name", "c")


def test_decode_flags_broken_archives(crafted):
    got = {r.path: (r.readable, r.decoded) for r in ingest.landing_file_decode(crafted).collect()}
    assert got["in/x_2025-06-15_calendar.csv.gz"] == (True, len(GOOD_CAL.encode()))
    assert got["in/y_2025-06-15_calendar.csv.gz"] == (False, None)
    assert got["in/z_2025-06-15_Reviews.csv.gz"] == (False, None)
    assert got["in/z_2025-06-15_neighbourhoods.geojson"] == (True, 2)


def test_csv_scan_keeps_quoted_commas_quotes_and_newlines(crafted):
    rows = sorted(tuple(r) for r in ingest.csv_scan(crafted).collect())
    assert rows == [
        ("in/x_2025-06-15_calendar.csv.gz", "1", "2025-06-15", "t", "$1,250.00", None, "2", "30"),
        ("in/x_2025-06-15_calendar.csv.gz", "2", "2025-06-15", "f", '$"odd"\nline', None, None, None),
    ]


def test_tolerant_scan_drops_invalid_bytes(crafted):
    rows = [tuple(r) for r in ingest.tolerant_csv_scan(crafted).collect()]
    assert rows == [("in/z_2025-06-15_reviews.csv", "1", "10", "2025-01-02", "7", "badbyte", "ok")]


def test_rejoin_and_fit(spark, crafted):
    records = lf.repaired_records(lf.landed_records(crafted), rejoin=True)
    rows = {
        r.record_no: (r.width_before, r.width_after, r.fitted)
        for r in records.filter("file_name like 'w_%'").collect()
    }
    assert rows[1] == (4, 3, ["1", '"a,b"', "rest"])
    assert rows[2] == (2, 2, ["2", "short", None])
    wide = spark.createDataFrame([(["3", "l", "o", "ng"], ["a", "b", "c"])], "fields array<string>, header array<string>")
    fitted = wide.select(lf.fit_width(lf.rejoin_split_fields(wide.fields), F.size("header"))).first()[0]
    assert fitted == ["3", "l", "o"]


def test_header_check_reports_order(spark):
    reordered = "date,listing_id,available,price,adjusted_price,minimum_nights,maximum_nights,extra\n1,2\n"
    landing = _landing(spark, [("p/q_2025-01-01_calendar.csv", reordered.encode())])
    (row,) = ingest.header_check(landing).collect()
    assert (row.missing, row.extra, row.same_order) == ([], ["extra"], False)


def _python_read(content: bytes, name: str):
    if name.lower().endswith(".gz"):
        try:
            data = gzip.decompress(content)
        except (OSError, EOFError):
            return None
    else:
        data = content
    text = data.decode("utf-8", errors="ignore")
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landing_tables_match_plain_python(spark, data_root, scale):
    path = os.path.join(data_root, scale, "landing_files.parquet")
    if not os.path.exists(path):
        pytest.skip("no landing table")
    table = pq.read_table(path).to_pylist()
    landing = spark.read.parquet(path)
    decoded = {r.path: r.readable for r in ingest.landing_file_decode(landing).collect()}
    records = lf.landed_records(landing).filter("record_no > 0").groupBy("path").count().collect()
    counted = {r.path: r["count"] for r in records}
    for row in table:
        parsed = _python_read(row["content"], row["file_name"])
        assert decoded[row["path"]] == (parsed is not None)
        if parsed is not None:
            assert counted.get(row["path"], 0) == max(len(parsed) - 1, 0)


def test_curate_batch_statuses(spark, crafted, tmp_path):
    manifest = spark.createDataFrame(
        [("2025-06-15", "x", "u", ["listings.csv.gz", "calendar.csv.gz", "reviews.csv.gz"])],
        "snapshot string, city string, base_url string, files array<string>",
    )
    retry = _landing(spark, [("in/retry/x_2025-06-15_calendar.csv.gz", _gz(GOOD_CAL))]).withColumn(
        "modification_time", F.lit(T0 + dt.timedelta(hours=5))
    )
    report = flows.curate_batch(spark, crafted.unionByName(retry), manifest, str(tmp_path / "wh"))
    got = {(r.path, r.dataset): (r.status, r.rows) for r in report.collect()}
    assert got[("in/x_2025-06-15_calendar.csv.gz", "calendar")] == ("superseded", 0)
    assert got[("in/retry/x_2025-06-15_calendar.csv.gz", "calendar")] == ("loaded", 2)
    assert got[("in/y_2025-06-15_calendar.csv.gz", "calendar")] == ("unreadable", 0)
    assert got[("in/z_2025-06-15_neighbourhoods.geojson", "other")] == ("ignored", 0)
    assert got[(None, "listings")] == ("missing", 0)
    assert got[(None, "reviews")] == ("missing", 0)
    stored = spark.read.parquet(str(tmp_path / "wh" / "calendar"))
    assert stored.count() == 2


def test_missing_files_of_the_newest_snapshot_only(spark):
    # Made-up cities: the newest snapshot of "a" is listed without a city, that of "b" is listed.
    manifest = spark.createDataFrame(
        [("2025-03-15", "a"), ("2025-06-15", None), ("2025-03-15", "b"), ("2025-06-15", "b"), ("2025-06-15", "c")],
        "snapshot string, city string",
    )
    old, new = dt.date(2025, 3, 15), dt.date(2025, 6, 15)
    landed = spark.createDataFrame(
        [("a", new, "listings"), ("b", new, "reviews"), ("b", old, "calendar"), (None, None, "other")],
        "city string, snapshot_date date, dataset string",
    )
    missing = {(r.city, r.snapshot_date, r.dataset) for r in flows._missing_files(manifest, landed).collect()}
    assert missing == {("b", new, "listings"), ("b", new, "calendar")} | {
        ("c", new, d) for d in ("listings", "calendar", "reviews")
    }


def test_header_check_of_an_empty_file(spark):
    landing = _landing(spark, [("p/q_2025-01-01_reviews.csv", b"")])
    (row,) = ingest.header_check(landing).collect()
    assert row.missing == sorted(["listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments"])
    assert (row.extra, row.same_order) == ([], False)


def test_read_landing_folder(spark, tmp_path):
    folder = tmp_path / "landing" / "2025-06-15"
    folder.mkdir(parents=True)
    (folder / "x_2025-06-15_calendar.csv.gz").write_bytes(_gz(GOOD_CAL))
    (folder / "x_2025-06-15_notes.txt").write_bytes(b"hello")
    landing = lf.read_landing(spark, str(tmp_path / "landing"))
    assert sorted(r.file_name for r in landing.collect()) == [
        "x_2025-06-15_calendar.csv.gz", "x_2025-06-15_notes.txt"
    ]
    rows = ingest.csv_scan(landing).collect()
    assert sorted(r.listing_id for r in rows) == ["1", "2"]


def test_values_bind_by_header_name(spark):
    first = CAL_HEADER + "1,2025-06-15,t,$10.00,,1,2\n"
    second = "price,available,date,listing_id\n$20.00,f,2025-06-16,2\n"
    landing = _landing(
        spark,
        [("a/p_2025-06-15_calendar.csv", first.encode()), ("a/q_2025-06-15_calendar.csv", second.encode())],
    )
    rows = sorted(tuple(r)[1:5] for r in ingest.csv_scan(landing).collect())
    assert rows == [("1", "2025-06-15", "t", "$10.00"), ("2", "2025-06-16", "f", "$20.00")]


def test_long_fields_are_read_whole(spark):
    comment = "x" * 200_000
    files = _landing(spark, [("l/a_2025-01-01_reviews.csv", f"listing_id,comments\n1,{comment}\n".encode())])
    records = lf.landed_records(files).filter("record_no = 1").collect()
    assert [r["fields"] for r in records] == [["1", comment]]


def test_archive_without_bytes_is_broken():
    assert lf.decoded_size("a_2025-01-01_reviews.csv.gz", b"") is None
    assert lf.decoded_size("a_2025-01-01_reviews.csv", b"") == 0


def test_empty_retry_does_not_replace_a_good_file(spark):
    good = _gz("listing_id,date\n7,2025-01-01\n")
    name = "a_2025-01-01_calendar.csv.gz"
    files = _landing(spark, [(f"l/first/{name}", good), (f"l/retry/{name}", b"")])
    status = {r["path"]: r["status"] for r in ingest.file_status(files).collect()}
    assert status[f"l/first/{name}"] == "loaded"


def test_files_are_chosen_before_they_are_read(spark, tmp_path):
    good = b"listing_id,date\n7,2025-01-01\n"
    rows = _landing(spark, [("l/a_2025-01-01_calendar.csv", good), ("l/a_2025-01-01_listings.csv", b"id\n1\n")])
    rows.write.parquet(str(tmp_path / "landing"))
    scan = ingest.csv_scan(spark.read.parquet(str(tmp_path / "landing")))
    plan = scan._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" in plan[plan.index("MapInPandas") :]
    assert [r["listing_id"] for r in scan.collect()] == ["7"]


def test_header_check_reads_one_record_per_file(spark):
    files = _landing(spark, [("l/a_2025-01-01_calendar.csv", b"listing_id,date\n" + b"7,2025-01-01\n" * 3)])
    assert [r["record_no"] for r in lf.landed_headers(files).collect()] == [0]


def test_file_without_records_replaces_its_old_rows(spark, tmp_path):
    manifest = spark.createDataFrame([], "snapshot string, city string, base_url string, files array<string>")
    warehouse = str(tmp_path / "wh")
    for text, rows in ((GOOD_CAL, 2), (CAL_HEADER, 0)):
        landing = _landing(spark, [("l/a b_2025-06-15_calendar.csv.gz", _gz(text)), ("l/c_2025-06-15_calendar.csv", GOOD_CAL.encode())])
        report = {r.path: r["rows"] for r in flows.curate_batch(spark, landing, manifest, warehouse).collect()}
        assert report == {"l/a b_2025-06-15_calendar.csv.gz": rows, "l/c_2025-06-15_calendar.csv": 2}
        assert spark.read.parquet(f"{warehouse}/calendar").filter("city = 'a b'").count() == rows


def test_raw_to_reports_counts_files_and_reports(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    raw = {n: spark.read.parquet(f"{data}/{n}_raw.parquet") for n in flows.TABLES}
    landing, manifest = (spark.read.parquet(f"{data}/{n}.parquet") for n in ("landing_files", "scrape_manifest"))
    out = flows.raw_to_reports(spark, raw, landing, manifest, str(tmp_path / "wh"), f"r_{os.getpid()}").collect()
    assert sum(r.kind == "report" for r in out) == 11
    landed = sum(r["rows"] for r in out if r.kind == "landed_files" and r.name != "missing")
    assert landed == landing.count()
