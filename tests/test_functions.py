"""Unit cases of the column-level cleaning rules on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rentscope.functions import (
    clean_text,
    coerce_date,
    coerce_double,
    coerce_int,
    mean_half_up,
    normalize_availability,
    normalize_nulls,
    normalize_whitespace,
    parse_price,
    partition_keys,
    route_dataset,
    strip_urls,
)


def _apply(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_normalize_nulls_exact_tokens(spark):
    got = _apply(spark, ["N/A", "NULL", "None", "", "NA", "Null", "N/A here", " NA", None, "nan"], normalize_nulls)
    assert got == [None, None, None, None, None, "Null", "N/A here", " NA", None, None]


def test_strip_urls_case_sensitive_and_without_boundary(spark):
    got = _apply(
        spark,
        ["see https://a.example/x?y=1, ok", "awww.nice flat", "HTTP://A.EXAMPLE", "http:// x", None],
        strip_urls,
    )
    assert got == ["see  ok", "a flat", "HTTP://A.EXAMPLE", "http:// x", None]


def test_normalize_whitespace_unicode_set(spark):
    values = ["a\n\tb", "a b", "  a \r\n b  ", "a\x0b\x1c\x85 　b", "   ", ""]
    assert _apply(spark, values, normalize_whitespace) == ["a b", "a b", "a b", "a b", "", ""]


def test_clean_text_composite_and_idempotent(spark):
    values = ["see https://a.example/x?y=1, ok", "https://a.example/1", 'say "hi"', "  A  B  ", None]
    once = _apply(spark, values, clean_text)
    assert once == ["see ok", None, 'say "hi"', "A B", None]
    assert _apply(spark, once, clean_text) == once
    assert _apply(spark, ['say "hi"'], lambda c: clean_text(c, quote=True)) == ['say ""hi""']


def test_parse_price(spark):
    values = ["$1,250.00", "-$5", "1e3", "1.234,56", "R$ 100", "$", "free", "1d", "inf", "nan", "1_000", "1.005", None, "$99999999999999999999"]
    got = _apply(spark, values, parse_price)
    assert got == [
        Decimal("1250.00"), Decimal("-5.00"), Decimal("1000.00"), Decimal("1.23"),
        None, None, None, None, None, None, None, Decimal("1.01"), None, None,
    ]


def test_coerce_numbers(spark):
    values = ["4", "4.0", " 7 ", "4.5", "1,000", "1d", "nan", "two", "", "99999999999", "1e3"]
    assert _apply(spark, values, coerce_int) == [4, 4, 7, None, None, None, None, None, None, None, 1000]
    assert _apply(spark, ["4.87", ".5", "Infinity", "0x1p3"], coerce_double) == [4.87, 0.5, None, None]


def test_normalize_availability(spark):
    values = ["t", "T", "True", "f", "FALSE", "yes", "", " t", None]
    assert _apply(spark, values, normalize_availability) == [True, True, True, False, False, None, None, None, None]


def test_coerce_date(spark):
    values = ["2025-03-19", "2025-03-19 10:00:00", "2025-02-30", "2025-03", "19/03/2025", "", None]
    d = dt.date(2025, 3, 19)
    assert _apply(spark, values, coerce_date) == [d, d, None, None, None, None, None]


def test_partition_keys_split_on_first_valid_date(spark):
    names = [
        "vila_marisol_2024-09-15_calendar.csv.gz",
        "sao_paulo_2025-03-19_reviews.csv",
        "odd_2023-02-30_city_2024-01-02_listings.csv",
        "nodate.csv",
    ]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    city, snap = partition_keys(F.col("n"))
    got = [tuple(r) for r in df.select(city, snap).collect()]
    assert got == [
        ("vila_marisol", dt.date(2024, 9, 15)),
        ("sao_paulo", dt.date(2025, 3, 19)),
        ("odd_2023-02-30_city", dt.date(2024, 1, 2)),
        (None, None),
    ]


def test_route_dataset(spark):
    names = ["Listings.csv.gz", "reviews_calendar.csv", "areas.geojson", "x_Reviews.csv.gz"]
    assert _apply(spark, names, route_dataset) == ["listings", "calendar", "other", "reviews"]


def test_mean_half_up_exact(spark):
    rows = [(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("1.00"), 3), (Decimal("0"), 0)]
    df = spark.createDataFrame(rows, "t decimal(38,2), n long")
    got = [r[0] for r in df.select(mean_half_up(F.col("t"), F.col("n"))).collect()]
    assert got == [1.01, -1.01, 0.33, None]
