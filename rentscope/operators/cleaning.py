"""Table-level cleaning of the three raw rental datasets.

Each job is one narrow projection: no shuffle, no Python, one output row per
input row.  Rules apply only to the columns a table actually has, so files
with extra or older columns pass through.  ``city`` and ``snapshot_date``
come from the ``source_file`` name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rentscope import schemas
from rentscope.functions import (
    NULL_TOKENS,
    clean_text,
    coerce_date,
    coerce_double,
    coerce_int,
    normalize_availability,
    parse_price,
)
from rentscope.functions.files import file_date_text


def _string_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_tokens_to_null(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Turn whole cells spelling a missing value into NULL in every string column.

    The rule is rendered once as SQL text per column (one call into the JVM
    per column rather than one per token), which keeps wide tables cheap to
    plan; it is the same expression as ``normalize_nulls``.
    """
    strings = _string_columns(df)
    listed = ", ".join(_sql_literal(t) for t in tokens)
    return df.select(
        [
            F.expr(f"CASE WHEN `{c}` IN ({listed}) THEN NULL ELSE `{c}` END").alias(c)
            if c in strings
            else F.col(c)
            for c in df.columns
        ]
    )


def _as_bigint(col: Column, is_string: bool) -> Column:
    return F.trim(col).try_cast("bigint") if is_string else col.cast("bigint")


def with_partition_keys(df: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Add ``city`` and ``snapshot_date`` derived from a file-name column.

    Both are expressions on each row's name, so a report that never reads them
    doesn't compute them, and the plan is the same for any number of files.
    """
    date_text = file_date_text(F.col(name_col))
    keyed = df.withColumn("_file_date", date_text)
    at = F.instr(F.col(name_col), F.concat(F.lit("_"), F.col("_file_date"), F.lit("_")))
    return keyed.withColumns(
        {
            "city": F.when(F.col("_file_date").isNotNull(), F.left(F.col(name_col), at - 1)),
            "snapshot_date": F.col("_file_date").try_cast("date"),
        }
    ).drop("_file_date")


def keys_by_file(cleaned: DataFrame) -> DataFrame:
    """The same cleaned table, with ``city`` and ``snapshot_date`` looked up by file name.

    Taking them out of the name of every calendar row costs as much as parsing
    its prices.  Tables that are stored whole are worth a first pass over the
    names alone, of which there are few.
    """
    names = with_partition_keys(cleaned.select("source_file").distinct())
    rows = cleaned.drop(*schemas.PARTITION_COLUMNS).join(F.broadcast(names), "source_file", "left")
    return rows.select(*cleaned.columns)


def clean_listings(
    raw: DataFrame,
    run_date: dt.date | None = None,
    *,
    tokens: tuple[str, ...] = NULL_TOKENS,
    quote: bool = False,
) -> DataFrame:
    """Clean and type raw listings, keeping every row and every column.

    Null tokens become NULL, free-text fields are cleaned, ``price`` becomes
    ``decimal(18,2)``, counts become int and measures double, ids bigint.
    ``processed_date`` is ``run_date`` (default: today).
    """
    df = null_tokens_to_null(raw, tokens)
    strings = _string_columns(df)
    present = set(df.columns)
    changes: dict[str, Column] = {}
    for c in schemas.LISTINGS_ID_COLUMNS:
        if c in present:
            changes[c] = _as_bigint(F.col(c), c in strings)
    for c in schemas.LISTINGS_TEXT_COLUMNS:
        if c in present:
            changes[c] = clean_text(F.col(c), quote=quote)
    if "price" in present:
        changes["price"] = parse_price(F.col("price"))
    for c in schemas.LISTINGS_INT_COLUMNS:
        if c in strings:
            changes[c] = coerce_int(F.col(c))
    for c in schemas.LISTINGS_DOUBLE_COLUMNS:
        if c in strings:
            changes[c] = coerce_double(F.col(c))
    day = F.lit(run_date) if run_date is not None else F.current_date()
    changes["processed_date"] = day.cast("date")
    df = df.withColumns(changes)
    if "source_file" in present:
        df = with_partition_keys(df)
    return df


def clean_calendar(
    raw: DataFrame,
    *,
    tokens: tuple[str, ...] = NULL_TOKENS,
) -> DataFrame:
    """Clean and type a raw calendar, keeping every row.

    ``date`` becomes ``calendar_date`` (invalid days NULL), ``available`` a
    boolean, prices ``decimal(18,2)``, nights int.
    """
    df = null_tokens_to_null(raw, tokens)
    strings = _string_columns(df)
    present = set(df.columns)
    if "date" in present:
        df = df.withColumnRenamed("date", "calendar_date")
        present = set(df.columns)
    changes: dict[str, Column] = {}
    if "listing_id" in present:
        changes["listing_id"] = _as_bigint(F.col("listing_id"), "listing_id" in strings)
    if "calendar_date" in present:
        changes["calendar_date"] = coerce_date(F.col("calendar_date"))
    if "available" in present:
        changes["available"] = normalize_availability(F.col("available"))
    for c in ("price", "adjusted_price"):
        if c in present:
            changes[c] = parse_price(F.col(c))
    for c in ("minimum_nights", "maximum_nights"):
        if c in strings:
            changes[c] = coerce_int(F.col(c))
    df = df.withColumns(changes)
    if "source_file" in present:
        df = with_partition_keys(df)
    return df


def clean_reviews(
    raw: DataFrame,
    *,
    tokens: tuple[str, ...] = NULL_TOKENS,
    quote: bool = False,
) -> DataFrame:
    """Clean and type raw reviews, keeping every row.

    ``date`` becomes ``review_date``; reviewer names and comments go through
    the free-text cleaner; ids are bigint.
    """
    df = null_tokens_to_null(raw, tokens)
    strings = _string_columns(df)
    present = set(df.columns)
    if "date" in present:
        df = df.withColumnRenamed("date", "review_date")
        present = set(df.columns)
    changes: dict[str, Column] = {}
    for c in schemas.REVIEWS_ID_COLUMNS:
        if c in present:
            changes[c] = _as_bigint(F.col(c), c in strings)
    if "review_date" in present:
        changes["review_date"] = coerce_date(F.col("review_date"))
    for c in ("reviewer_name", "comments"):
        if c in present:
            changes[c] = clean_text(F.col(c), quote=quote)
    df = df.withColumns(changes)
    if "source_file" in present:
        df = with_partition_keys(df)
    return df


CLEAN_CALENDAR_COLUMNS = (
    "listing_id", "calendar_date", "available", "price", "adjusted_price", "minimum_nights",
    "maximum_nights", "city", "snapshot_date",
)
CLEAN_REVIEWS_COLUMNS = (
    "listing_id", "id", "review_date", "reviewer_id", "reviewer_name", "comments", "city",
    "snapshot_date",
)
