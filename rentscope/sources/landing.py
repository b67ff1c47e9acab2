"""Landed raw files: decoding, routing, CSV tokenizing and binding.

A landing area is read as a binary file listing (``path``, ``file_name``,
``modification_time``, ``length``, ``content``), the shape
``spark.read.format("binaryFile")`` returns.  Files arrive gzipped or plain,
sometimes broken, duplicated under a retry folder, with columns in another
order, with invalid UTF-8 bytes, or with records split at literal quotes.

Only two steps run in Python, inside Arrow-batched ``mapInPandas`` tasks and
one file at a time: checking that a ``.gz`` is one complete gzip stream, and
tokenizing RFC 4180 records (quoted commas, doubled quotes, embedded
newlines) with the standard ``csv`` module while streaming the decompressed
text.  Everything after that (binding fields to header names, repairing split
fields, fitting widths, cleaning) is native Spark column expressions.
"""

from __future__ import annotations

import csv
import gzip
import io
import sys
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rentscope.functions import partition_keys, route_dataset

# The per-file helpers below run in Python workers; shipping this module by
# value means executors need only pandas, not this package, installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK = 1 << 20
_BATCH_ROWS = 2048

RECORD_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("file_name", StringType()),
        StructField("record_no", LongType()),
        StructField("fields", ArrayType(StringType())),
        StructField("header", ArrayType(StringType())),
    ]
)

DECODE_SCHEMA = StructType(
    [StructField("readable", BooleanType()), StructField("decoded", LongType())]
)


def read_landing(spark: SparkSession, location: str) -> DataFrame:
    """A landing folder as a binary file listing with a ``file_name`` column."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
    )
    return files.withColumn("file_name", F.element_at(F.split("path", "/"), -1))


def _is_gzip_name(name: str) -> bool:
    return name.lower().endswith(".gz")


def decoded_size(name: str, content: bytes) -> int | None:
    """Decompressed byte count of a ``.gz`` that is one complete gzip stream
    (every member with a valid trailer), the plain length of any other file,
    or None for a broken archive; a ``.gz`` without bytes is one."""
    if not _is_gzip_name(name):
        return len(content)
    if not content:
        return None
    total = 0
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
            while chunk := stream.read(_CHUNK):
                total += len(chunk)
    except (OSError, EOFError, zlib.error):
        return None
    return total


def _text(name: str, content: bytes) -> io.TextIOWrapper:
    raw = gzip.GzipFile(fileobj=io.BytesIO(content)) if _is_gzip_name(name) else io.BytesIO(content)
    return io.TextIOWrapper(raw, encoding="utf-8", errors="ignore", newline="")


@F.pandas_udf(DECODE_SCHEMA)
def _decode(names: pd.Series, contents: pd.Series) -> pd.DataFrame:
    sizes = [decoded_size(n, c) for n, c in zip(names, contents)]
    return pd.DataFrame(
        {
            "readable": [s is not None for s in sizes],
            "decoded": pd.array(sizes, dtype="Int64"),
        }
    )


def decode_files(landing: DataFrame) -> DataFrame:
    """Per landed file: ``readable`` and ``decoded`` (decompressed size, NULL
    for a broken archive).  Content is streamed, never held decompressed."""
    return landing.select("path", _decode("file_name", "content").alias("d")).select(
        "path", "d.readable", "d.decoded"
    )


def _tokenize(
    batches: Iterator[pd.DataFrame], checked: bool = False, header_only: bool = False
) -> Iterator[pd.DataFrame]:
    # The limit belongs to the process that reads: here, a Python worker.
    csv.field_size_limit(sys.maxsize)
    rows: list[tuple] = []
    for pdf in batches:
        for path, name, content in zip(pdf["path"], pdf["file_name"], pdf["content"]):
            if not checked and decoded_size(name, content) is None:
                continue
            header = None
            number = 0
            for fields in csv.reader(_text(name, content)):
                if not fields:
                    continue
                if header is None:
                    header = fields
                    rows.append((path, name, 0, fields, header))
                    if header_only:
                        break
                else:
                    number += 1
                    rows.append((path, name, number, fields, header))
                if len(rows) >= _BATCH_ROWS:
                    yield pd.DataFrame(rows, columns=RECORD_SCHEMA.fieldNames())
                    rows = []
    if rows:
        yield pd.DataFrame(rows, columns=RECORD_SCHEMA.fieldNames())


def _tokenize_checked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _tokenize(batches, checked=True)


def _tokenize_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _tokenize(batches, header_only=True)


def landed_headers(landing: DataFrame, spread: int | None = None) -> DataFrame:
    """The first record of every readable landed file, as ``landed_records`` gives it."""
    files = landing.select("path", "file_name", "content")
    if spread:
        files = files.repartition(spread, "path")
    return files.mapInPandas(_tokenize_headers, RECORD_SCHEMA)


def landed_records(
    landing: DataFrame, spread: int | None = None, *, checked: bool = False
) -> DataFrame:
    """CSV records of every readable landed file.

    One row per record: ``record_no`` 0 is the header, data records are
    numbered from 1 in file order; ``fields`` are the tokens with quoting
    removed and ``header`` the file's header tokens.  Invalid UTF-8 bytes
    are dropped; blank lines are not records.  Broken archives yield nothing.
    ``spread`` repartitions the file listing first so that files are
    tokenized in parallel (useful when the listing arrives as few partitions).
    ``checked`` skips the archive check for files already known readable
    (a broken archive then fails the task instead of being skipped).
    """
    files = landing.select("path", "file_name", "content")
    if spread:
        files = files.repartition(spread, "path")
    return files.mapInPandas(_tokenize_checked if checked else _tokenize, RECORD_SCHEMA)


def rejoin_split_fields(fields: Column) -> Column:
    """Merge fields split inside literal quotes: a field starting with ``"``
    and not ending with ``"`` opens a run; following fields are appended with
    ``,`` until one ends with ``"`` but not ``""``.  An unclosed run is kept
    at the end; the quotes stay in the value."""
    start = F.struct(
        F.array().cast("array<string>").alias("out"), F.lit(None).cast("string").alias("run")
    )

    def step(acc: Column, field: Column) -> Column:
        in_run = acc["run"].isNotNull()
        joined = F.concat(acc["run"], F.lit(","), field)
        closes = field.endswith('"') & ~field.endswith('""')
        opens = field.startswith('"') & ~field.endswith('"')
        out = F.when(in_run & closes, F.array_append(acc["out"], joined)).when(
            in_run | opens, acc["out"]
        ).otherwise(F.array_append(acc["out"], field))
        run = F.when(in_run & closes, F.lit(None).cast("string")).when(in_run, joined).when(
            opens, field
        )
        return F.struct(out.alias("out"), run.alias("run"))

    def finish(acc: Column) -> Column:
        return F.when(
            acc["run"].isNotNull() & (acc["run"] != ""), F.array_append(acc["out"], acc["run"])
        ).otherwise(acc["out"])

    return F.aggregate(fields, start, step, finish)


def fit_width(fields: Column, width: Column) -> Column:
    """Pad with NULLs or truncate to ``width`` fields."""
    padded = F.concat(fields, F.array_repeat(F.lit(None).cast("string"), width))
    return F.slice(padded, 1, width)


def repaired_records(records: DataFrame, *, rejoin: bool) -> DataFrame:
    """Data records with ``width_before`` and, after the optional rejoin of
    records whose width differs from the header, ``width_after`` and
    ``fitted`` (the fields fitted to the header width)."""
    data = records.filter(F.col("record_no") > 0)
    width = F.size("header")
    before = F.size("fields")
    fixed = F.col("fields")
    if rejoin:
        fixed = F.when(before != width, rejoin_split_fields(fixed)).otherwise(fixed)
    return (
        data.withColumn("repaired", fixed)
        .withColumns(
            {
                "width_before": before,
                "width_after": F.size("repaired"),
                "header_width": width,
            }
        )
        .withColumn("fitted", fit_width(F.col("repaired"), F.col("header_width")))
    )


def bind_columns(records: DataFrame, columns: tuple[str, ...], fields: str = "fitted") -> list[Column]:
    """One column per expected name, taken by the file's own header position;
    names absent from a header give NULL, empty fields give NULL."""
    out = []
    for name in columns:
        at = F.array_position(F.col("header"), F.lit(name)).cast("int")
        value = F.get(F.col(fields), at - 1)
        out.append(F.nullif(value, F.lit("")).alias(name))
    return out


def file_facts(landing: DataFrame) -> DataFrame:
    """Metadata per landed file: dataset, partition keys, readability."""
    city, snapshot = partition_keys(F.col("file_name"))
    meta = landing.select(
        "path",
        "file_name",
        "modification_time",
        "length",
        route_dataset(F.col("file_name")).alias("dataset"),
        city.alias("city"),
        snapshot.alias("snapshot_date"),
        _decode("file_name", "content").alias("d"),
    )
    return meta.select("*", "d.readable", "d.decoded").drop("d")
