"""What the operators share: code on the executors and intermediate tables."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.sources.storage import delete_folder, fresh_location

_shipped: set[str] = set()
# Tables written inside the innermost open block of ``temporary_tables``.
_written: list[list[str]] = []


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Workers that import a module keep its caches (vocabularies, compiled
    automata) from one task to the next.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), os.path.basename(package))
    shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package))
    spark.sparkContext.addPyFile(f"{archive}.zip")
    _shipped.add(application)


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation and
    several branches share one pass.
    """
    location = fresh_location(df.sparkSession, name)
    if _written:
        _written[-1].append(location)
    df.write.parquet(location, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    A column that a lambda refers to may otherwise be computed again for every
    element the lambda sees.
    """
    return F.transform(F.array(value), use)[0]


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``stored`` writes inside the block when it ends.

    Results that are still needed then must have been written by other means.
    """
    _written.append([])
    try:
        yield
    finally:
        for location in _written.pop():
            delete_folder(spark, location)
