"""How many tasks share a table, and joins of large tables whose keys are unevenly filled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that may share the rows of one key.
PARTS = 32
# Rows that one task sorts or groups.
ROWS_PER_TASK = 1_000_000


def tasks_for(table: DataFrame) -> int:
    """The number of tasks to shuffle ``table`` to, so that each gets about ``ROWS_PER_TASK`` rows.

    Left to itself, Spark merges shuffled partitions by their compressed size.
    Calendars compress so well that a task then gets tens of millions of rows,
    which it must hold to sort or group them.  Counting a stored table reads
    no column, so give the table itself and not what is left of it after filters.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, math.ceil(table.count() / ROWS_PER_TASK))


def join_in_parts(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner", tasks: int | None = None
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which has one row per key, in ``PARTS`` parts per key.

    A serviced block can own a tenth of all calendar rows or reviews.  Rows are
    dealt over the parts of their key by their other columns, and ``lookup`` is
    repeated once per part, so that no task gets all rows of one key.  ``tasks``
    sets how many tasks join them (see ``tasks_for``); by default Spark decides.
    """
    rest = [c for c in rows.columns if c not in on]
    part = F.pmod(F.xxhash64(*rest), F.lit(PARTS)).cast("int")
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    key = [*on, "_part"]
    rows, lookup = rows.withColumn("_part", part), lookup.withColumn("_part", parts)
    if tasks:
        rows, lookup = rows.repartition(tasks, *key), lookup.repartition(tasks, *key)
    return rows.join(lookup, key, how).drop("_part")
