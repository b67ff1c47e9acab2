"""Expressions over landed file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every '_yyyy-MM-dd_' in a name, found with a look-ahead so that matches may
# share their underscores; and the first one alone.
_DATE_IN_NAME = r"(?=_(\d{4}-\d{2}-\d{2})_)"
_FIRST_DATE = r"_(\d{4}-\d{2}-\d{2})_"

DATASETS = ("listings", "calendar", "reviews")


def file_date_text(name: Column) -> Column:
    """The ``yyyy-MM-dd`` text of the first valid ``_date_`` in a file name.

    The first candidate is found with one regular expression; only when it
    is not a real day are all candidates listed and checked.
    """
    first = F.regexp_extract(name, _FIRST_DATE, 1)
    candidates = F.regexp_extract_all(name, F.lit(_DATE_IN_NAME), 1)
    later = F.get(F.filter(candidates, lambda d: d.try_cast("date").isNotNull()), 0)
    return F.when(first.try_cast("date").isNotNull(), first).otherwise(later)


def partition_keys(name: Column) -> tuple[Column, Column]:
    """``(city, snapshot_date)`` from a name ``{city}_{yyyy-MM-dd}_{rest}``.

    The split is at the first ``_date_`` whose date is a real calendar day, so
    a city may itself contain ``_``.  Names without such a date give NULLs.
    """
    date_text = file_date_text(name)
    at = F.instr(name, F.concat(F.lit("_"), date_text, F.lit("_")))
    city = F.when(date_text.isNotNull(), F.left(name, at - 1))
    return city, date_text.try_cast("date")


def route_dataset(file_name: Column) -> Column:
    """Dataset a landed file belongs to: the first of listings, calendar,
    reviews contained in the lower-cased name, else ``other``."""
    low = F.lower(file_name)
    out = F.lit("other")
    for name in reversed(DATASETS):
        out = F.when(low.contains(name), F.lit(name)).otherwise(out)
    return out
