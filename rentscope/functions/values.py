"""Parsers for prices, numbers, flags and dates held as text.

Every parser is guarded by an explicit pattern before ``try_cast`` so that
the lenient spellings Spark would otherwise accept (``1d``, ``nan``, ``0x1p3``,
``Infinity``) become NULL, and so that ANSI mode never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentscope.functions.text import WHITESPACE_CHARS

# Optional sign, digits with an optional point and fraction (or a point and
# digits), optional exponent.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _trim_whitespace(col: Column) -> Column:
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def _plain_number(text: Column) -> Column:
    """True when ``text`` uses only digits, signs, points and exponent marks.

    For such strings the decimal and double parsers accept exactly the plain
    numbers of ``NUMBER`` (no hex, type suffix, NaN or Infinity can be
    spelled), so this character check plus ``try_cast`` equals the regular
    expression, at a fraction of its cost per row.
    """
    return (F.length(text) > 0) & (F.length(F.translate(text, "0123456789+-.eE", "")) == 0)


def parse_price(col: Column, precision: int = 18, scale: int = 2) -> Column:
    """Money text such as ``$1,250.00`` to ``decimal(precision, scale)``.

    Every ``$`` and ``,`` is removed and whitespace trimmed; the rest must be a
    plain number.  Rounds half up; values that do not fit become NULL.
    """
    text = _trim_whitespace(F.translate(col, "$,", ""))
    return F.when(_plain_number(text), text.try_cast(f"decimal({precision},{scale})"))


def coerce_double(col: Column) -> Column:
    """Numeric text to double; anything but a plain number is NULL."""
    text = _trim_whitespace(col)
    return F.when(_plain_number(text), text.try_cast("double"))


def coerce_int(col: Column) -> Column:
    """Numeric text to int: ``4`` and ``4.0`` give 4; fractions and values
    outside the int range give NULL."""
    value = coerce_double(col)
    whole = value.try_cast("int")
    return F.when(whole == value, whole)


def normalize_availability(col: Column) -> Column:
    """``t``/``true`` to true, ``f``/``false`` to false, in any case; else NULL."""
    low = F.lower(col)
    return (
        F.when(col == "t", F.lit(True))
        .when(col == "f", F.lit(False))
        .when(low.isin("t", "true"), F.lit(True))
        .when(low.isin("f", "false"), F.lit(False))
    )


def coerce_date(col: Column) -> Column:
    """The first ten characters as ``yyyy-MM-dd`` naming a real day, else NULL."""
    head = F.substring(col, 1, 10)
    return F.when(head.rlike(ISO_DATE), head.try_cast("date"))
