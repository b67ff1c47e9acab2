"""Text cleaning expressions.

All of them are native Spark column expressions (regexp_replace, trim, when),
so they run inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell spellings of a missing value: the scraper's own five ('', N/A,
# NaN, null, NULL) followed by the other defaults of the pandas CSV reader.
NULL_TOKENS = (
    "",
    "N/A",
    "NaN",
    "null",
    "NULL",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "NA",
    "None",
    "n/a",
    "nan",
)

# One whitespace character in the Unicode sense: Java's \s, every space,
# line and paragraph separator (\p{Z}), vertical tab, the information
# separators \x1c-\x1f and NEXT LINE (U+0085).
WHITESPACE = r"[\s\p{Z}\x0B\x1C-\x1F\x85]"

# The same set as a literal string, for the regex-free ``btrim``: every code
# point a Unicode-aware whitespace test accepts.
WHITESPACE_CHARS = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())

# A web address: http://, https:// or www. plus the non-whitespace run after it.
URL = r"(?:https?://|www\.)[^\s\p{Z}\x0B\x1C-\x1F\x85]+"


def normalize_nulls(col: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """NULL when the whole cell equals one of ``tokens`` (exact, case-sensitive)."""
    return F.when(~col.isin(*tokens), col)


def strip_urls(col: Column) -> Column:
    """Delete every web address; surrounding text and spaces stay.

    Most values hold no address, so the regular expression only runs on
    values containing ``://`` or ``www.`` (a plain substring search).
    """
    maybe = col.contains("://") | col.contains("www.")
    return F.when(maybe, F.regexp_replace(col, URL, "")).otherwise(col)


def normalize_whitespace(col: Column) -> Column:
    """Collapse each whitespace run to one space and trim both ends."""
    return F.trim(F.regexp_replace(col, WHITESPACE + "+", " "))


def double_quotes(col: Column) -> Column:
    """Double every double quote, as a CSV field escaper would."""
    return F.replace(col, F.lit('"'), F.lit('""'))


def clean_text(col: Column, *, quote: bool = False) -> Column:
    """Free-text cleaner: strip URLs, optionally double quotes, collapse
    whitespace and trim; a value left empty becomes NULL.  Idempotent when
    ``quote`` is off."""
    out = strip_urls(col)
    if quote:
        out = double_quotes(out)
    return F.nullif(normalize_whitespace(out), F.lit(""))
