"""Column expressions used by the cleaning jobs and the analyses."""

from rentscope.functions.text import (
    NULL_TOKENS,
    clean_text,
    double_quotes,
    normalize_nulls,
    normalize_whitespace,
    strip_urls,
)
from rentscope.functions.values import (
    coerce_date,
    coerce_double,
    coerce_int,
    normalize_availability,
    parse_price,
)
from rentscope.functions.files import partition_keys, route_dataset
from rentscope.functions.rounding import mean_half_up, round_half_up

__all__ = [
    "NULL_TOKENS",
    "clean_text",
    "double_quotes",
    "normalize_nulls",
    "normalize_whitespace",
    "strip_urls",
    "coerce_date",
    "coerce_double",
    "coerce_int",
    "normalize_availability",
    "parse_price",
    "partition_keys",
    "route_dataset",
    "mean_half_up",
    "round_half_up",
]
