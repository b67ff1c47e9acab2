"""DuckDB renderings of the cleaning rules, used to state query results as SQL.

The analyses ship a SQL statement next to their DataFrame code that computes
the same result over the raw tables registered as views (``listings_raw``,
``calendar_raw``, ``reviews_raw``).  The statements join directly, without
the per-listing roll-up, so they check it independently.  These helpers render
the shared cleaning rules as DuckDB expressions.
"""

from __future__ import annotations

from rentscope.functions.text import NULL_TOKENS, URL, WHITESPACE

__all__ = ["URL", "WHITESPACE", "NULL_TOKENS"]

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def nn(col: str) -> str:
    return f"(CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END)"


def trim_ws(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')"


def clean_text(col: str) -> str:
    stripped = f"regexp_replace({nn(col)}, '{URL}', '', 'g')"
    collapsed = f"trim(regexp_replace({stripped}, '{WHITESPACE}+', ' ', 'g'), ' ')"
    return f"NULLIF({collapsed}, '')"


def price(col: str) -> str:
    t = trim_ws(f"replace(replace({col}, '$', ''), ',', '')")
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER}') THEN TRY_CAST({t} AS DECIMAL(18,2)) END)"


def as_double(col: str) -> str:
    t = trim_ws(col)
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END)"


def as_int(col: str) -> str:
    d = as_double(col)
    return f"(CASE WHEN {d} BETWEEN -2147483648 AND 2147483647 AND {d} = floor({d}) THEN CAST({d} AS INTEGER) END)"


def as_date(col: str) -> str:
    head = f"substr({col}, 1, 10)"
    return (
        f"(CASE WHEN regexp_full_match({head}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END)"
    )


def availability(col: str) -> str:
    return (
        f"(CASE WHEN lower({col}) IN ('t', 'true') THEN true "
        f"WHEN lower({col}) IN ('f', 'false') THEN false END)"
    )


def city(col: str) -> str:
    return f"NULLIF(regexp_extract({col}, '^(.*?)_(\\d{{4}}-\\d{{2}}-\\d{{2}})_', 1), '')"


def snapshot(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '^(.*?)_(\\d{{4}}-\\d{{2}}-\\d{{2}})_', 2), '') AS DATE)"


def half_up(total: str, count: str) -> str:
    """Exact ``total / count`` rounded half away from zero to 2 places."""
    return (
        f"(CASE WHEN {count} > 0 THEN sign({total}) * "
        f"((2 * CAST(abs({total}) * 100 AS HUGEINT) + {count}) // (2 * {count})) / 100.0 END)"
    )


CLEAN_LISTINGS = f"""
SELECT id, {clean_text('name')} AS name, host_id, {clean_text('host_name')} AS host_name,
       {clean_text('neighbourhood_cleansed')} AS neighbourhood_cleansed,
       {clean_text('property_type')} AS property_type, {clean_text('room_type')} AS room_type,
       {as_int(nn('accommodates'))} AS accommodates, {as_int(nn('minimum_nights'))} AS minimum_nights,
       {price(nn('price'))} AS price,
       {as_int(nn('number_of_reviews'))} AS number_of_reviews,
       {as_double(nn('review_scores_rating'))} AS review_scores_rating,
       {clean_text('listing_url')} AS listing_url, source_file,
       {city('source_file')} AS city, {snapshot('source_file')} AS snapshot_date
FROM listings_raw"""

CLEAN_CALENDAR = f"""
SELECT listing_id, {as_date(nn('date'))} AS calendar_date, {availability(nn('available'))} AS available,
       {price(nn('price'))} AS price, {price(nn('adjusted_price'))} AS adjusted_price,
       {as_int(nn('minimum_nights'))} AS minimum_nights, {as_int(nn('maximum_nights'))} AS maximum_nights,
       source_file, {city('source_file')} AS city, {snapshot('source_file')} AS snapshot_date
FROM calendar_raw"""

CLEAN_REVIEWS = f"""
SELECT listing_id, id, {as_date(nn('date'))} AS review_date, reviewer_id,
       {clean_text('reviewer_name')} AS reviewer_name, {clean_text('comments')} AS comments,
       source_file, {city('source_file')} AS city, {snapshot('source_file')} AS snapshot_date
FROM reviews_raw"""
