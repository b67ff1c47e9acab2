"""Per-listing calendar roll-up, the building block of every price analysis.

The analyses join listings to the calendar on the listing id only, so every
listing row meets every calendar row of its id.  Rather than materialise that
product, the calendar is first reduced to one row per listing (priced-day
counts, exact decimal sums and extremes).  Partial aggregation happens before
the shuffle, so a listing publishing millions of rows (one serviced block
posting a row per unit and day) costs one row per map task, not a hot
partition.  Sums of the roll-up over joined listing rows then give exactly
the day-weighted means and extremes of the direct join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLLUP_COLUMNS = (
    "listing_id", "priced_days", "priced_sum", "positive_days", "positive_sum",
    "positive_min", "positive_max",
)


def listing_price_rollup(calendar: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One row per listing (within each group ``per``) with at least one priced calendar row.

    ``priced_*`` cover rows with a price (zero and negatives included),
    ``positive_*`` rows with a price above zero; ``positive_days`` is 0 and the
    other positive columns NULL when there are none.  A table that is a roll-up
    already is returned as it is.
    """
    if "priced_days" in calendar.columns:
        return calendar
    price = F.col("price")
    positive = F.when(price > 0, price)
    # Rows without a price are aggregated too (they add nothing) instead of
    # being filtered first: a filter on the parsed price would be pushed
    # below the projection and parse every price twice.
    return (
        calendar.groupBy(*per, "listing_id")
        .agg(
            F.count(price).alias("priced_days"),
            F.sum(price).alias("priced_sum"),
            F.min(price).alias("priced_min"),
            F.max(price).alias("priced_max"),
            F.count(positive).alias("positive_days"),
            F.sum(positive).alias("positive_sum"),
            F.min(positive).alias("positive_min"),
            F.max(positive).alias("positive_max"),
        )
        .filter(F.col("priced_days") > 0)
    )


def join_priced_days(
    listings: DataFrame, rollup: DataFrame, *, positive: bool, per: tuple[str, ...] = ()
) -> DataFrame:
    """Listing rows joined to their roll-up as ``days``, ``price_sum``,
    ``price_min``, ``price_max``: positive prices only, or every set price.

    Listings without a qualifying day drop out, as in the inner join of
    listings with calendar rows.  The join is on the id and the columns ``per`` only; the optimiser
    picks the strategy (a broadcast only when runtime statistics allow it).
    """
    kind = "positive" if positive else "priced"
    side = rollup.filter(F.col(f"{kind}_days") > 0).select(
        *per,
        F.col("listing_id").alias("id"),
        F.col(f"{kind}_days").alias("days"),
        F.col(f"{kind}_sum").alias("price_sum"),
        F.col(f"{kind}_min").alias("price_min"),
        F.col(f"{kind}_max").alias("price_max"),
    )
    return listings.join(side, [*per, "id"])
