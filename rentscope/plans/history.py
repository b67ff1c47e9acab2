"""Reports over the snapshot history of each city.

Scrapes are taken quarterly per city and every snapshot repeats listings that
are still live and all earlier reviews.  These reports compare snapshots:
supply churn, bookings inferred from the calendar, price changes, late
reviews and a current-state listings table.  Consecutive snapshots are paired
through a small ``(city, snapshot_date)`` table ordered per city; all other
work is joins and aggregations keyed by listing, so no group ever holds more
than one listing's rows and hot listings are pre-aggregated before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions import mean_half_up
from rentscope.operators.spread import join_in_parts, tasks_for
from rentscope import sql as _sql

ENTIRE_HOME = "Entire home/apt"


def snapshot_pairs(df: DataFrame) -> DataFrame:
    """``(city, snapshot_date, previous_snapshot)`` for every snapshot of each
    city present in ``df``; the first snapshot has a NULL previous one."""
    snaps = df.select("city", "snapshot_date").filter(F.col("snapshot_date").isNotNull()).distinct()
    order = Window.partitionBy("city").orderBy("snapshot_date")
    return snaps.withColumn("previous_snapshot", F.lag("snapshot_date").over(order))


def with_newest(listings: DataFrame) -> DataFrame:
    """Each listing once per city and snapshot, with ``newest``: whether its
    snapshot is the city's latest.  Rows outside any snapshot are left out."""
    latest = listings.groupBy("city").agg(F.max("snapshot_date").alias("_latest"))
    once = listings.dropDuplicates(["city", "snapshot_date", "id"])
    return once.join(latest, "city").withColumn("newest", F.col("snapshot_date") == F.col("_latest")).drop("_latest")


def listing_churn(listings: DataFrame) -> DataFrame:
    """Listings added, removed and kept between consecutive snapshots of each city."""
    ids = listings.select("city", "snapshot_date", "id").filter(F.col("id").isNotNull()).distinct()
    pairs = snapshot_pairs(listings)
    nxt = pairs.filter(F.col("previous_snapshot").isNotNull()).select(
        "city", F.col("previous_snapshot").alias("snapshot_date"), F.col("snapshot_date").alias("next")
    )
    current = ids.withColumn("now", F.lit(True))
    before = ids.join(nxt, ["city", "snapshot_date"]).select(
        "city", F.col("next").alias("snapshot_date"), "id", F.lit(True).alias("before")
    )
    both = current.join(before, ["city", "snapshot_date", "id"], "full")
    counts = both.groupBy("city", "snapshot_date").agg(
        F.count_if(F.col("now") & F.col("before").isNull()).alias("added"),
        F.count_if(F.col("now").isNull() & F.col("before")).alias("removed"),
        F.count_if(F.col("now") & F.col("before")).alias("kept"),
    )
    return pairs.join(counts, ["city", "snapshot_date"], "left").select(
        "city",
        "snapshot_date",
        "previous_snapshot",
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
    )


def _day_states(calendar: DataFrame) -> DataFrame:
    """One row per listing, city, snapshot and calendar day with its state:
    ``A`` available (some row true), ``U`` unavailable (a false row and no
    true row) or NULL (unknown)."""
    avail = F.col("available")
    return (
        calendar.filter(F.col("calendar_date").isNotNull() & F.col("snapshot_date").isNotNull())
        .groupBy("listing_id", "city", "snapshot_date", "calendar_date")
        .agg(F.max(avail).alias("any_true"), F.min(avail).alias("lowest"))
        .select(
            "listing_id",
            "city",
            "snapshot_date",
            "calendar_date",
            F.when(F.col("any_true"), F.lit("A"))
            .when(F.col("lowest") == F.lit(False), F.lit("U"))
            .alias("state"),
        )
    )


def dated_days(calendar: DataFrame) -> DataFrame:
    """Calendar rows that name a listing, a day and a snapshot."""
    return calendar.filter(
        F.col("listing_id").isNotNull() & F.col("calendar_date").isNotNull() & F.col("snapshot_date").isNotNull()
    )


def day_steps(calendar: DataFrame) -> DataFrame:
    """Every day state of the dated calendar rows with the latest earlier snapshot that has the day,
    ``shared_with``, and the state there, ``state_before``."""
    # One shuffle serves the day states and the step from snapshot to snapshot.
    day = ["listing_id", "city", "calendar_date"]
    dated = dated_days(calendar).select(*day, "snapshot_date", "available")
    days = _day_states(dated.repartition(tasks_for(calendar), *day))
    by_day = Window.partitionBy(*day).orderBy("snapshot_date")
    return days.select(
        "*",
        F.lag("snapshot_date").over(by_day).alias("shared_with"),
        F.lag("state").over(by_day).alias("state_before"),
    )


def inferred_bookings(calendar: DataFrame) -> DataFrame:
    """Bookings inferred per listing between consecutive snapshots of a city:
    shared calendar days, days that went from available to unavailable
    (booked) and back (released)."""
    tallies = day_steps(calendar).groupBy("listing_id", "city", "snapshot_date", "shared_with").agg(
        F.count("shared_with").alias("shared_days"),
        F.count_if((F.col("state_before") == "A") & (F.col("state") == "U")).alias("booked"),
        F.count_if((F.col("state_before") == "U") & (F.col("state") == "A")).alias("released"),
    )
    # No snapshot lies between two consecutive ones, so days shared with the
    # previous snapshot are those shared with the latest earlier one.
    by_listing = Window.partitionBy("listing_id", "city").orderBy("snapshot_date")
    latest = F.max(F.struct("shared_with", "shared_days", "booked", "released")).alias("latest")
    listed = (
        tallies.groupBy("listing_id", "city", "snapshot_date")
        .agg(latest)
        .withColumn("previous_snapshot", F.lag("snapshot_date").over(by_listing))
    )
    shared = F.col("latest.shared_with") == F.col("previous_snapshot")

    def count(name: str) -> Column:
        return F.when(shared, F.col(f"latest.{name}")).otherwise(0).cast("bigint").alias(name)

    return listed.join(snapshot_pairs(dated_days(calendar)), ["city", "snapshot_date", "previous_snapshot"]).select(
        "listing_id",
        "city",
        "snapshot_date",
        "previous_snapshot",
        count("shared_days"),
        count("booked"),
        count("released"),
    )


CURRENT_FIELDS = ("city", "name", "host_id", "room_type", "neighbourhood_cleansed", "price")


def listing_states(listings: DataFrame) -> DataFrame:
    """Cleaned listing rows in the shape of the current-state table."""
    seen = F.col("snapshot_date")
    return listings.filter(F.col("id").isNotNull()).select(
        "id", *CURRENT_FIELDS, "source_file", seen.alias("first_seen"), seen.alias("last_seen")
    )


def latest_states(states: DataFrame) -> DataFrame:
    """One row per id: the fields of its latest snapshot (ties: greatest
    ``source_file``), and when it was first and last seen."""
    merged = states.groupBy("id").agg(
        F.max(F.struct("last_seen", "source_file", *CURRENT_FIELDS)).alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    fields = [F.col(f"latest.{c}").alias(c) for c in (*CURRENT_FIELDS, "source_file")]
    return merged.select("id", *fields, "first_seen", "last_seen")


def merge_current_listings(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge cleaned listing rows into a current-state table keyed by ``id``.

    ``current`` has the shape this function returns (or is None for an empty
    table).  New ids are inserted, existing ones updated and widened, and rows
    are never deleted.  Merging snapshots one at a time in any order equals
    merging them all at once.  ``active`` is derived on read.
    """
    states = listing_states(batch)
    return latest_states(states if current is None else current.unionByName(states))


def with_active_flag(current: DataFrame) -> DataFrame:
    """Add ``active``: the listing was seen in its city's newest snapshot."""
    newest = current.groupBy("city").agg(F.max("last_seen").alias("newest"))
    return current.join(newest, "city", "left").select(
        "id",
        "city",
        "name",
        "host_id",
        "room_type",
        "neighbourhood_cleansed",
        "price",
        "first_seen",
        "last_seen",
        F.coalesce(F.col("last_seen") == F.col("newest"), F.lit(False)).alias("active"),
    )


def current_listings(listings: DataFrame) -> DataFrame:
    """The current-state listings table built from all snapshots at once."""
    return with_active_flag(merge_current_listings(None, listings))


def _earliest_copy(fields: list[str]) -> Column:
    return F.min(F.struct("snapshot_date", "source_file", *fields)).alias("first")


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id: fields of the copy in the earliest snapshot
    (ties: smallest source file), that snapshot and the number of files."""
    out = (
        reviews.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            _earliest_copy(["listing_id", "review_date", "reviewer_id", "city"]),
            F.count_distinct("source_file").alias("files"),
        )
    )
    return out.select(
        "id",
        F.col("first.listing_id").alias("listing_id"),
        F.col("first.review_date").alias("review_date"),
        F.col("first.reviewer_id").alias("reviewer_id"),
        F.col("first.snapshot_date").alias("first_snapshot"),
        "files",
        F.col("first.city").alias("city"),
    )


def late_reviews(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Reviews missing from an earlier snapshot of their city that was taken
    after the review date and already listed their listing."""
    firsts = distinct_reviews(reviews).filter(F.col("review_date").isNotNull())
    seen = listings.groupBy("city", F.col("id").alias("listing_id")).agg(
        F.collect_set("snapshot_date").alias("snapshots")
    )
    after_review = F.filter("snapshots", lambda s: s > F.col("review_date"))
    expected = join_in_parts(
        firsts.select("id", "listing_id", "city", "review_date", "first_snapshot"), seen, ["city", "listing_id"]
    ).withColumn("expected_snapshot", F.array_min(after_review))
    return expected.filter(F.col("expected_snapshot") < F.col("first_snapshot")).select(
        "id",
        "listing_id",
        "city",
        "review_date",
        "expected_snapshot",
        "first_snapshot",
        F.datediff("first_snapshot", "review_date").alias("lag_days"),
    )


PRAISE = ("clean", "limpo", "quiet", "great", "ótimo", "excelente", "recomendo")
COMPLAINTS = ("noise", "barulho", "dirty", "sujo", "canceled")


def review_sentiment_keywords(
    reviews: DataFrame, listings: DataFrame, positive: tuple[str, ...] = PRAISE, negative: tuple[str, ...] = COMPLAINTS
) -> DataFrame:
    """Reviews per neighbourhood that mention each keyword as a whole word.

    Case is ignored, accents matter. A review counts once, as its earliest
    snapshot has it, in the latest known neighbourhood of its listing.
    Comments are reduced to their keywords before anything is shuffled.
    """

    def mention(word: str, sentiment: str) -> Column:
        whole_word = rf"(?iu)(?<![\p{{L}}\p{{Nd}}])\Q{word}\E(?![\p{{L}}\p{{Nd}}])"
        found = F.struct(F.lit(word).alias("keyword"), F.lit(sentiment).alias("sentiment"))
        return F.when(F.col("comments").rlike(whole_word), found)

    mentions = [mention(w, "positive") for w in positive] + [mention(w, "negative") for w in negative]
    age = F.struct("snapshot_date", "source_file")
    per_listing = (
        reviews.select("id", "listing_id", age.alias("age"), F.array_compact(F.array(*mentions)).alias("mentions"))
        .groupBy("id")
        .agg(F.min_by(F.struct("listing_id", "mentions"), "age").alias("first"))
        .select("first.listing_id", F.explode("first.mentions").alias("mention"))
        .groupBy("listing_id", "mention.keyword", "mention.sentiment")
        .agg(F.count("*").alias("reviews"))
    )
    homes = (
        listings.filter(F.col("neighbourhood_cleansed").isNotNull())
        .groupBy(F.col("id").alias("listing_id"))
        .agg(F.max_by(F.struct("city", "neighbourhood_cleansed"), age).alias("home"))
        .select("listing_id", "home.*")
    )
    return (
        per_listing.join(homes, "listing_id")
        .groupBy("city", "neighbourhood_cleansed", "keyword", "sentiment")
        .agg(F.sum("reviews").alias("reviews"))
    )


def host_churn(listings: DataFrame) -> DataFrame:
    """Hosts entering and leaving each city between consecutive snapshots,
    with the number of listings they brought or took."""
    hosts = (
        listings.filter(F.col("host_id").isNotNull())
        .groupBy("city", "snapshot_date", "host_id")
        .agg(F.count_distinct("id").alias("listings"))
    )
    by_host = Window.partitionBy("city", "host_id").orderBy("snapshot_date")
    by_city = Window.partitionBy("city").orderBy("snapshot_date")
    taken = snapshot_pairs(listings).withColumn("next_snapshot", F.lead("snapshot_date").over(by_city))
    seen = hosts.select(
        "*",
        F.lag("snapshot_date").over(by_host).alias("seen_before"),
        F.lead("snapshot_date").over(by_host).alias("seen_after"),
    ).join(taken, ["city", "snapshot_date"])

    def change(name: str, at: str, before: str, other: str, present: str) -> Column:
        """One change if the host is absent from the neighbouring snapshot ``other``."""
        row = F.struct(F.col(at).alias("at"), F.col(before).alias("before"), F.lit(name).alias("change"))
        return F.when(F.col(other).isNotNull() & ~F.col(other).eqNullSafe(F.col(present)), row)

    changes = F.array_compact(
        F.array(
            change("entered", "snapshot_date", "previous_snapshot", "previous_snapshot", "seen_before"),
            change("left", "next_snapshot", "snapshot_date", "next_snapshot", "seen_after"),
        )
    )
    return seen.select("city", "host_id", "listings", F.explode(changes).alias("c")).select(
        "city",
        F.col("c.at").alias("snapshot_date"),
        "host_id",
        F.col("c.before").alias("previous_snapshot"),
        F.col("c.change").alias("change"),
        "listings",
    )


def occupancy_by_neighbourhood_month(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Share of unavailable calendar days per neighbourhood and month, as each
    snapshot shows it.  Days are counted per listing before they meet its
    neighbourhood."""
    home = ["listing_id", "city", "snapshot_date"]
    days = (
        calendar.filter(F.col("calendar_date").isNotNull())
        .groupBy(*home, F.date_format("calendar_date", "yyyy-MM").alias("month"))
        .agg(F.count("*").alias("days"), F.count_if(~F.col("available")).alias("unavailable_days"))
    )
    homes = (
        listings.filter(F.col("neighbourhood_cleansed").isNotNull())
        .groupBy(F.col("id").alias("listing_id"), "city", "snapshot_date")
        .agg(F.max("neighbourhood_cleansed").alias("neighbourhood_cleansed"))
    )
    return (
        days.join(homes, home)
        .groupBy("city", "snapshot_date", "neighbourhood_cleansed", "month")
        .agg(F.sum("days").alias("days"), F.sum("unavailable_days").alias("unavailable_days"))
        .withColumn("pct_unavailable", mean_half_up(F.col("unavailable_days") * 100, F.col("days"), scale=0))
    )


def calendar_duplicates(calendar_raw: DataFrame) -> DataFrame:
    """Listing days published more than once in the same calendar file, on
    raw values: copies, exact repeats and distinct non-null prices."""
    key = ["listing_id", "date", "source_file"]
    rest = [c for c in calendar_raw.columns if c not in key]
    # All three aggregates keep to this one distribution.
    distinct_rows = calendar_raw.repartition(tasks_for(calendar_raw), *key).groupBy(*key, *rest).agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_rows.groupBy(*key)
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("price").alias("prices"),
        )
        .filter(F.col("copies") > 1)
        .select(*key, "copies", (F.col("copies") - F.col("distinct_rows")).alias("exact_repeats"), "prices")
    )


def availability_by_city_month(calendar: DataFrame) -> DataFrame:
    """Share of calendar days available per city, snapshot and month ahead."""
    return (
        calendar.filter(F.col("calendar_date").isNotNull())
        .groupBy("city", "snapshot_date", F.date_format("calendar_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count_if(F.col("available")).alias("available_days"),
        )
        .withColumn(
            "pct_available", mean_half_up(F.col("available_days") * 100, F.col("days"), scale=0)
        )
    )


def snapshot_price_change(calendar: DataFrame) -> DataFrame:
    """Mean positive price per listing and snapshot and its change in percent
    from the listing's previous priced snapshot."""
    positive = F.when(F.col("price") > 0, F.col("price"))
    per_snapshot = (
        calendar.groupBy("listing_id", "snapshot_date")
        .agg(F.sum(positive).alias("total"), F.count(positive).alias("days"))
        .filter(F.col("days") > 0)
        .select(
            "listing_id",
            "snapshot_date",
            mean_half_up(F.col("total"), F.col("days")).alias("avg_price"),
        )
    )
    order = Window.partitionBy("listing_id").orderBy("snapshot_date")
    out = per_snapshot.select(
        "*",
        F.lag("snapshot_date").over(order).alias("previous_snapshot"),
        F.lag("avg_price").over(order).alias("previous_avg_price"),
    )
    cents = F.round(F.col("avg_price") * 100).cast("decimal(38,0)")
    before = F.round(F.col("previous_avg_price") * 100).cast("decimal(38,0)")
    change = mean_half_up((cents - before) * 100, before, scale=0)
    return out.withColumn("change_pct", change)


def host_portfolio(listings: DataFrame) -> DataFrame:
    """Listings, cities and entire homes per host in each city's newest snapshot."""
    newest = listings.groupBy("city").agg(F.max("snapshot_date").alias("snapshot_date"))
    latest = listings.join(newest, ["city", "snapshot_date"]).filter(F.col("host_id").isNotNull())
    return latest.groupBy("host_id").agg(
        F.count_distinct("id").alias("listings"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct(F.when(F.col("room_type") == ENTIRE_HOME, F.col("id"))).alias("entire_homes"),
    )


def neighbourhood_supply_by_snapshot(listings: DataFrame) -> DataFrame:
    """Listings, hosts and entire homes per neighbourhood in every snapshot."""
    return (
        listings.filter(F.col("neighbourhood_cleansed").isNotNull())
        .groupBy("city", "snapshot_date", "neighbourhood_cleansed")
        .agg(
            F.count_distinct("id").alias("listings"),
            F.count_distinct("host_id").alias("hosts"),
            F.count_distinct(F.when(F.col("room_type") == ENTIRE_HOME, F.col("id"))).alias(
                "entire_homes"
            ),
        )
    )


def snapshot_market_overview(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Market summary per city and snapshot, each snapshot's listings joined
    only to its own calendar rows."""
    keys = ["listing_id", "city", "snapshot_date"]
    rollup = (
        calendar.groupBy(*keys)
        .agg(
            F.count("price").alias("days"),
            F.sum("price").alias("price_sum"),
            F.min("price").alias("price_min"),
            F.max("price").alias("price_max"),
        )
        .filter(F.col("days") > 0)
        .withColumnRenamed("listing_id", "id")
    )
    rows = listings.select(
        "id", "city", "snapshot_date", "room_type", "neighbourhood_cleansed", "host_id"
    ).join(rollup, ["id", "city", "snapshot_date"])
    return rows.groupBy("city", "snapshot_date").agg(
        F.count_distinct("id").alias("total_listings"),
        mean_half_up(F.sum("price_sum"), F.sum("days")).alias("avg_price"),
        F.min("price_min").cast("double").alias("min_price"),
        F.max("price_max").cast("double").alias("max_price"),
        F.count_distinct("room_type").alias("unique_room_types"),
        F.count_distinct("neighbourhood_cleansed").alias("unique_neighbourhoods"),
        F.count_distinct("host_id").alias("unique_hosts"),
    )


def city_snapshot_counts(
    listings_raw: DataFrame, calendar_raw: DataFrame, reviews_raw: DataFrame
) -> DataFrame:
    """Rows and distinct ids per dataset, city and snapshot of the raw tables."""
    from rentscope.operators.cleaning import with_partition_keys

    parts = []
    for name, df, key in (
        ("listings", listings_raw, "id"),
        ("calendar", calendar_raw, "listing_id"),
        ("reviews", reviews_raw, "id"),
    ):
        parts.append(
            with_partition_keys(df.select(key, "source_file"))
            .groupBy("city", "snapshot_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_ids"))
            .select(F.lit(name).alias("dataset"), "city", "snapshot_date", "rows", "distinct_ids")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def upsert_current_listings(
    spark: SparkSession, listings: DataFrame, location: str, current: DataFrame | None = None
) -> DataFrame:
    """Merge all snapshots in ``listings`` into the ``current`` table at once.

    New ids are inserted and existing ids updated.  The merged table is
    written to ``location``, which must not be where ``current`` is stored,
    and returned with its ``active`` flag.
    """
    merged = merge_current_listings(current, listings.filter(F.col("snapshot_date").isNotNull()))
    merged.write.mode("overwrite").parquet(location)
    return with_active_flag(spark.read.schema(merged.schema).parquet(location))


# DuckDB statements of the same reports over the raw tables.


_L = f"l AS ({_sql.CLEAN_LISTINGS})"
_C = f"c AS ({_sql.CLEAN_CALENDAR})"
_R = f"r AS ({_sql.CLEAN_REVIEWS})"

LISTING_CHURN_SQL = f"""
WITH {_L},
ids AS (SELECT DISTINCT city, snapshot_date, id FROM l),
s AS (SELECT city, snapshot_date, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS prev
      FROM (SELECT DISTINCT city, snapshot_date FROM l WHERE snapshot_date IS NOT NULL))
SELECT s.city, s.snapshot_date, s.prev AS previous_snapshot,
  (SELECT count(*) FROM ids a WHERE a.city = s.city AND a.snapshot_date = s.snapshot_date
     AND NOT EXISTS (SELECT 1 FROM ids b WHERE b.city = s.city AND b.snapshot_date = s.prev AND b.id = a.id)) AS added,
  (SELECT count(*) FROM ids b WHERE b.city = s.city AND b.snapshot_date = s.prev
     AND NOT EXISTS (SELECT 1 FROM ids a WHERE a.city = s.city AND a.snapshot_date = s.snapshot_date AND a.id = b.id)) AS removed,
  (SELECT count(*) FROM ids a JOIN ids b ON a.id = b.id AND b.city = s.city AND b.snapshot_date = s.prev
     WHERE a.city = s.city AND a.snapshot_date = s.snapshot_date) AS kept
FROM s"""

INFERRED_BOOKINGS_SQL = f"""
WITH {_C},
d AS (SELECT listing_id, city, snapshot_date, calendar_date,
             CASE WHEN bool_or(available) THEN 'A' WHEN bool_or(NOT available) THEN 'U' END AS state
      FROM c WHERE calendar_date IS NOT NULL AND snapshot_date IS NOT NULL GROUP BY ALL),
s AS (SELECT city, snapshot_date, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS prev
      FROM (SELECT DISTINCT city, snapshot_date FROM d)),
p AS (SELECT DISTINCT listing_id, city, snapshot_date FROM d)
SELECT cur.listing_id, cur.city, cur.snapshot_date, s.prev AS previous_snapshot,
  (SELECT count(*) FROM d x JOIN d y ON x.listing_id = y.listing_id AND x.city = y.city AND x.calendar_date = y.calendar_date
     WHERE x.listing_id = cur.listing_id AND x.city = cur.city AND x.snapshot_date = cur.snapshot_date AND y.snapshot_date = s.prev) AS shared_days,
  (SELECT count(*) FROM d x JOIN d y ON x.listing_id = y.listing_id AND x.city = y.city AND x.calendar_date = y.calendar_date
     WHERE x.listing_id = cur.listing_id AND x.city = cur.city AND x.snapshot_date = cur.snapshot_date AND y.snapshot_date = s.prev
       AND y.state = 'A' AND x.state = 'U') AS booked,
  (SELECT count(*) FROM d x JOIN d y ON x.listing_id = y.listing_id AND x.city = y.city AND x.calendar_date = y.calendar_date
     WHERE x.listing_id = cur.listing_id AND x.city = cur.city AND x.snapshot_date = cur.snapshot_date AND y.snapshot_date = s.prev
       AND y.state = 'U' AND x.state = 'A') AS released
FROM p cur JOIN s ON cur.city = s.city AND cur.snapshot_date = s.snapshot_date
JOIN p old ON old.listing_id = cur.listing_id AND old.city = cur.city AND old.snapshot_date = s.prev"""

_KEYWORDS = ", ".join([f"('{w}', 'positive')" for w in PRAISE] + [f"('{w}', 'negative')" for w in COMPLAINTS])

REVIEW_SENTIMENT_KEYWORDS_SQL = f"""
WITH {_R}, {_L}, k(keyword, sentiment) AS (VALUES {_KEYWORDS}),
f AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date NULLS FIRST, source_file) AS rn FROM r),
h AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC NULLS LAST, source_file DESC) AS rn
      FROM l WHERE neighbourhood_cleansed IS NOT NULL)
SELECT h.city, h.neighbourhood_cleansed, k.keyword, k.sentiment, count(*) AS reviews
FROM f JOIN h ON h.id = f.listing_id AND h.rn = 1 AND f.rn = 1
JOIN k ON regexp_matches(lower(f.comments), '(^|[^\\pL\\p{{Nd}}])' || k.keyword || '($|[^\\pL\\p{{Nd}}])')
GROUP BY ALL"""

HOST_CHURN_SQL = f"""
WITH {_L},
s AS (SELECT city, snapshot_date, lag(snapshot_date) OVER (PARTITION BY city ORDER BY snapshot_date) AS prev
      FROM (SELECT DISTINCT city, snapshot_date FROM l WHERE snapshot_date IS NOT NULL)),
h AS (SELECT city, snapshot_date, host_id, count(DISTINCT id) AS listings FROM l WHERE host_id IS NOT NULL GROUP BY ALL)
SELECT h.city, h.snapshot_date, h.host_id, s.prev AS previous_snapshot, 'entered' AS change, h.listings
FROM h JOIN s ON h.city = s.city AND h.snapshot_date = s.snapshot_date AND s.prev IS NOT NULL
WHERE NOT EXISTS (SELECT 1 FROM h o WHERE o.city = h.city AND o.host_id = h.host_id AND o.snapshot_date = s.prev)
UNION ALL
SELECT h.city, s.snapshot_date, h.host_id, s.prev, 'left', h.listings
FROM h JOIN s ON h.city = s.city AND h.snapshot_date = s.prev
WHERE NOT EXISTS (SELECT 1 FROM h o WHERE o.city = h.city AND o.host_id = h.host_id AND o.snapshot_date = s.snapshot_date)"""

OCCUPANCY_BY_NEIGHBOURHOOD_MONTH_SQL = f"""
WITH {_L}, {_C},
h AS (SELECT id, city, snapshot_date, max(neighbourhood_cleansed) AS neighbourhood_cleansed FROM l
      WHERE neighbourhood_cleansed IS NOT NULL GROUP BY ALL)
SELECT c.city, c.snapshot_date, h.neighbourhood_cleansed, strftime(c.calendar_date, '%Y-%m') AS month, count(*) AS days,
       count(*) FILTER (WHERE NOT c.available) AS unavailable_days,
       {_sql.half_up('(count(*) FILTER (WHERE NOT c.available)) * 100', 'count(*)')} AS pct_unavailable
FROM c JOIN h ON h.id = c.listing_id AND h.city = c.city AND h.snapshot_date = c.snapshot_date
WHERE c.calendar_date IS NOT NULL GROUP BY ALL"""

UPSERT_CURRENT_LISTINGS_SQL = f"""
WITH {_L},
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC, source_file DESC,
                  city DESC, name DESC NULLS LAST, host_id DESC NULLS LAST, room_type DESC NULLS LAST,
                  neighbourhood_cleansed DESC NULLS LAST, price DESC NULLS LAST) AS rn,
                  min(snapshot_date) OVER (PARTITION BY id) AS first_seen,
                  max(snapshot_date) OVER (PARTITION BY id) AS last_seen FROM l),
cur AS (SELECT * FROM ranked WHERE rn = 1),
newest AS (SELECT city, max(last_seen) AS newest FROM cur GROUP BY city)
SELECT id, cur.city, name, host_id, room_type, neighbourhood_cleansed, price, first_seen, last_seen,
       coalesce(last_seen = newest, false) AS active
FROM cur LEFT JOIN newest ON cur.city = newest.city"""

DISTINCT_REVIEWS_SQL = f"""
WITH {_R},
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date NULLS FIRST, source_file) AS rn,
                  count(DISTINCT source_file) OVER (PARTITION BY id) AS files FROM r)
SELECT id, listing_id, review_date, reviewer_id, snapshot_date AS first_snapshot, files
FROM ranked WHERE rn = 1"""

LATE_REVIEWS_SQL = f"""
WITH {_R}, {_L},
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date NULLS FIRST, source_file) AS rn FROM r),
f AS (SELECT id, listing_id, city, review_date, snapshot_date AS first_snapshot FROM ranked
      WHERE rn = 1 AND review_date IS NOT NULL),
e AS (SELECT f.*, (SELECT min(l.snapshot_date) FROM l WHERE l.city = f.city AND l.id = f.listing_id
                   AND l.snapshot_date > f.review_date) AS expected_snapshot FROM f)
SELECT id, listing_id, city, review_date, expected_snapshot, first_snapshot,
       CAST(first_snapshot - review_date AS INTEGER) AS lag_days
FROM e WHERE expected_snapshot < first_snapshot"""

CALENDAR_DUPLICATES_SQL = """
SELECT listing_id, date, source_file, count(*) AS copies,
       count(*) - count(DISTINCT (listing_id, date, available, price, adjusted_price, minimum_nights,
                                   maximum_nights, source_file)) AS exact_repeats,
       count(DISTINCT price) AS prices
FROM calendar_raw GROUP BY listing_id, date, source_file HAVING count(*) > 1"""

AVAILABILITY_BY_CITY_MONTH_SQL = f"""
WITH {_C}
SELECT city, snapshot_date, strftime(calendar_date, '%Y-%m') AS month, count(*) AS days,
       count(*) FILTER (WHERE available) AS available_days,
       {_sql.half_up('(count(*) FILTER (WHERE available)) * 100', 'count(*)')} AS pct_available
FROM c WHERE calendar_date IS NOT NULL GROUP BY ALL"""

SNAPSHOT_PRICE_CHANGE_SQL = f"""
WITH {_C},
a AS (SELECT listing_id, snapshot_date, {_sql.half_up('sum(price)', 'count(price)')} AS avg_price
      FROM c WHERE price > 0 GROUP BY ALL),
w AS (SELECT *, lag(snapshot_date) OVER (PARTITION BY listing_id ORDER BY snapshot_date) AS previous_snapshot,
             lag(avg_price) OVER (PARTITION BY listing_id ORDER BY snapshot_date) AS previous_avg_price FROM a)
SELECT *, CASE WHEN previous_avg_price IS NOT NULL THEN
       sign(avg_price - previous_avg_price) * ((2 * CAST(abs(round(avg_price * 100) - round(previous_avg_price * 100)) AS HUGEINT) * 10000
        + CAST(round(previous_avg_price * 100) AS HUGEINT)) // (2 * CAST(round(previous_avg_price * 100) AS HUGEINT))) / 100.0 END AS change_pct
FROM w"""

HOST_PORTFOLIO_SQL = f"""
WITH {_L},
n AS (SELECT city, max(snapshot_date) AS snapshot_date FROM l GROUP BY city)
SELECT host_id, count(DISTINCT id) AS listings, count(DISTINCT l.city) AS cities,
       count(DISTINCT id) FILTER (WHERE room_type = 'Entire home/apt') AS entire_homes
FROM l JOIN n ON l.city = n.city AND l.snapshot_date = n.snapshot_date
WHERE host_id IS NOT NULL GROUP BY host_id"""

NEIGHBOURHOOD_SUPPLY_BY_SNAPSHOT_SQL = f"""
WITH {_L}
SELECT city, snapshot_date, neighbourhood_cleansed, count(DISTINCT id) AS listings,
       count(DISTINCT host_id) AS hosts,
       count(DISTINCT id) FILTER (WHERE room_type = 'Entire home/apt') AS entire_homes
FROM l WHERE neighbourhood_cleansed IS NOT NULL GROUP BY ALL"""

SNAPSHOT_MARKET_OVERVIEW_SQL = f"""
WITH {_L}, {_C}
SELECT l.city, l.snapshot_date, count(DISTINCT l.id) AS total_listings,
       {_sql.half_up('sum(c.price)', 'count(c.price)')} AS avg_price,
       CAST(min(c.price) AS DOUBLE) AS min_price, CAST(max(c.price) AS DOUBLE) AS max_price,
       count(DISTINCT l.room_type) AS unique_room_types,
       count(DISTINCT l.neighbourhood_cleansed) AS unique_neighbourhoods,
       count(DISTINCT l.host_id) AS unique_hosts
FROM l JOIN c ON l.id = c.listing_id AND l.city = c.city AND l.snapshot_date = c.snapshot_date
WHERE c.price IS NOT NULL GROUP BY l.city, l.snapshot_date"""

CITY_SNAPSHOT_COUNTS_SQL = f"""
SELECT 'listings' AS dataset, {_sql.city('source_file')} AS city, {_sql.snapshot('source_file')} AS snapshot_date,
       count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM listings_raw GROUP BY ALL
UNION ALL
SELECT 'calendar', {_sql.city('source_file')}, {_sql.snapshot('source_file')}, count(*), count(DISTINCT listing_id)
FROM calendar_raw GROUP BY ALL
UNION ALL
SELECT 'reviews', {_sql.city('source_file')}, {_sql.snapshot('source_file')}, count(*), count(DISTINCT id)
FROM reviews_raw GROUP BY ALL"""
