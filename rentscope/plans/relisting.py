"""Homes that vanish from a city and return under a new listing id.

Hosts take listings down and publish the same home again.  An old and a new
listing are judged by place and by what they say, never by ids.  Each field that
agrees speaks for one home: the more, the rarer its value is in the city.  Each
that differs speaks against it: the more, the seldomer listings change that field.
Both are measured on the snapshots themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.plans.comparables import cube_at, distance_km
from rentscope.plans.history import snapshot_pairs
from rentscope.sources.storage import fresh_location

FIELDS = (
    "name", "description", "host_name", "property_type", "accommodates", "bathrooms_text", "bedrooms", "beds", "amenities",
)
# An old and a new listing are compared if they lie close together and agree in one of these.
TELLING = ("name", "description", "host_name", "amenities")


def _homes(listings: DataFrame) -> DataFrame:
    """Every listing of each city's two newest snapshots once, as last seen.

    ``vanished`` are listings of the preceding snapshot that the newest lacks,
    ``fresh`` those that only the newest has.  ``kept_<field>`` tells whether a
    field stayed the same from one to the other, NULL if either doesn't know it.
    """
    by_city = Window.partitionBy("city").orderBy(F.desc("snapshot_date"))
    newest = (
        snapshot_pairs(listings)
        .withColumn("nth", F.row_number().over(by_city))
        .filter("nth = 1")
        .select("city", F.col("snapshot_date").alias("newest"), F.col("previous_snapshot").alias("preceding"))
    )
    values = F.struct(*(F.xxhash64(F.col(f).cast("string")).alias(f) for f in FIELDS), *(F.isnull(f).alias(f"no_{f}") for f in FIELDS))
    seen = listings.join(newest, "city").select(
        "city", "id", "snapshot_date", "newest", "preceding", F.struct("source_file", "latitude", "longitude", values.alias("v")).alias("row")
    )
    homes = seen.groupBy("city", "id", "newest", "preceding").agg(
        F.min("snapshot_date").alias("first"),
        F.max(F.when(F.col("snapshot_date") == F.col("newest"), F.col("row"))).alias("now"),
        F.max(F.when(F.col("snapshot_date") == F.col("preceding"), F.col("row"))).alias("before"),
    )

    def value(row: str, field: str) -> Column:
        return F.when(~F.col(f"{row}.v.no_{field}"), F.col(f"{row}.v.{field}"))

    return homes.filter("now IS NOT NULL OR before IS NOT NULL").select(
        "city",
        "id",
        F.col("newest").alias("snapshot_date"),
        F.col("now").isNull().alias("vanished"),
        (F.col("first") == F.col("newest")).alias("fresh"),
        *(F.coalesce(F.col(f"now.{c}"), F.col(f"before.{c}")).alias(c) for c in ("latitude", "longitude")),
        *(F.when(F.col("now").isNull(), value("before", f)).otherwise(value("now", f)).alias(f) for f in FIELDS),
        *((value("now", f) == value("before", f)).alias(f"kept_{f}") for f in FIELDS),
    )


def _candidates(homes: DataFrame, radius_km: float) -> DataFrame:
    """Pairs ``old``, ``new`` of vanished and fresh listings nearby that share a telling value."""
    x, y, z = cube_at(radius_km)
    telling = F.array_compact(F.array(*(F.when(F.col(f).isNotNull(), F.xxhash64(F.lit(f), f)) for f in TELLING)))
    placed = homes.dropna(subset=["latitude", "longitude"]).select(
        "city", F.struct("id", "snapshot_date", "latitude", "longitude", *FIELDS).alias("home"), "vanished", "fresh",
        x.alias("x"), y.alias("y"), z.alias("z"), F.explode(telling).alias("telling"),
    )
    old = placed.filter("vanished").select("city", F.col("home").alias("old"), "x", "y", "z", "telling")
    for side in ("x", "y", "z"):
        old = old.withColumn(side, F.explode(F.sequence(F.col(side) - 1, F.col(side) + 1)))
    new = placed.filter("fresh").select("city", F.col("home").alias("new"), "x", "y", "z", "telling")
    apart = distance_km(F.col("old.latitude"), F.col("old.longitude"), F.col("new.latitude"), F.col("new.longitude"))
    return (
        old.join(new, ["city", "x", "y", "z", "telling"])
        .select("city", "old", "new", apart.alias("apart"))
        .filter(F.col("apart") <= radius_km)
        .distinct()
    )


def relisted_homes(listings: DataFrame, *, radius_km: float = 0.3, least_evidence: float = 3.0) -> DataFrame:
    """Homes whose listing left between a city's two newest snapshots and came back as a new one.

    ``least_evidence`` is the natural logarithm of how much likelier the two
    listings must be as one home than as two; 3 means about twenty times.  Each listing is matched at most
    once: both must be the other's likeliest partner.  Listings without
    coordinates are never matched.
    """
    spark, location = listings.sparkSession, fresh_location(listings.sparkSession, "homes")
    # Read by several branches below, so the snapshots are compared once and written.
    compared = _homes(listings)
    compared.write.parquet(location)
    homes = spark.read.schema(compared.schema).parquet(location)
    # One row: how often each field stays the same, kept off 0 and 1.
    kept = homes.agg(*(((F.count_if(f"kept_{f}") + 1) / (F.count(f"kept_{f}") + 2)).alias(f"kept_{f}") for f in FIELDS))
    values = F.explode(F.array(*(F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS)))
    spread = homes.select("city", values.alias("v")).filter("v.value IS NOT NULL").groupBy("city", "v.field", "v.value").count()
    shares = spread.withColumn("share", F.col("count") / (F.sum("count").over(Window.partitionBy("city", "field")) + 1))
    rarity = (
        homes.filter("vanished")
        .select("city", "id", values.alias("v"))
        .select("city", "id", "v.*")
        .join(shares.drop("count"), ["city", "field", "value"])
        .groupBy("city", "id")
        .agg(F.map_from_entries(F.collect_list(F.struct("field", "share"))).alias("share"))
    )

    def speaks(field: str) -> Column:
        same, share, stays = F.col(f"old.{field}") == F.col(f"new.{field}"), F.col("share")[field], F.col(f"kept_{field}")
        return F.coalesce(F.when(same, F.log(stays / share)).otherwise(F.when(~same, F.log((1 - stays) / (1 - share)))), F.lit(0.0))

    pairs = (
        _candidates(homes, radius_km)
        .withColumn("id", F.col("old.id"))
        .join(rarity, ["city", "id"])
        .crossJoin(F.broadcast(kept))
        .withColumn("evidence", reduce(Column.__add__, map(speaks, FIELDS)))
        .filter(F.col("evidence") >= least_evidence)
        .select("city", F.col("old.id").alias("old_id"), F.col("new.id").alias("new_id"), "new.snapshot_date", "evidence", "apart")
    )

    def likeliest(side: str, other: str) -> Column:
        order = Window.partitionBy("city", side).orderBy(F.desc("evidence"), "apart", other)
        return F.row_number().over(order) == 1

    return (
        pairs.withColumn("best_new", likeliest("old_id", "new_id"))
        .withColumn("best_old", likeliest("new_id", "old_id"))
        .filter("best_new AND best_old")
        .select("old_id", "new_id", "city", "snapshot_date")
    )
