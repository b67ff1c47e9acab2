"""Asking prices compared with similar listings nearby.

Places are put on a sphere and into cubes as wide as the search radius, so
that everything within the radius lies in a place's own cube or a neighbouring
one, at any latitude and across the date line.  Listings at one spot with one
price count as one offer with a number, and places are matched with offers, not
listings with listings.  Crowded cubes are dealt over several tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rentscope import sql as _sql
from rentscope.functions import mean_half_up, round_half_up
from rentscope.plans.history import with_newest

EARTH_KM = 6371.0
# What listings must share to be comparable, and where they are.
KIND = ("city", "room_type", "accommodates")
PLACE = (*KIND, "latitude", "longitude")
# Places of one cube that one task ranks offers for.
_CROWD = 4096
# Pairs of a place and an offer that a task holds at a time.
_PAIRS = 1 << 20


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in kilometres between coordinates in degrees."""
    north = F.sin(F.radians(lat_b - lat_a) / 2)
    east = F.sin(F.radians(lon_b - lon_a) / 2)
    chord = north * north + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * east * east
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_KM)


def _on_sphere(earth: float) -> tuple[Column, Column, Column]:
    """A row's coordinates as a point of a sphere with the radius ``earth``."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    flat = F.cos(lat) * F.lit(earth)
    return flat * F.cos(lon), flat * F.sin(lon), F.sin(lat) * F.lit(earth)


def cube_at(radius_km: float) -> tuple[Column, Column, Column]:
    """The cube that a row's coordinates fall into; slightly wider than the radius."""
    return tuple(F.floor(v).cast("int") for v in _on_sphere(EARTH_KM / (radius_km * 1.001)))


def _middle_prices(places: DataFrame, offers: DataFrame, radius_km: float) -> DataFrame:
    """Per place the number of offers within the radius and those ranked around the middle.

    With ``total`` sorted prices numbered from 0, ``at`` is number ``total div 2``
    and ``before`` and ``after`` are its neighbours.  Every place meets all its
    offers in one task, which ranks them for a few places at a time: pairs of
    places and offers are never rows, so memory doesn't grow with their number.
    """
    cube = [v.alias(c) for c, v in zip("xyz", cube_at(radius_km))]
    point = F.array(*_on_sphere(EARTH_KM)).alias("point")
    places = places.select(*PLACE, point, F.struct(*cube).alias("cube"))
    crowds = places.groupBy(*KIND, "cube").agg(F.ceil(F.count("*") / _CROWD).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("latitude", "longitude"), "parts").cast("int")
    dealt = places.join(crowds, [*KIND, "cube"]).withColumn("part", part).drop("parts")
    around = offers.select(*KIND, "price", "n", point, *cube)
    for c in "xyz":
        around = around.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    around = around.withColumn("cube", F.struct(*"xyz")).drop(*"xyz").join(crowds, [*KIND, "cube"])
    around = around.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    # Both sides come from the same listings; new names keep their columns apart.
    around = around.toDF(*around.columns)

    # The straight line through the sphere between points ``radius_km`` apart.
    reach = (2 * EARTH_KM * math.sin(radius_km / (2 * EARTH_KM))) ** 2
    pairs = _PAIRS

    def rank(here: pa.Table, near: pa.Table) -> pa.Table:
        near = near.sort_by("price")
        a, b = (np.array(t["point"].combine_chunks().flatten()).reshape(-1, 3).T for t in (here, near))
        n, step = near["n"].to_numpy(), max(1, pairs // max(1, near.num_rows))
        totals, ranked = [np.zeros(0, "int64")], [np.zeros((3, 0), "int64")]
        for i in range(0, here.num_rows if near.num_rows else 0, step):
            apart = sum((p[i : i + step, None] - q) ** 2 for p, q in zip(a, b))
            up_to = np.cumsum(np.where(apart <= reach, n, 0), axis=1)
            totals.append(up_to[:, -1])
            # The offer with a rank is the first up to which there are more offers than that.
            middle = up_to[:, -1:] // 2
            places_of = [np.where(middle[:, 0] + d < 0, len(n), (up_to <= middle + d).sum(axis=1)) for d in (-1, 0, 1)]
            ranked.append(np.stack(places_of))
        total, ranked = np.concatenate(totals), np.concatenate(ranked, axis=1)
        out = {c: here[c].slice(0, len(total)) for c in PLACE} | {"total": pa.array(total)}
        for c, at in zip(("before", "at", "after"), ranked):
            out[c] = near["price"].take(pa.array(at, mask=at == len(n)))
        return pa.table(out)

    price = offers.schema["price"].dataType
    found = [StructField("total", LongType()), *(StructField(c, price) for c in ("before", "at", "after"))]
    key = [*KIND, "cube", "part"]
    met = dealt.groupBy(*key).cogroup(around.groupBy(*key))
    return met.applyInArrow(rank, StructType([*(places.schema[c] for c in PLACE), *found])).filter("total > 0")


def price_comparables(listings: DataFrame, *, radius_km: float = 2.0) -> DataFrame:
    """Each listing's asking price against the median of comparable listings.

    Covers each city's newest snapshot.  Comparable are other listings of the
    city with the same room type and capacity and a positive price, at most
    ``radius_km`` away.  A listing without any, or whose room type, capacity or
    coordinates are unknown, has 0 comparables and no median.
    """
    if not 0 < radius_km < math.pi * EARTH_KM:
        raise ValueError("radius_km must be positive and less than half the globe's girth")
    rows = with_newest(listings).filter("newest").select("id", *PLACE, "price")
    known = rows.dropna(subset=list(PLACE))
    offers = known.filter("price > 0").groupBy(*PLACE, "price").agg(F.count("*").alias("n"))
    middle = _middle_prices(known.select(*PLACE).distinct(), offers, radius_km)
    # A listing with a price is among the offers around it.  Leaving it out moves
    # every price from its own upwards one place down.
    price, own = F.col("price"), F.coalesce(F.col("price") > 0, F.lit(False)) & F.col("total").isNotNull()
    others = F.coalesce(F.col("total"), F.lit(0)) - own.cast("int")
    even = F.col("total") % 2 == 0
    lower = F.when(own, F.when(F.col("before") < price, F.col("before")).otherwise(F.col("at"))).otherwise(
        F.when(even, F.col("before")).otherwise(F.col("at"))
    )
    upper = (
        F.when(own & even, lower)
        .when(own, F.when(F.col("at") < price, F.col("at")).otherwise(F.col("after")))
        .otherwise(F.col("at"))
    )
    median = F.when(others > 0, F.round((lower + upper) * F.lit(0.5).cast("decimal(2,1)"), 2))
    compared = rows.join(middle, list(PLACE), "left").select(
        "id", "city", "price", others.cast("long").alias("comparables"), median.alias("median")
    )
    difference = mean_half_up((price - F.col("median")) * 10_000, F.col("median") * 100, scale=0)
    return compared.select(
        "id", "city", "price", "comparables", round_half_up(F.col("median")).alias("median_price"), difference.alias("pct_difference")
    )


_KM = (
    f"2 * {EARTH_KM} * asin(sqrt(least(1.0, power(sin(radians(b.latitude - a.latitude) / 2), 2) + "
    "cos(radians(a.latitude)) * cos(radians(b.latitude)) * power(sin(radians(b.longitude - a.longitude) / 2), 2))))"
)

PRICE_COMPARABLES_SQL = f"""
WITH l AS (
    SELECT DISTINCT c.id, c.city, c.snapshot_date, c.room_type, c.accommodates, c.price,
           {_sql.as_double(_sql.nn('r.latitude'))} AS latitude, {_sql.as_double(_sql.nn('r.longitude'))} AS longitude
    FROM ({_sql.CLEAN_LISTINGS}) c
    JOIN (SELECT DISTINCT id, source_file, latitude, longitude FROM listings_raw) r USING (id, source_file)),
a AS (SELECT * FROM l WHERE snapshot_date = (SELECT max(snapshot_date) FROM l n WHERE n.city = l.city)),
m AS (
    SELECT a.id, a.city, a.price, count(b.price) AS n, list_sort(list(b.price) FILTER (WHERE b.price IS NOT NULL)) AS p
    FROM a LEFT JOIN a b ON a.city = b.city AND a.id <> b.id AND a.room_type = b.room_type
         AND a.accommodates = b.accommodates AND b.price > 0 AND {_KM} <= 2
    GROUP BY a.id, a.city, a.price),
d AS (SELECT *, {_sql.half_up('(p[(n + 1) // 2] + p[n // 2 + 1])', '(CASE WHEN n > 0 THEN 2 END)')} AS median FROM m)
SELECT id, city, price, n AS comparables, CAST(median AS DOUBLE) AS median_price,
       {_sql.half_up('((price - CAST(median AS DECIMAL(18,2))) * 10000)', 'CAST(round(median * 100) AS HUGEINT)')} AS pct_difference
FROM d"""
