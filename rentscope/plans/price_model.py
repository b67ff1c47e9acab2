"""Suggested nightly prices, learned from earlier snapshots.

The logarithm of the price is a sum of effects of what a listing is and where.
Every value of a feature, unknown ones included, is hashed to one of a fixed
number of coefficients, so the model's size does not grow with the number of
cities or neighbourhoods.  The loss is quadratic only near the middle, which
keeps placeholder prices from pulling the fit.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.plans.history import with_newest

FEATURES = (
    "neighbourhood_cleansed", "room_type", "property_type", "accommodates", "bedrooms", "beds", "bathrooms",
    "bathrooms_text",
)


def _described(rows: DataFrame, coefficients: int) -> DataFrame:
    """``rows`` with their ``features``: each known value, and each value within its city."""
    size = F.log(F.greatest(F.coalesce("accommodates", F.lit(1)), F.lit(1)) + 1.0)
    texts = {f"is_{c}": F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for c in FEATURES}
    place = F.concat_ws("/", "city", F.coalesce("neighbourhood_cleansed", F.lit("unknown")))
    described = rows.withColumns(
        {**texts, "is_city": F.coalesce("city", F.lit("unknown")), "is_place": place, "log_size": size}
    )
    inputs = [*texts, "is_city", "is_place", "log_size"]
    return FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=coefficients).transform(described)


def listing_price_model(listings: DataFrame, *, coefficients: int = 4096, penalty: float = 0.01) -> DataFrame:
    """A suggested price for every listing in its city's newest snapshot.

    The model learns from all rows of earlier snapshots with a positive price;
    prices of the newest snapshots have no influence.  ``is_new`` marks listings
    that no earlier row has.  Suggestions stay within the range of the prices
    learned from, and are NULL only if there are none.
    """
    rows = with_newest(listings)
    earlier, newest = rows.filter("NOT newest"), rows.filter("newest")
    learned = earlier.filter("price > 0").withColumn("log_price", F.log(F.col("price").cast("double")))
    low, high = learned.agg(F.min("log_price"), F.max("log_price")).first()
    if low is None:
        suggested = newest.withColumn("suggested_price", F.lit(None).cast("double"))
    elif low == high:
        suggested = newest.withColumn("suggested_price", F.exp(F.lit(low)))
    else:
        regression = LinearRegression(labelCol="log_price", loss="huber", regParam=penalty, maxIter=50)
        model = regression.fit(_described(learned, coefficients).select("features", "log_price"))
        price = F.exp(F.greatest(F.lit(low), F.least(F.lit(high), F.col("prediction"))))
        suggested = model.transform(_described(newest, coefficients)).withColumn("suggested_price", price)
    known = earlier.select("id").distinct().withColumn("known", F.lit(True))
    return suggested.join(known, "id", "left").select(
        "id", "city", "snapshot_date", F.col("known").isNull().alias("is_new"), "price", "suggested_price"
    )
