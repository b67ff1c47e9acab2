"""Training batches with little padding: optimal length buckets.

Texts are measured in tokens and cut into parts of at most the context length.
Every part is padded to the upper bound of its bucket.  Dynamic programming over
the histogram of all part lengths finds the bounds that pad least, and each
bucket then fills batches up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.runtime import stored
from rentscope.llm.token_count import token_counts

# Parts numbered by one task within a bucket.
_SHARD_ROWS = 50_000


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` upper bounds that minimise the padding of all parts.

    ``lengths`` ascend; ``counts`` tells how many parts have each.
    """
    if not len(lengths):
        return []
    n = np.concatenate(([0], np.cumsum(counts)))
    total = np.concatenate(([0], np.cumsum(counts * lengths)))
    # waste[i, j]: padding if lengths i..j share a bucket that ends at length j.
    waste = lengths[None, :] * (n[None, 1:] - n[:-1, None]) - (total[None, 1:] - total[:-1, None])
    waste = np.where(np.arange(len(lengths))[:, None] <= np.arange(len(lengths))[None, :], waste, np.inf)
    best, choices = waste[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        through = np.concatenate(([0.0], best[:-1]))[:, None] + waste
        choices.append(through.argmin(axis=0))
        best = through.min(axis=0)
    bounds, at = [int(lengths[-1])], len(lengths) - 1
    for choice in reversed(choices):
        at = int(choice[at]) - 1
        if at < 0:
            break
        bounds.append(int(lengths[at]))
    return bounds[::-1]


def pack_documents(
    documents: DataFrame,
    vocabulary_path: str,
    *,
    context: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """One row per part: ``doc_id, part, n_tokens, padded_to, batch``.

    Part ``p`` holds the tokens from ``p * context`` on.  Batches are numbered
    within their bucket ``padded_to``; their parts, padded, fit ``batch_tokens``,
    and all batches of a bucket but the last are full.  A null or empty text is
    one part of 0 tokens without bucket or batch.  Repeated rows are repeated.
    """
    spark = documents.sparkSession
    counted = token_counts(documents, vocabulary_path)
    last = F.greatest(F.ceil(F.col("n_tokens") / context) - 1, F.lit(0))
    parts = stored(
        counted.select("doc_id", "n_tokens", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("part")).select(
            "doc_id", "part", F.least(F.col("n_tokens") - F.col("part") * context, F.lit(context)).alias("n_tokens")
        ),
        "parts",
    )
    # At most one row per length up to the context.
    histogram = parts.filter("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    lengths = histogram["n_tokens"].to_numpy(dtype=np.int64)
    counts = histogram["count"].to_numpy(dtype=np.int64)
    bounds = bucket_bounds(lengths, counts, buckets)
    to = np.searchsorted(bounds, lengths)
    padded = spark.createDataFrame(
        [(int(n), int(bounds[b])) for n, b in zip(lengths, to, strict=True)], "n_tokens long, padded_to long"
    )
    shards = int(counts.sum()) // _SHARD_ROWS + 1
    placed = parts.join(F.broadcast(padded), "n_tokens", "left").withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "part"), F.lit(shards)).cast("int")
    )
    # Parts before each shard of a bucket: one row per bucket and shard.
    sizes = placed.groupBy("padded_to", "shard").agg(F.count("*").alias("n"))
    before = Window.partitionBy("padded_to").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("padded_to", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("padded_to", "shard").orderBy(F.xxhash64("part", "doc_id"), "doc_id", "part")
    ranked = placed.withColumn("rank", F.row_number().over(within) - 1).join(starts, ["padded_to", "shard"], "left")
    rows = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_to")), F.lit(1))
    return ranked.select(
        "doc_id", "part", "n_tokens", "padded_to", F.floor((F.col("rank") + F.col("before")) / rows).alias("batch")
    )
