"""Benchmark texts inside documents, by word n-grams in a broadcast hash set.

A benchmark item is cut into windows of consecutive normalised words.  Every
window of every document is looked up by its hash, and hits are verified word by
word.  All steps are column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.runtime import bind

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Benchmarks up to this many windows are broadcast (about 200 bytes each); for larger ones the keys are shuffled.
_BROADCAST_WINDOWS = 1_000_000


def normalised_words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case; none if null."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS)
    return F.filter(words, lambda w: w != "")


def _starts(words: Column | str, length: Column | int) -> Column:
    """Places 1, 2, ... at which a window of ``length`` words fits."""
    room = F.size(words) - length + 1
    return F.when(room > 0, F.sequence(F.lit(1), room)).otherwise(F.array().cast("array<int>"))


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows ``(length, key, window, items)`` with the items that hold them."""
    words = benchmark.select("item_id", normalised_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(window))
    placed = words.select("item_id", "words", length.alias("length"), F.explode(_starts("words", length)).alias("at"))
    cut = placed.select("item_id", "length", F.slice("words", F.col("at"), F.col("length")).alias("window"))
    return (
        cut.groupBy("length", "window")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .withColumn("key", _key(F.col("window")))
    )


def _key(window: Column) -> Column:
    return F.xxhash64(F.transform(window, lambda w: F.xxhash64(w)))


def _window_keys(words: Column, length: int) -> Column:
    """NULL, then the key of every window of ``length`` words."""
    keys = bind(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: F.transform(_starts(hashes, length), lambda at: F.xxhash64(F.slice(hashes, at, length))),
    )
    return F.concat(F.array(F.lit(None).cast("long")), keys)


def _hits_by_shuffle(keyed: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """Verified hits for benchmarks too large to broadcast: only keys travel to the windows,
    and what they find returns to the words of its text."""
    text = ["doc_id", "text_id"]
    candidates = (
        keyed.select(*text, F.posexplode("keys").alias("at", "key"))
        .join(windows, "key")
        .groupBy(F.col("doc_id").alias("found_in"), F.col("text_id").alias("found_text"))
        .agg(F.collect_list(F.struct("at", "window", "items")).alias("candidates"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_in")) & (F.col("text_id") == F.col("found_text"))
    confirmed = F.filter("candidates", lambda c: F.slice(F.col("words"), c["at"], length) == c["window"])
    confirmed_hits = keyed.select(*text, "words").join(candidates, same).select(*text, F.inline(confirmed))
    return confirmed_hits.drop("window").withColumn("n_words", F.lit(None).cast("int"))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, *, window: int = 13) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every document.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and
    ``items`` lists, in order, the ids of the items these belong to.  An item of
    fewer than ``window`` words is one window; items without words are ignored.
    A null text has no words.  Rows equal in id and text give one row.
    """
    windows = benchmark_windows(benchmark, window)
    # One number per window length, at most ``window`` of them.
    lengths = {r["length"]: r["n"] for r in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    broadcast = sum(lengths.values()) <= _BROADCAST_WINDOWS
    words = documents.select(
        "doc_id", F.xxhash64("text").alias("text_id"), normalised_words(F.col("text")).alias("words")
    )

    def hits(length: int, *, every_text: bool) -> DataFrame:
        """Verified hits by place, from 1; at place 0 each text has a row of its own if asked for."""
        own = windows.filter(F.col("length") == length).drop("length")
        keyed = words.withColumn("keys", _window_keys(F.col("words"), length))
        if not broadcast:
            found = _hits_by_shuffle(keyed, own, length)
            texts = keyed.select("doc_id", "text_id", F.size("words").alias("n_words"), F.lit(0).alias("at"), F.lit(None).alias("items"))
            found = found.unionByName(texts) if every_text else found
        else:
            # The keys are a column of their own, so that exploding them copies no words.
            placed = keyed.select("doc_id", "text_id", "words", F.posexplode("keys").alias("at", "key"))
            looked_up = placed.join(F.broadcast(own), "key", "left" if every_text else "inner")
            verified = F.slice("words", F.greatest("at", F.lit(1)), length) == F.col("window")
            found = looked_up.filter((F.col("at") == 0) | verified).withColumn("n_words", F.when(F.col("at") == 0, F.size("words")))
        hit = F.when(F.col("at") > 0, F.struct("at", F.lit(length).alias("length")))
        return found.select("doc_id", "text_id", "n_words", hit.alias("hit"), "items")

    shorter = [hits(n, every_text=False) for n in sorted(lengths) if n != window]
    found = reduce(DataFrame.unionByName, shorter, hits(window, every_text=True))
    grouped = found.groupBy("doc_id", "text_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sort_array(F.collect_set("hit")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    # Hits in order of place: each adds the words beyond what earlier ones reached.
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("reached"), F.lit(0).alias("words")),
        lambda so_far, hit: F.struct(
            F.greatest(so_far["reached"], hit["at"] + hit["length"]).alias("reached"),
            (
                so_far["words"] + F.greatest(hit["at"] + hit["length"] - F.greatest(so_far["reached"], hit["at"]), F.lit(0))
            ).alias("words"),
        ),
    )
    return grouped.select("doc_id", "text_id", "n_words", covered["words"].cast("long").alias("n_hit"), "items")


def is_contaminated(least_percent: int = 5) -> Column:
    """Whether benchmark windows cover at least ``least_percent`` of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, *, window: int = 13, least_percent: int = 5) -> DataFrame:
    """``documents`` without the rows whose text overlaps the benchmark."""
    found = benchmark_overlap(documents, benchmark, window=window).filter(is_contaminated(least_percent))
    same = documents["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(documents["text"]) == found["text_id"])
    return documents.join(found, same, "left_anti")
