"""Near-duplicate documents: MinHash candidates in stars, exact confirmation.

1. Each text becomes a set of word-shingle hashes.  Texts with equal sets form
   a class and go on as one representative, however many copies there are.
2. One permutation deals a set's hashes into bins and keeps each bin's minimum.
   Optimal densification fills an empty bin from a bin that a fixed random
   sequence finds.  Eight neighbouring bins form a band; representatives that
   agree on a band share a bucket.
3. Each bucket links its members only to its smallest id, so candidate edges
   grow with the rows and not with their pairs.  Members of one star are then
   compared on their full sets, large stars in blocks, and each block returns a
   spanning forest of its links: as few edges as keep linked documents together.
4. Alternating large-star and small-star steps contract the links to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.runtime import ship_package, stored
from rentscope.llm.words import SPACED, Slice, alphabet, gram_hashes, mix, runs, slices, spread

BANDS, ROWS = 64, 8
_BINS = BANDS * ROWS
_LETTERS = alphabet(SPACED, lower=True)
# Star members compared by one task call; larger stars are cut into blocks.
_BLOCK = 512
_COLUMNS = 4096
# Sets sketched together.
_SETS = 1024
_EMPTY = np.uint64((1 << 64) - 1)


def shingle_sets(words: Slice, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a row, and where each text's begin."""
    grams = gram_hashes(words.hash, k)
    grams = grams[words.text[: len(grams)] == words.text[k - 1 :]] if len(grams) else grams
    n_words = np.diff(words.bounds)
    counts = np.where(n_words >= k, n_words - k + 1, (n_words > 0).astype(np.int64))
    first = np.concatenate(([0], np.cumsum(counts)))
    out = np.empty(first[-1], dtype=np.uint64)
    short = np.flatnonzero((n_words > 0) & (n_words < k))
    whole = np.ones(len(out), dtype=bool)
    whole[first[short]] = False
    out[whole] = grams
    for t in short:
        own = words.hash[words.bounds[t] : words.bounds[t + 1]]
        out[first[t]] = gram_hashes(own, len(own))[0]
    for t in np.flatnonzero(counts > 1):
        out[first[t] : first[t + 1]].sort()
    fresh = np.ones(len(out), dtype=bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[first[:-1][counts > 0]] = True
    total = np.concatenate(([0], np.cumsum(fresh)))
    return out[fresh], total[first]


def _densified(bins: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row; every row follows the same sequence of bins."""
    row, column = np.nonzero(bins == _EMPTY)
    source = bins.copy()
    attempt = 0
    while len(row):
        attempt += 1
        from_bin = (mix(column.astype(np.uint64) * np.uint64(_BINS * 64) + np.uint64(attempt)) % np.uint64(_BINS)).astype(np.int64)
        value = source[row, from_bin]
        found = value != _EMPTY
        bins[row[found], column[found]] = value[found]
        row, column = row[~found], column[~found]
    return bins


def band_keys(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One bucket key for each non-empty set and band."""
    out = np.empty((len(first) - 1, BANDS), dtype=np.int64)
    for low in range(0, len(out), _SETS):
        bounds = first[low : low + _SETS + 1]
        h = mix(sets[bounds[0] : bounds[-1]])
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        bins = np.full((len(bounds) - 1) * _BINS, _EMPTY, dtype=np.uint64)
        np.minimum.at(bins, owner * _BINS + (h % np.uint64(_BINS)).astype(np.int64), h)
        bins = _densified(bins.reshape(-1, _BINS)).reshape(-1, BANDS, ROWS)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(bins), 1))
        for i in range(ROWS):
            keys = mix(keys * np.uint64(0x2545F4914F6CDD1D) + bins[:, :, i])
        out[low : low + _SETS] = keys.view(np.int64)
    return out


def _sketches(documents: DataFrame, k: int, percent: int) -> DataFrame:
    """Per row its set size, two hashes of the whole set, and its bucket keys.

    A set so small that one differing shingle already breaks the threshold can
    only link to an equal set, so it gets no keys.
    """
    least = -(-percent // (100 - percent))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slices(batch.column("text"), _LETTERS):
                sets, first = shingle_sets(own, k)
                sizes = np.diff(first)
                sums = np.concatenate((np.zeros((1, 2), np.uint64), np.cumsum(np.stack((mix(sets), mix(~sets)), 1), axis=0)))
                whole = (sums[first[1:]] - sums[first[:-1]]).view(np.int64)
                large = np.flatnonzero(sizes >= least)
                keys = np.zeros((0, BANDS), dtype=np.int64)
                if len(large):
                    picked = sets[spread(first[large], sizes[large])]
                    keys = band_keys(picked, np.concatenate(([0], np.cumsum(sizes[large]))))
                offsets = np.concatenate(([0], np.cumsum((sizes >= least) * BANDS))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(own.first, own.count),
                        pa.array(sizes),
                        pa.array(whole[:, 0]),
                        pa.array(whole[:, 1]),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel())),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"
    )


def _forest(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets of different ``side``, or of any if it is 2."""
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    begin = runs(flat)
    length = np.diff(np.concatenate((begin, [len(flat)])))
    column = np.repeat(np.cumsum(length > 1) - 1, length)
    shared = np.repeat(length > 1, length)
    owner, column = owner[shared], column[shared]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        i, j = np.searchsorted(column, (low, low + _COLUMNS))
        block = np.zeros((len(sets), int(column[j - 1]) - low + 1), dtype=np.float32)
        block[owner[i:j], column[i:j] - low] = 1
        common += block @ block.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    linked &= (side[:, None] != side[None, :]) | (side[:, None] == 2)
    left, edges = np.ones(len(sets), dtype=bool), []
    for root in range(len(sets)):
        if not left[root]:
            continue
        left[root], queue = False, [root]
        while queue:
            at = queue.pop()
            reached = np.flatnonzero(linked[at] & left)
            left[reached] = False
            queue.extend(reached)
            edges.extend((at, r) for r in reached)
    return edges


def _links(stars: DataFrame, documents: DataFrame, k: int, percent: int) -> DataFrame:
    """Edges ``a, b`` that connect what is linked within each star."""
    sizes = stars.groupBy("center").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    dealt = (
        stars.join(sizes, "center")
        .withColumn("own", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
        .select(
            F.xxhash64("center", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
            F.when(F.least("own", "other") == F.greatest("own", "other"), 2)
            .otherwise((F.col("own") > F.col("other")).cast("int"))
            .alias("side"),
            "doc_id",
        )
    )
    # Stars grow with the texts, so both are dealt by id, whatever their size.
    texts = documents.select(F.col("doc_id").cast("long"), "text").hint("merge")
    rows = dealt.join(texts, "doc_id").repartition("block").sortWithinPartitions("block")

    def confirm(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in _with_end(frames):
            if frame is None:
                whole, rest = rest, None
            else:
                frame = frame if rest is None else pd.concat((rest, frame), ignore_index=True)
                last = frame["block"].iat[-1]
                cut = int(np.searchsorted(frame["block"].to_numpy(), last))
                whole, rest = frame.iloc[:cut], frame.iloc[cut:]
            if whole is not None and len(whole):
                yield _confirmed(whole, k, percent)

    return rows.select("block", "side", "doc_id", "text").mapInPandas(confirm, "a long, b long")


def _with_end(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    for frame in frames:
        if len(frame):
            yield frame
    yield None


def _confirmed(rows: pd.DataFrame, k: int, percent: int) -> pd.DataFrame:
    """The forests of all complete blocks in ``rows``."""
    sets = []
    for own in slices(pa.array(rows["text"], type=pa.large_string()), _LETTERS):
        flat, first = shingle_sets(own, k)
        sets.extend(flat[first[i] : first[i + 1]] for i in range(own.count))
    ids, side = rows["doc_id"].to_numpy(), rows["side"].to_numpy()
    begin = runs(rows["block"].to_numpy())
    found = []
    for i, j in zip(begin, [*begin[1:], len(rows)], strict=True):
        if j - i > 1:
            found.extend((ids[i + a], ids[i + b]) for a, b in _forest(sets[i:j], side[i:j], percent))
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def components(links: DataFrame) -> DataFrame:
    """``doc_id, component_id`` for every id in ``links`` (a, b): the smallest id it reaches.

    Large-star links each larger neighbour of an id to the smallest one; small-star
    does so with the smaller ones.  When neither changes the edges, they are stars.
    """

    def starred(edges: DataFrame, large: bool) -> DataFrame:
        high, low = F.greatest("a", "b"), F.least("a", "b")
        near = edges.select(high.alias("u"), low.alias("v"))
        if large:
            near = near.union(edges.select(low.alias("u"), high.alias("v")))
        center = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        joined = near.join(center, "u")
        out = joined.filter("v > u" if large else "v != m").select(F.col("v").alias("a"), F.col("m").alias("b"))
        if not large:
            out = out.union(center.select(F.col("u").alias("a"), F.col("m").alias("b")))
        return out.filter("a != b").distinct()

    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stored(links.filter("a != b").distinct(), "links")
    before = None
    while (now := mark(edges)) != before:
        before = now
        edges = stored(starred(starred(edges, True), False), "stars")
    members = edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
    return members.union(edges.select("b", "b").distinct())


def near_duplicates(documents: DataFrame, *, shingle_words: int = 5, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Documents are linked if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  A text of fewer words is
    one shingle; one without words links with nothing.  ``component_id`` is the
    smallest id reachable over links, and only that document is ``kept``.  Rows
    that repeat an id count as one document; a null id is kept by itself.
    """
    ship_package(documents.sparkSession)
    sketches = stored(_sketches(documents, shingle_words, percent), "sketches")
    filled = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(
        filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"), F.min_by("keys", "doc_id").alias("keys")),
        "classes",
    )
    buckets = classes.select(F.col("class_id").alias("doc_id"), F.explode("keys").alias("key"))
    centers = buckets.groupBy("key").agg(F.min("doc_id").alias("center"), F.count("*").alias("n")).filter("n > 1")
    edges = buckets.join(centers, "key").select("center", "doc_id").distinct()
    links = _links(stored(edges, "candidates"), documents, shingle_words, percent)
    found = components(links).withColumnRenamed("doc_id", "class_id")
    member = (
        classes.select("set_a", "set_b", "class_id")
        .join(found, "class_id", "left")
        .select("set_a", "set_b", F.coalesce("component_id", "class_id").alias("component_id"))
    )
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return sketches.join(member, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept")
    )
