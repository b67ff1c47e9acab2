"""Removal of long passages that occur more than once, by super-k-mers.

A window is ``window`` consecutive words.  Its minimiser is the smallest of the
hashes of its short word runs, so equal windows share it.  Neighbouring windows
with the same minimiser travel together, as one packed string of their words,
to the minimiser's bucket, where they are unpacked and counted.

Equal strings are merged first, by a hash, so a passage travels once however
many copies it has.  If a minimiser has one string only, nothing travels: its
windows recur exactly if the string does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.runtime import ship_package, stored
from rentscope.llm.words import SPACED, Slice, alphabet, gram_hashes, mix, runs, slices

_LETTERS = alphabet(SPACED, lower=False)
_RUN = 8
_PLACE = np.uint64((1 << 24) - 1)


def super_kmers(words: Slice, window: int) -> tuple[np.ndarray, ...]:
    """Minimiser, hash of all words, text, first window and number of windows of
    each group of neighbouring windows that share the place of their minimiser."""
    run = min(_RUN, window)
    grams = gram_hashes(words.hash, run)
    n = len(words.hash) - window + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 5
    # The place in the low bits makes the leftmost of equal hashes win.
    least = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64) & _PLACE
    width, target = 1, window - run + 1
    while 2 * width <= target:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[target - width : target - width + n])
    at = np.flatnonzero(words.text[:n] == words.text[window - 1 :])
    place = at + (((least[at] & _PLACE).astype(np.int64) - at) & int(_PLACE))
    begin = runs(place)
    count = np.diff(np.concatenate((begin, [len(place)])))
    text, first = words.text[at[begin]], at[begin]
    # Its first and last window, which overlap or meet, and its length tell a string from all others.
    windows = gram_hashes(words.hash, window)
    string = mix(windows[first] + mix(windows[first + count - 1] + count.astype(np.uint64)))
    return grams[place[begin]].view(np.int64), string.view(np.int64), text, first - words.bounds[text], count


def _spaced(words: Slice, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words, each followed by one space, and where each word of the slice begins there."""
    length = np.where(keep, words.end - words.start + 1, 0)
    at = np.concatenate(([0], np.cumsum(length)))
    out = np.full(at[-1], 0x20, dtype=np.uint8)
    inside = np.zeros(len(words.data) + 1, dtype=np.int8)
    inside[words.start[keep]] = 1
    inside[words.end[keep]] -= 1
    taken = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    filled = np.ones(len(out), dtype=bool)
    filled[at[1:][keep] - 1] = False
    out[filled] = words.data[taken]
    return out, at


def _index(texts: DataFrame, window: int) -> DataFrame:
    """One row per super-k-mer: its minimiser, its string's hash and where it lies."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slices(batch.column("text"), _LETTERS):
                minimiser, string, text, first, count = super_kmers(own, window)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(minimiser),
                        pa.array(string),
                        batch.column("row").take(pa.array(text + own.first)),
                        pa.array(first.astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                    ],
                    names=["minimiser", "string", "row", "first", "windows"],
                )

    return texts.select("row", "text").mapInArrow(index, "minimiser long, string long, row long, first int, windows int")


def _packed(texts: DataFrame, window: int) -> DataFrame:
    """The words of each listed super-k-mer as one string."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("listed")
            bounds, parts = listed.offsets.to_numpy(), listed.values
            for own in slices(batch.column("text"), _LETTERS):
                plain, at = _spaced(own, np.ones(len(own.start), dtype=bool))
                low, high = bounds[own.first], bounds[own.first + own.count]
                chosen = parts.slice(low, high - low)
                begin = np.repeat(own.bounds[:-1], np.diff(bounds[own.first : own.first + own.count + 1]))
                begin = begin + chosen.field("first").to_numpy()
                end = begin + chosen.field("windows").to_numpy() + window - 1
                content = plain.tobytes()
                strings = [content[a : b - 1] for a, b in zip(at[begin].tolist(), at[end].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [chosen.field(c) for c in ("minimiser", "string", "copies")] + [pa.array(strings, pa.binary()).cast(pa.string())],
                    names=["minimiser", "string", "copies", "packed"],
                )

    return texts.mapInArrow(pack, "minimiser long, string long, copies long, packed string")


def _unpacked(strings: DataFrame, window: int) -> DataFrame:
    """One row per window of each packed string."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in slices(batch.column("packed"), _LETTERS):
                windows = gram_hashes(own.hash, window)
                at = np.flatnonzero(own.text[: len(windows)] == own.text[len(own.text) - len(windows) :])
                source = pa.array(own.text[at] + own.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(source) for c in ("minimiser", "string", "copies")]
                    + [pa.array(windows[at].view(np.int64)), pa.array((at - own.bounds[own.text[at]]).astype(np.int32))],
                    names=["minimiser", "string", "copies", "window", "offset"],
                )

    return strings.mapInArrow(unpack, "minimiser long, string long, copies long, window long, offset int")


def _stripped(texts: DataFrame, window: int) -> DataFrame:
    """The texts without the words that the windows starting at ``repeated`` cover."""

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("repeated").fill_null([])
            bounds, starts = listed.offsets.to_numpy(), listed.values.to_numpy(zero_copy_only=False)
            for own in slices(batch.column("text"), _LETTERS):
                cut = bounds[own.first : own.first + own.count + 1]
                begin = starts[cut[0] : cut[-1]] + np.repeat(own.bounds[:-1], np.diff(cut))
                change = np.zeros(len(own.start) + 1, dtype=np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + window, -1)
                keep = np.cumsum(change[:-1]) == 0
                plain, at = _spaced(own, keep)
                content, edge = plain.tobytes(), at[own.bounds]
                kept = [content[a : max(a, b - 1)] for a, b in zip(edge[:-1].tolist(), edge[1:].tolist(), strict=True)]
                removed = np.concatenate(([0], np.cumsum(~keep)))[own.bounds]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(own.first, own.count),
                        pa.array(np.diff(own.bounds)),
                        pa.array(np.diff(removed)),
                        pa.array(kept, type=pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return texts.mapInArrow(strip, "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeats(documents: DataFrame, *, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``documents``.

    Every word is removed that lies in a run of ``window`` words which also
    starts anywhere else, in the same text or another; all such runs go, the
    first one included.  ``kept_text`` joins the other words by single spaces.
    Shorter texts and texts without words lose nothing.  Repeated rows repeat
    each other like any two documents.
    """
    ship_package(documents.sparkSession)
    # A row's key covers its id and its text, so equal rows share one.
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"), "text")
    index = stored(_index(texts, window), "super-kmers")
    place = F.struct("row", "first", "windows", "minimiser")
    strings = stored(
        index.groupBy("string")
        .agg(F.count("*").alias("copies"), F.min(place).alias("place"))
        .select("string", "copies", "place.*"),
        "strings",
    )
    shared = strings.groupBy("minimiser").agg(F.count("*").alias("n")).filter("n > 1").select("minimiser")
    part = F.struct("minimiser", "string", "copies", "first", "windows")
    travelling = strings.join(shared, "minimiser").groupBy("row").agg(F.collect_list(part).alias("listed"))
    packed = _packed(texts.join(travelling, "row").select("text", "listed"), window)
    windows = stored(_unpacked(packed.repartition("minimiser"), window), "windows")
    repeated = windows.groupBy("minimiser", "window").agg(F.sum("copies").alias("n")).filter("n > 1").drop("n")
    found = windows.join(repeated, ["minimiser", "window"]).select("string", "offset")
    every = F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("offset")
    copied = strings.filter("copies > 1").select("string", every)
    offsets = found.union(copied).groupBy("string").agg(F.collect_set("offset").alias("offsets"))
    starts = (
        index.join(offsets, "string")
        .select("row", F.transform("offsets", lambda at: at + F.col("first")).alias("starts"))
        .groupBy("row")
        .agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("repeated"))
    )
    return _stripped(texts.join(starts, "row", "left").select("doc_id", "text", "repeated"), window)
