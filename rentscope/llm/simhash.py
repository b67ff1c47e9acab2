"""Near-duplicate documents by SimHash fingerprints, found with unequal pigeonholes.

If the 64 bits lie in ``m`` partitions with thresholds that add up to
``distance - m + 1``, two fingerprints that differ in at most ``distance`` bits
stay within the threshold of at least one partition.  So only fingerprints that
nearly agree on some partition are compared.

1. Bits that tend to change together share a partition.
2. Dynamic programming spreads the thresholds over the partitions so that the
   estimated number of comparisons is least.  Estimates come from a bounded sample;
   they steer the work and never the result.
3. Every distinct fingerprint goes to the bucket of its own value in each
   partition and to those of all values within the threshold.  A bucket compares
   its owners with all it holds, crowded ones in blocks on several tasks.
4. Blocks return only as many links as keep linked fingerprints together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.near_dup import components
from rentscope.llm.runtime import ship_package, stored
from rentscope.llm.words import runs, spread

_BITS = 64
# Shingle hashes whose bits are counted together.
_STEP = 1 << 16
# Fingerprints that one block of a bucket compares with as many others.
_BLOCK = 1024
# Groups up to this size return all their links.
_FEW = 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text: each bit as most shingle hashes have it, 0 without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    ones, total = np.zeros(_BITS, dtype=np.int64), len(words) - k + 1
    for low in range(0, total, _STEP):
        own = words[low : low + _STEP + k - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*(own[i:] for i in range(k)), strict=False)]
        ones += np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8)).reshape(-1, _BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed number) for every row of ``documents``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            signed = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), signed], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, fingerprint long")


@dataclass(frozen=True)
class Partition:
    """Bits of a fingerprint, and how many may differ for two of them to be compared."""

    bits: tuple[int, ...]
    threshold: int

    def flips(self) -> list[int]:
        """What to change in a fingerprint to reach all values within the threshold."""
        chosen = (c for size in range(self.threshold + 1) for c in combinations(self.bits, size))
        return [sum(1 << b for b in c) for c in chosen]

    def mask(self) -> int:
        return sum(1 << b for b in self.bits)


def _signed(value: int) -> int:
    return value - (1 << _BITS) if value >> (_BITS - 1) else value


def correlated_groups(sample: np.ndarray, groups: int) -> list[tuple[int, ...]]:
    """The bits in ``groups`` of equal size, each grown from one bit by those most like it."""
    bits = (sample[:, None] >> np.arange(_BITS, dtype=np.uint64) & np.uint64(1)).astype(float)
    centred = bits - bits.mean(axis=0) if len(bits) else np.zeros((1, _BITS))
    norm = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    alike = np.abs(centred.T @ centred) / norm / norm[:, None]
    left, out = list(range(_BITS)), []
    for g in range(groups, 0, -1):
        seed = left[0]
        nearest = sorted(left, key=lambda b: (b != seed, -alike[seed, b], b))[: -(-len(left) // g)]
        out.append(tuple(sorted(nearest)))
        left = [b for b in left if b not in nearest]
    return out


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds from -1 that add up to ``total`` with the least sum of ``costs[i][threshold + 1]``."""
    best = {0: (0.0, [])}
    for own in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, extra in enumerate(own, -1):
                option = (cost + extra, [*chosen, t])
                if used + t not in following or option < following[used + t]:
                    following[used + t] = option
        best = following
    return best[total]


def plan_partitions(sample: np.ndarray, count: int, distance: int) -> list[Partition]:
    """The partitions and thresholds that need least work for ``count`` distinct fingerprints.

    Comparisons are estimated from how often two of the ``sample`` agree.
    """
    options = []
    differ = sample[:, None] ^ sample[None, :]
    pairs = max(len(sample) * (len(sample) - 1) / 2, 1)
    for groups in range(2, distance + 2):
        parts = correlated_groups(sample, groups)
        costs = []
        for bits in parts:
            far = np.bitwise_count(differ & np.uint64(Partition(bits, 0).mask()))
            own = [0.0]
            for t in range(distance + 1):
                near = (np.count_nonzero(far <= t) - len(sample)) / 2
                rows = sum(math.comb(len(bits), i) for i in range(t + 1))
                least = rows / 2.0 ** len(bits)
                # Buckets cost a shuffled row each, comparisons a few machine instructions.
                own.append(count * rows + 0.01 * count * count / 2 * max(near / pairs, least))
            costs.append(own)
        cost, thresholds = allocate(costs, distance - groups + 1)
        options.append((cost, [Partition(b, t) for b, t in zip(parts, thresholds, strict=True) if t >= 0]))
    return min(options, key=lambda o: o[0])[1]


def _buckets(distinct: DataFrame, partitions: list[Partition]) -> DataFrame:
    """Every fingerprint in its own bucket of each partition (``owner``) and in those nearby."""
    placed = []
    for number, partition in enumerate(partitions):
        flips = F.array(*(F.lit(_signed(f)).cast("long") for f in partition.flips()))
        own = F.col("fingerprint").bitwiseAND(F.lit(_signed(partition.mask())).cast("long"))
        placed.append(
            distinct.select("doc_id", "fingerprint", own.alias("own"), F.explode(flips).alias("flip")).select(
                F.xxhash64(F.lit(number), F.col("own").bitwiseXOR(F.col("flip"))).alias("bucket"),
                (F.col("flip") == 0).alias("owner"),
                "doc_id",
                "fingerprint",
            )
        )
    out = placed[0]
    for more in placed[1:]:
        out = out.union(more)
    return out


def _blocks(buckets: DataFrame) -> DataFrame:
    """Crowded buckets cut into pairs of blocks; ``owner`` rows meet all rows of the other side."""
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("owner").alias("owners"))
    # Alone in a bucket, or without an owner, there is nothing to compare.
    sizes = sizes.filter("n > 1 AND owners > 0").select("bucket", F.ceil(F.col("n") / _BLOCK).cast("int").alias("parts"))
    placed = buckets.join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("doc_id", "fingerprint"), "parts").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    as_owner = placed.filter("owner").select("*", others.alias("other")).select(
        F.xxhash64("bucket", "own", "other").alias("block"), F.lit(True).alias("owner"), "doc_id", "fingerprint"
    )
    as_guest = placed.select("*", others.alias("other")).select(
        F.xxhash64("bucket", "other", "own").alias("block"), F.lit(False).alias("owner"), "doc_id", "fingerprint"
    )
    return as_owner.union(as_guest)


def _forest(links: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) of a boolean matrix that connect all it connects."""
    rows, columns = np.ones(links.shape[0], dtype=bool), np.ones(links.shape[1], dtype=bool)
    edges = []
    for root in range(len(rows)):
        queue = [root] if rows[root] else []
        rows[root] = False
        while queue:
            at = queue.pop()
            reached = np.flatnonzero(links[at] & columns)
            columns[reached] = False
            edges.extend((at, c) for c in reached)
            for c in reached:
                further = np.flatnonzero(links[:, c] & rows)
                rows[further] = False
                edges.extend((r, c) for r in further)
                queue.extend(further)
    return edges


def _linked(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links between owners and guests in all complete blocks of ``rows``, sorted with owners last."""
    ids = rows["doc_id"].to_numpy()
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    begin = runs(rows["block"].to_numpy())
    ends = np.append(begin[1:], len(rows))
    guests = ends - begin - np.add.reduceat(rows["owner"].to_numpy().astype(np.int64), begin)
    owners = ends - begin - guests
    a, b = [], []
    small = (guests <= _FEW) & (owners > 0)
    # All pairs of the small blocks at once: every owner with each guest.
    owner = spread((begin + guests)[small], owners[small])
    its_guests = np.repeat(guests[small], owners[small])
    guest = spread(np.repeat(begin[small], owners[small]), its_guests)
    owner = np.repeat(owner, its_guests)
    near = (np.bitwise_count(prints[owner] ^ prints[guest]) <= distance) & (ids[owner] != ids[guest])
    a.append(ids[owner[near]])
    b.append(ids[guest[near]])
    for i in np.flatnonzero((guests > _FEW) & (owners > 0)):
        middle = begin[i] + guests[i]
        links = np.bitwise_count(prints[middle : ends[i], None] ^ prints[None, begin[i] : middle]) <= distance
        found = np.array(_forest(links), dtype=np.int64).reshape(-1, 2)
        a.append(ids[middle + found[:, 0]])
        b.append(ids[begin[i] + found[:, 1]])
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def _links(distinct: DataFrame, partitions: list[Partition], distance: int) -> DataFrame:
    """Edges ``a, b`` that connect all documents whose fingerprints are linked."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            if not len(frame):
                continue
            frame = frame if rest is None else pd.concat((rest, frame), ignore_index=True)
            # The last block may go on in the next frame.
            cut = int(np.searchsorted(frame["block"].to_numpy(), frame["block"].iat[-1]))
            whole, rest = frame.iloc[:cut], frame.iloc[cut:]
            if len(whole):
                yield _linked(whole, distance)
        if rest is not None:
            yield _linked(rest, distance)

    blocks = _blocks(stored(_buckets(distinct, partitions), "buckets"))
    return blocks.repartition("block").sortWithinPartitions("block", "owner").mapInPandas(compare, "a long, b long")


def simhash_duplicates(documents: DataFrame, *, shingle_words: int = 3, distance: int = 3, sample: int = 2048) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    Documents are linked if their fingerprints differ in at most ``distance`` (1 to
    8) bits.  ``component_id`` is the smallest id reachable over links.  A text
    without words, null included, has the fingerprint 0 and links like any other.
    Rows that repeat an id are all returned, each with the component of its own
    text; a row without an id has no component.  ``sample`` fingerprints at most are looked at to
    plan the search, which finds all links whatever they are.
    """
    if not 1 <= distance <= 8:
        raise ValueError("distance must be 1 to 8 bits")
    ship_package(documents.sparkSession)
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(
        prints.filter("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct"
    )
    few = distinct.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(sample).select("fingerprint").toPandas()
    partitions = plan_partitions(few["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64), distinct.count(), distance)
    found = components(_links(distinct, partitions, distance)).withColumnRenamed("doc_id", "first_id")
    classes = distinct.withColumnRenamed("doc_id", "first_id").join(found, "first_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "first_id"))
    return prints.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", component.alias("component_id"))
