"""Token ids on disk: frequency ranks in byte-aligned variable-length code.

Frequent ids get small ranks and small ranks few bytes.  A document's row keeps
two byte strings: control bytes, each holding the lengths of four numbers, and
the numbers' bytes themselves.  A reader looks each control byte up in a table
of masks and so decodes all numbers at once.

The files are Parquet rows in ascending order of ``doc_id``; ``start`` tells how
many ids all earlier documents have, which gives random access.  The ranks are
a table of their own beside them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.pieces import pieces, vocabulary
from rentscope.llm.runtime import ship_package, stored
from rentscope.llm.words import spread

# Distinct pieces whose ids a worker remembers.
_REMEMBERED = 1_000_000
# Pieces given to the tokenizer at once; its results take far more memory than ids.
_AT_ONCE = 8192

# For each control byte, which of the 4 x 4 bytes of its four numbers are stored.
_MASKS = np.arange(4) <= (np.arange(256)[:, None, None] >> np.array([0, 2, 4, 6])[None, :, None] & 3)


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    size = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    padded = np.zeros(-(-len(numbers) // 4) * 4, dtype=np.uint8)
    padded[: len(size)] = size
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= size[:, None]]
    return control.tobytes(), data.tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack_numbers`` turned into bytes."""
    stored_bytes = _MASKS[np.frombuffer(control, dtype=np.uint8)].reshape(-1, 4)[:count]
    out = np.zeros((count, 4), dtype=np.uint8)
    out[stored_bytes] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4").ravel()


class Encoder:
    """Encodes texts with the tokenizers library, each distinct piece once."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.specials = vocabulary(path)[2]
        self.forget()

    def forget(self) -> None:
        self.hash = np.zeros(0, dtype=np.uint64)
        self.entry = np.zeros(0, dtype=np.int64)
        self.first = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        lengths, ids = [], []
        for low in range(0, len(texts), _AT_ONCE):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts[low : low + _AT_ONCE], add_special_tokens=False)]
            lengths.extend(map(len, encoded))
            ids.append(np.fromiter((i for e in encoded for i in e), dtype=np.uint32))
        at = np.searchsorted(self.hash, hashes)
        self.hash = np.insert(self.hash, at, hashes)
        self.entry = np.insert(self.entry, at, len(self.first) - 1 + np.arange(len(hashes)))
        self.first = np.concatenate((self.first, self.first[-1] + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, *ids))

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The first text of each slice, all its ids, and how many each text has."""
        for own in pieces(column, self.specials):
            if len(self.hash) > _REMEMBERED:
                self.forget()
            distinct, sample, which = np.unique(own.hash, return_index=True, return_inverse=True)
            at = np.searchsorted(self.hash, distinct)
            known = at < len(self.hash)
            known[known] = self.hash[at[known]] == distinct[known]
            content = own.data.tobytes()
            if not known.all():
                new = sample[~known]
                self._learn(
                    distinct[~known],
                    [content[a:b].decode() for a, b in zip(own.start[new].tolist(), own.end[new].tolist(), strict=True)],
                )
            entry = self.entry[np.searchsorted(self.hash, distinct)][which]
            length = self.first[entry + 1] - self.first[entry]
            yield own.first, self.ids[spread(self.first[entry], length)], np.bincount(own.text, length, own.count).astype(np.int64)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, kept for the life of the process."""
    return Encoder(path)


def _encoded(documents: DataFrame, path: str, end_id: int) -> DataFrame:
    """Documents in order with their ids as bytes, and each task's running start."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            for first, ids, counts in encoder(path).encode(batch.column("text")):
                ends = np.cumsum(counts + 1)
                full = np.full(int(ends[-1]), end_id, dtype="<u4")
                inside = np.ones(len(full), dtype=bool)
                inside[ends - 1] = False
                full[inside] = ids
                content = full.tobytes()
                begin = ends - counts - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(counts)),
                        batch.column("task").slice(first, len(counts)),
                        pa.array(start + begin),
                        pa.array(counts + 1),
                        pa.array([content[4 * a : 4 * b] for a, b in zip(begin.tolist(), ends.tolist(), strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "task", "task_start", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.withColumn("task", F.spark_partition_id()).mapInArrow(
        encode, "doc_id long, task int, task_start long, n_tokens long, ids binary"
    )


def _numbers(column: pa.Array) -> np.ndarray:
    """All numbers of a column of little-endian byte strings."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]].view("<u4") if len(column) else np.zeros(0, "<u4")


def _frequencies(encoded: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            found = np.bincount(_numbers(batch.column("ids")))
            if len(found) > len(total):
                total = np.concatenate((total, np.zeros(len(found) - len(total), dtype=np.int64)))
            total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    return encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class TokenFiles:
    """Where a stored collection lies: its rows, and its ids in order of rank.

    Files in order of their names, and rows in each, follow the order of ``doc_id``.
    """

    rows: DataFrame
    ranked: DataFrame


def write_tokens(documents: DataFrame, vocabulary_path: str, *, end_id: int = 0) -> TokenFiles:
    """Encode and store all texts, each followed by ``end_id``, in order of ``doc_id``.

    A null or empty text has the end id alone.  Rows that repeat an id stay, next
    to each other; null ids come first.
    """
    ship_package(documents.sparkSession)
    encoded = stored(_encoded(documents, vocabulary_path, end_id), "token-ids", compression="zstd")
    # One row per id of the vocabulary at most.
    order = _frequencies(encoded).orderBy(F.desc("n"), "id").toPandas()["id"].to_numpy(dtype=np.int64)
    ranks = np.zeros(int(order.max(initial=-1)) + 1, dtype=np.uint32)
    ranks[order] = np.arange(len(order), dtype=np.uint32)
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pack_numbers(shared.value[np.frombuffer(r.as_buffer(), dtype="<u4")]) for r in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("task", "doc_id", "start", "n_tokens")]
                + [pa.array([p[i] for p in packed], pa.binary()) for i in (0, 1)],
                names=["task", "doc_id", "start", "n_tokens", "control", "data"],
            )

    # One row per task of the encoding step.
    sizes = encoded.groupBy("task").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = encoded.join(F.broadcast(starts), "task").withColumn("start", F.col("task_start") + F.col("before"))
    rows = placed.select("task", "doc_id", "start", "n_tokens", "ids").mapInArrow(
        pack, "task int, doc_id long, start long, n_tokens long, control binary, data binary"
    )
    # Reading the encoded rows back mixes their files, so each range gets its own file
    # again, in the order of the ranges.
    ranges = (encoded.agg(F.max("task")).first()[0] or 0) + 1
    rows = rows.repartitionById(ranges, "task").sortWithinPartitions("start").drop("task")
    ranked = documents.sparkSession.createDataFrame(
        [(rank, int(token)) for rank, token in enumerate(order)], "rank long, id long"
    )
    return TokenFiles(stored(rows, "tokens"), stored(ranked.coalesce(1), "token-ranks"))


def read_tokens(spark: SparkSession, files: TokenFiles, consume, schema: str) -> DataFrame:
    """Rows made by ``consume(doc_id, start, ids)`` from each stored document."""
    ship_package(spark)
    order = files.ranked.orderBy("rank").toPandas()["id"].to_numpy(dtype="<u4")
    shared = spark.sparkContext.broadcast(order)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in batch.schema.names), strict=True):
                doc_id, start, count, control, data = row
                out.append(consume(doc_id, start, shared.value[unpack_numbers(control, data, count)]))
            yield pa.RecordBatch.from_pylist(out, schema=batch_schema)

    empty = spark.createDataFrame([], schema)
    batch_schema = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in empty.schema])
    return files.rows.mapInArrow(read, schema)


_ARROW = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
