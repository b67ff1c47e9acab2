"""Exact token counts without tokenizing: a byte-pair vocabulary as a transducer.

Byte-pair merging has a local form.  A token sequence is the one merging
yields exactly if each neighbouring pair of tokens stays apart when merged
alone.  So every prefix of a piece has one last token, and what follows
depends only on the last tokens at those earlier places from which a longer
token may still be growing.  These sets of places are the states of a
deterministic transducer over bytes; a transition carries by how many tokens
the count of the prefix changes.  States are compiled when first met, all that
one step meets together, and kept for later texts.

Long pieces run in chunks side by side.  A chunk maps its entry state to an
exit state and a count; chunks whose predecessor exits elsewhere than assumed
run again, until the maps fit together.  Few rounds suffice, because different
entry states meet after a few bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.pieces import pieces, vocabulary
from rentscope.llm.runtime import ship_package
from rentscope.llm.words import runs

_CHUNK = 48
# When a text begins with more states than these, all are forgotten.
# With the tables, a process keeps about 100 MB.
_MAX_STATES = 100_000
_CAPACITY = 1 << 17
# Table entries are shifted, so that fresh memory, which is 0, means not compiled.
_CHANGE_SHIFT = 1 << 14
# Rank of a pair that never merges.
_NEVER = 1 << 40
# A place where a token may be growing: where in the tree, the last token before
# it, and the tokens up to it less the tokens of the prefix.
_PLACE = np.dtype([("at", "<i4"), ("last", "<i4"), ("count", "<i2")])


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in the sorted ``keys``, and which of them do."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Transducer:
    """Counts the tokens of byte strings for one vocabulary file."""

    def __init__(self, path: str) -> None:
        self.tokens, merges, self.specials = vocabulary(path)
        self.rank = {pair: i for i, pair in enumerate(merges)}
        # The tree of all token spellings: from a place and a byte to the next
        # place, the token that ends there, and whether longer ones go on.
        places: dict[int, int] = {}
        ends: dict[int, int] = {}
        grows: set[int] = set()
        # Tokens by number; 0 stands for none.
        self.spelling = [b""]
        halves = [(b"", b"")]
        for token in self.tokens:
            parts = self.merged(token, 2)
            if len(parts) > 1 and tuple(parts) not in self.rank:
                continue
            place = 0
            for byte in token:
                grows.add(place)
                place = places.setdefault(place << 8 | byte, len(places) + 1)
            ends[place] = len(self.spelling)
            self.spelling.append(token)
            halves.append(tuple(parts) if len(parts) > 1 else (b"", b""))
        self.branch = np.array(sorted(places), dtype=np.int64)
        to = [places[key] for key in self.branch.tolist()]
        self.to = np.array(to, dtype=np.int64)
        self.ended = np.array([ends.get(place, 0) for place in to], dtype=np.int64)
        self.grows = np.array([place in grows for place in to], dtype=bool)
        # The merge that completes each token: its rank, -1 for single bytes, and its two parts.
        number = {token: i for i, token in enumerate(self.spelling)}
        self.made = np.array([self.rank.get(pair, -1) for pair in halves], dtype=np.int64)
        self.left, self.right = np.array([[number[half] for half in pair] for pair in halves], dtype=np.int64).T
        self.in_order = bool((np.maximum(self.made[self.left], self.made[self.right]) <= self.made).all())
        pairs = sorted((number[a] << 32 | number[b], i) for (a, b), i in self.rank.items() if a in number and b in number)
        self.pair, self.pair_rank = np.array(pairs or [(-1, _NEVER)], dtype=np.int64).T.copy()
        self.reset()

    def reset(self) -> None:
        """Forget all states but the first."""
        # A state: the places where tokens may be growing, as bytes.
        self.states: list[bytes] = [np.zeros(1, _PLACE).tobytes()]
        self.number = {self.states[0]: 0}
        # By byte and state.  Bytes get their rows when they first occur, and rows
        # that are not in use yet take no memory.
        self.row = np.full(256, -1, dtype=np.int64)
        self.target = np.zeros((256, _CAPACITY), dtype=np.int32)
        self.change = np.zeros((256, _CAPACITY), dtype=np.int16)

    def merged(self, text: bytes, down_to: int = 1) -> list[bytes]:
        """The tokens of a short byte string, by merging in order of priority until ``down_to`` are left."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > down_to:
            best = min(zip(parts, parts[1:], strict=False), key=lambda p: self.rank.get(p, len(self.rank)))
            if best not in self.rank:
                break
            out, i = [], 0
            while i < len(parts):
                if i + 1 < len(parts) and (parts[i], parts[i + 1]) == best:
                    out.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    out.append(parts[i])
                    i += 1
            parts = out
        return parts

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging each ``left`` followed by ``right`` leaves just these two tokens.

        Takes back the merges that made both, latest first.  The tokens join if the
        parts that met at their border at some time would have merged before the next
        merge changed one of them; of equal merges the leftmost comes first.
        """
        if not self.in_order:
            spelled = ((self.spelling[a], self.spelling[b]) for a, b in zip(left.tolist(), right.tolist(), strict=True))
            return np.array([not a or self.merged(a + b) == [a, b] for a, b in spelled], dtype=bool)
        apart = np.ones(len(left), dtype=bool)
        which = np.flatnonzero(left)
        left, right, before = left[which], right[which], np.full(len(which), _NEVER)
        while len(which):
            at, merges = _found(self.pair, left << 32 | right)
            joined = merges & (self.pair_rank[at] < before)
            apart[which[joined]] = False
            a, b = self.made[left], self.made[right]
            before = np.where(a > b, a, b + 1)
            left, right = np.where(a > b, self.right[left], left), np.where(a > b, right, self.left[right])
            going = ~joined & (before > 0)
            which, left, right, before = which[going], left[going], right[going], before[going]
        return apart

    def _read(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each state that reads a byte the token that ends there and the change of the count.

        Then the places of all these states, the state each belongs to, where they lead, and
        whether tokens still grow there.
        """
        own = [self.states[s] for s in state.tolist()]
        places = np.frombuffer(b"".join(own), dtype=_PLACE)
        owner = np.repeat(np.arange(len(own)), [len(o) // _PLACE.itemsize for o in own])
        at, known = _found(self.branch, places["at"].astype(np.int64) << 8 | byte[owner])
        ends = np.flatnonzero(known & (self.ended[at] > 0))
        ends = ends[self.stay_apart(places["last"][ends].astype(np.int64), self.ended[at[ends]])]
        ends = ends[runs(owner[ends])]
        if len(ends) < len(own):
            raise ValueError("the vocabulary lacks a token for some byte")
        return self.ended[at[ends]], places["count"][ends] + 1, places, owner, self.to[at], known & self.grows[at]

    def _compile_change(self, state: np.ndarray, byte: np.ndarray) -> None:
        self.change[self.row[byte], state] = self._read(state, byte)[1] + _CHANGE_SHIFT

    def _compile_target(self, state: np.ndarray, byte: np.ndarray) -> None:
        token, change, places, owner, to, grows = self._read(state, byte)
        owner = owner[grows]
        following = np.zeros(len(state) + len(owner), dtype=_PLACE)
        following["last"][: len(state)] = token
        following["at"][len(state) :] = to[grows]
        following["last"][len(state) :] = places["last"][grows]
        following["count"][len(state) :] = places["count"][grows] - change[owner]
        whose = np.concatenate((np.arange(len(state)), owner))
        packed = following[np.argsort(whose, kind="stable")].tobytes()
        ends = (np.cumsum(np.bincount(whose)) * _PLACE.itemsize).tolist()
        numbers = []
        for begin, end in zip([0, *ends], ends, strict=False):
            number = self.number.setdefault(packed[begin:end], len(self.states))
            if number == len(self.states):
                self.states.append(packed[begin:end])
            numbers.append(number)
        while len(self.states) > self.target.shape[1]:
            self.target = np.concatenate((self.target, np.zeros_like(self.target)), axis=1)
            self.change = np.concatenate((self.change, np.zeros_like(self.change)), axis=1)
        self.target[self.row[byte], state] = np.array(numbers) + 1

    def _looked_up(self, table: str, compile_all: Callable[[np.ndarray, np.ndarray], None], now: np.ndarray, byte: np.ndarray) -> np.ndarray:
        found = getattr(self, table)[self.row[byte], now]
        missing = np.flatnonzero(found == 0)
        if len(missing):
            pairs = np.unique(now[missing] << 8 | byte[missing])
            compile_all(pairs >> 8, pairs & 255)
            found = getattr(self, table)[self.row[byte], now]
        return found

    def _run(self, data, start, length, state) -> tuple[np.ndarray, np.ndarray]:
        """Exit states and counts of byte ranges, all advancing together; longest first."""
        state, count = state.copy(), np.zeros(len(start), dtype=np.int64)
        active = len(start)
        for step in range(int(length[0]) if len(length) else 0):
            active = int(np.searchsorted(-length, -step, side="left"))
            # A range that ends a piece needs no state after its last byte.
            going = int(np.searchsorted(-length, -(step + 1), side="left")) if step + 1 < _CHUNK else active
            now, byte = state[:active], data[start[:active] + step]
            count[:active] += self._looked_up("change", self._compile_change, now, byte).astype(np.int64) - _CHANGE_SHIFT
            state[:going] = self._looked_up("target", self._compile_target, now[:going], byte[:going]) - 1
        return state, count

    def count(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of tokens of each piece ``data[start[i]:end[i]]``."""
        if len(self.states) > _MAX_STATES:
            self.reset()
        fresh = np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.row < 0))
        self.row[fresh] = self.row.max() + 1 + np.arange(len(fresh))
        chunks = np.maximum(1, -(-(end - start) // _CHUNK))
        piece = np.repeat(np.arange(len(start)), chunks)
        nth = np.arange(len(piece)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        begin = start[piece] + nth * _CHUNK
        length = np.minimum(end[piece] - begin, _CHUNK)
        order = np.argsort(-length, kind="stable")
        entry = np.zeros(len(piece), dtype=np.int64)
        leaves, counts = np.zeros_like(entry), np.zeros_like(entry)
        todo = order
        while len(todo):
            leaves[todo], counts[todo] = self._run(data, begin[todo], length[todo], entry[todo])
            actual = np.where(nth > 0, np.concatenate(([0], leaves[:-1])), 0) if len(piece) else entry
            again = actual != entry
            entry = actual
            todo = order[again[order]]
        return np.add.reduceat(counts, np.cumsum(chunks) - chunks) if len(start) else counts


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The transducer of a vocabulary file, kept for the life of the process."""
    return Transducer(path)


def text_token_counts(column: pa.Array | pa.ChunkedArray, path: str) -> np.ndarray:
    """Tokens of each text of an Arrow column; a null counts as empty."""
    machine = transducer(path)
    out = np.zeros(len(column), dtype=np.int64)
    for own in pieces(column, machine.specials):
        plain = np.flatnonzero(own.special < 0)
        _, sample, which = np.unique(own.hash[plain], return_index=True, return_inverse=True)
        sample = np.sort(plain[sample])
        # np.unique numbers distinct pieces by hash; count them in order of place.
        found = machine.count(own.data, own.start[sample], own.end[sample])
        by_hash = found[np.argsort(own.hash[sample])]
        tokens = np.ones(len(own.start), dtype=np.int64)
        tokens[plain] = by_hash[which]
        out[own.first : own.first + own.count] = np.bincount(own.text, tokens, own.count).astype(np.int64)
    return out


def token_counts(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``documents``.

    ``n_tokens`` is what the tokenizers library returns for the whole text
    without added special tokens; special strings inside a text count as one
    token.  Null and empty texts have 0 of both; repeated rows are repeated.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = text_token_counts(batch.column("text"), vocabulary_path)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens)],
                names=["doc_id", "n_bytes", "n_tokens"],
            )
        # The process goes on to other work, and compiles common states again in a second.
        transducer(vocabulary_path).reset()

    kind = documents.schema["doc_id"].dataType.simpleString()
    sized = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text"
    )
    return sized.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
