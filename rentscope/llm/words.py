"""Word positions and hashes of Arrow text columns, computed on whole buffers.

Texts stay UTF-8 bytes.  Word separators are ASCII, so a 256-entry table
decides which bytes belong to words, and every step is a numpy operation on
all texts of a slice at once; long texts need no special path.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_STEP = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_GRAM = 0xD6E8FEB86659FD93 | 1


@dataclass(frozen=True)
class Alphabet:
    """Which bytes form words, and the random value each byte is hashed by."""

    member: np.ndarray
    value: np.ndarray


def alphabet(separators: bytes, *, lower: bool) -> Alphabet:
    """Words are runs of bytes outside ``separators``; ``lower`` folds A-Z."""
    member = np.ones(256, dtype=bool)
    member[list(separators)] = False
    value = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        upper = np.arange(ord("A"), ord("Z") + 1)
        member[upper] = member[upper + 32]
        value[upper] = value[upper + 32]
    return Alphabet(member, value)


# Runs of anything but ASCII white space.
SPACED = b" \t\n\v\f\r"
# Runs of letters, digits and non-ASCII characters.
PUNCTUATED = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit of ``h`` over all 64 bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


_forward = np.ones(1, dtype=np.uint64)
_backward = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _forward, _backward
    if len(_forward) < n:
        both = []
        for base in (_BASE, _INVERSE):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps, dtype=np.uint64))
        _forward, _backward = both
    return _forward, _backward


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, value: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are sorted and disjoint."""
    total = np.zeros(2, dtype=np.uint64)
    at_start, at_end = np.zeros(len(starts), np.uint64), np.zeros(len(ends), np.uint64)
    shift = np.zeros(len(starts), np.uint64)
    forward, backward = _powers(min(_STEP, max(len(data), 1)))
    for base in range(0, max(len(data), 1), _STEP):
        piece = data[base : base + _STEP]
        sums = np.empty(len(piece) + 1, dtype=np.uint64)
        sums[0] = total[0]
        np.cumsum(value[piece] * forward[: len(piece)] * np.uint64(pow(_BASE, base, 1 << 64)), out=sums[1:])
        sums[1:] += total[0]
        total[0] = sums[-1]
        low, high = np.searchsorted(starts, (base, base + len(piece)))
        at_start[low:high] = sums[starts[low:high] - base]
        shift[low:high] = backward[starts[low:high] - base] * np.uint64(pow(_INVERSE, base, 1 << 64))
        low, high = np.searchsorted(ends, (base, base + len(piece)), side="right")
        at_end[low:high] = sums[ends[low:high] - base]
    return mix((at_end - at_start) * shift)


def gram_hashes(h: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` consecutive entries of ``h``, in order."""
    if len(h) < k:
        return np.zeros(0, dtype=np.uint64)
    out, size, block, width = None, 0, h, 1
    while True:
        if k & width:
            if out is None:
                out = block
            else:
                n = len(h) - size - width + 1
                out = out[:n] + np.uint64(pow(_GRAM, size, 1 << 64)) * block[size : size + n]
            size += width
        if 2 * width > k:
            return mix(out)
        block = block[:-width] + np.uint64(pow(_GRAM, width, 1 << 64)) * block[width:]
        width *= 2


@dataclass
class Slice:
    """Consecutive texts of a column and the words in them.

    ``data`` holds their bytes; word ``i`` is ``data[start[i]:end[i]]`` of text
    ``text[i]`` (counted from ``first``).  The words of text ``t`` are
    ``bounds[t]`` to ``bounds[t + 1]``.
    """

    first: int
    count: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def buffers(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data if data is not None else b"", dtype=np.uint8), offsets


def parts(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes together, or one longer text."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = max(first + 1, last)
        yield first, last
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; a text's end also ends a word."""
    inside = member[data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = False
    after[offsets[1:][filled] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def slices(column: pa.Array | pa.ChunkedArray, letters: Alphabet) -> Iterator[Slice]:
    """The texts of ``column`` with their words, a bounded slice at a time."""
    data, offsets = buffers(column)
    for first, last in parts(offsets):
        low, high = offsets[first], offsets[last]
        own, at = data[low:high], offsets[first : last + 1] - low
        start, end = find_words(own, at, letters.member)
        yield Slice(
            first,
            last - first,
            own,
            at,
            start,
            end,
            np.searchsorted(at, start, side="right") - 1,
            span_hashes(own, start, end, letters.value),
            np.searchsorted(start, at),
        )


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    if not len(values):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one after another."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)
