"""Cuts texts into the pieces that a byte-level tokenizer merges separately.

A byte-level BPE vocabulary file applies the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

before merging, so tokens never cross a piece.  Whether a piece begins at a
character depends only on its neighbours, which lets one set of array
operations cut all texts of a slice.  Strings of special tokens are cut out
first: each is one token.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from rentscope.llm.words import alphabet, buffers, parts, span_hashes

_OTHER, _LETTER, _NUMBER, _SPACE = 0, 1, 2, 3
# Unicode white space outside the general category Z.
_CONTROL_SPACES = "\t\n\v\f\r\x85"
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_VALUE = alphabet(b"", lower=False).value
# Text cut at a time; for a moment each byte takes some ten times its size.
_SLICE_BYTES = 1 << 19


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    kinds = {"L": _LETTER, "N": _NUMBER, "Z": _SPACE}
    for point in range(sys.maxunicode + 1):
        table[point] = kinds.get(unicodedata.category(chr(point))[0], _OTHER)
    table[[ord(c) for c in _CONTROL_SPACES]] = _SPACE
    return table


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where pieces begin; no piece crosses an entry of ``offsets``."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    n = len(points)
    if not n:
        return np.zeros(0, dtype=np.int64)
    byte_at = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(n + 1, dtype=bool)
    first[np.searchsorted(byte_at, offsets)] = True
    kind = _classes()[points]
    before = np.concatenate(([_OTHER], kind[:-1]))
    after = np.concatenate((kind[1:], [_SPACE]))
    space = kind == _SPACE
    joins_next = np.concatenate(([False], points[:-1] == 0x20))
    start = np.where(
        space,
        (before != _SPACE) | ((after != _SPACE) & ~first[1:]),
        np.where(before == _SPACE, ~joins_next, before != kind),
    )
    start |= first[:-1]
    for at in np.flatnonzero(start & (points == 0x27)):
        for tail in _CONTRACTIONS:
            end = at + 1 + len(tail)
            if end <= n and not first[at + 1 : end].any() and all(points[at + 1 + i] == ord(c) for i, c in enumerate(tail)):
                start[at + 1 : end] = False
                if end < n:
                    start[end] = True
                break
    return byte_at[start]


@dataclass
class Pieces:
    """The pieces of ``count`` texts from number ``first`` on.

    ``start``, ``end`` and ``text`` describe every piece in order; ``special``
    is the id of a special token that the piece spells, else -1; pieces of
    equal ``hash`` have equal bytes.
    """

    first: int
    count: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    special: np.ndarray
    hash: np.ndarray


def _special_spans(data: bytes, specials: dict[bytes, int]) -> list[tuple[int, int, int]]:
    """Leftmost occurrences of the special strings, the longest at each place."""
    found = []
    for text, token in specials.items():
        at = data.find(text)
        while at >= 0:
            found.append((at, -len(text), token))
            at = data.find(text, at + 1)
    spans, over = [], 0
    for at, length, token in sorted(found):
        if at >= over:
            over = at - length
            spans.append((at, over, token))
    return spans


def pieces(column: pa.Array | pa.ChunkedArray, specials: dict[bytes, int]) -> Iterator[Pieces]:
    """The pieces of all texts of ``column``, a bounded slice of it at a time."""
    data, offsets = buffers(column)
    for first, last in parts(offsets, _SLICE_BYTES):
        low, high = offsets[first], offsets[last]
        own, at = data[low:high], offsets[first : last + 1] - low
        edges = np.unique(at)
        spans = [
            s
            for s in _special_spans(own.tobytes(), specials)
            if np.searchsorted(edges, s[0], side="right") == np.searchsorted(edges, s[1], side="left")
        ]
        cuts = np.unique(np.concatenate((edges, np.array([x for s in spans for x in s[:2]], dtype=np.int64))))
        start = piece_starts(own, cuts)
        token = np.full(len(start), -1, dtype=np.int64)
        keep = np.ones(len(start), dtype=bool)
        for begin, end, special in spans:
            i, j = np.searchsorted(start, (begin, end))
            token[i], keep[i + 1 : j] = special, False
        start, token = start[keep], token[keep]
        end = np.concatenate((start[1:], [len(own)])) if len(start) else start
        yield Pieces(
            first,
            last - first,
            own,
            start,
            end,
            np.searchsorted(at, start, side="right") - 1,
            token,
            span_hashes(own, start, end, _VALUE),
        )


@lru_cache(maxsize=4)
def vocabulary(path: str) -> tuple[dict[bytes, int], list[tuple[bytes, bytes]], dict[bytes, int]]:
    """Token bytes to ids, merges in order of priority, and special tokens.

    Vocabulary files spell every byte as one printable character: printable
    Latin-1 characters stand for themselves and the others follow from U+0100.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    if content["normalizer"] is not None or content["pre_tokenizer"] != {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }:
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spelled = {chr(b): b for b in printable}
    spelled |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}

    def raw(token: str) -> bytes:
        return bytes(spelled[c] for c in token)

    specials = {t["content"].encode(): t["id"] for t in content["added_tokens"]}
    names = {t["content"] for t in content["added_tokens"]}
    merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    tokens = {raw(t): i for t, i in content["model"]["vocab"].items() if t not in names}
    return tokens, [(raw(a), raw(b)) for a, b in merges], specials
