"""Fill-in-the-middle examples: each text cut into prefix, middle and suffix at line ends.

A rolling hash over the last bytes cuts texts into chunks, so that a passage
which many documents share mostly falls into the same chunks in all of them.  A
chunk is summarised once: where its lines end, and its number of characters.
Summaries are kept under the chunk's content, which a lookup compares in full.
Adding up the summaries of a document gives its number of lines, and finds the
chunk that holds a chosen line end without reading the others again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.runtime import ship_package
from rentscope.llm.words import SPACED, alphabet, buffers, gram_hashes, parts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# A chunk ends where the hash of the last bytes is 0 in as many low bits: about 1 KiB apart.
_WINDOW, _LOW_BITS = 32, np.uint64((1 << 10) - 1)
_BYTES = alphabet(SPACED, lower=False).value
# Longest chunk, and how many bytes of chunks one process remembers.
_LONGEST = 1 << 16
_REMEMBERED = 32 << 20


@dataclass(frozen=True)
class Summary:
    """Where the lines of a chunk end, in bytes and in characters, and its length in characters."""

    ends: np.ndarray
    characters_at: np.ndarray
    characters: int


class Summaries:
    """Summaries of chunks by content; all are forgotten when they cover too much text."""

    def __init__(self, limit: int = _REMEMBERED) -> None:
        self.limit, self.size = limit, 0
        self.known: dict[bytes, Summary] = {}

    def of(self, chunk: bytes) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            data = np.frombuffer(chunk, dtype=np.uint8)
            ends = np.flatnonzero(data == 10) + 1
            characters = np.cumsum((data & 0xC0) != 0x80)
            found = Summary(ends, characters[ends - 1], int(characters[-1]))
            if self.size > self.limit:
                self.known.clear()
                self.size = 0
            self.known[chunk] = found
            self.size += len(chunk) + ends.nbytes * 2
        return found


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts end; no chunk reaches over the end of its text."""
    hashes = gram_hashes(_BYTES[data], _WINDOW)
    ends = np.flatnonzero((hashes & _LOW_BITS) == 0) + _WINDOW
    # A window that began in the text before says nothing about this one.
    ends = ends[ends - _WINDOW >= offsets[np.searchsorted(offsets, ends, side="left") - 1]]
    ends = np.union1d(ends, offsets[1:])
    gaps = np.diff(ends, prepend=0)
    extra = [np.arange(ends[i] - gaps[i] + _LONGEST, ends[i], _LONGEST) for i in np.flatnonzero(gaps > _LONGEST)]
    return np.union1d(ends, np.concatenate(extra)) if extra else ends


@dataclass(frozen=True)
class Lines:
    """The lines of one text, known by the summaries of its chunks."""

    text: bytes
    starts: np.ndarray
    summaries: list[Summary]

    def __len__(self) -> int:
        return sum(len(s.ends) for s in self.summaries) + (bool(self.text) and not self.text.endswith(b"\n"))

    def end_of(self, count: int) -> tuple[int, int]:
        """Where the first ``count`` lines end: in bytes and in characters."""
        if not count:
            return 0, 0
        before = np.cumsum([len(s.ends) for s in self.summaries])
        at = int(np.searchsorted(before, count))
        characters = sum(s.characters for s in self.summaries[:at])
        if at == len(self.summaries):
            return len(self.text), characters
        own, nth = self.summaries[at], count - 1 - (int(before[at - 1]) if at else 0)
        return int(self.starts[at] + own.ends[nth]), int(characters + own.characters_at[nth])


def lines_of(data: np.ndarray, offsets: np.ndarray, summaries: Summaries) -> Iterator[Lines]:
    """The lines of each text in a row of texts."""
    ends = chunk_ends(data, offsets)
    whole = data.tobytes()
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        first, last = np.searchsorted(ends, (low, high), side="right")
        own = ends[first:last] if high > low else ends[:0]
        starts = np.concatenate(([low], own[:-1]))[: len(own)]
        chunks = [summaries.of(whole[a:b]) for a, b in zip(starts.tolist(), own.tolist(), strict=True)]
        yield Lines(whole[low:high], starts - low, chunks)


def _draw(seed: int, number: int) -> Column:
    """One of the four random whole numbers of a document, from its id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, *, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``documents``.

    The text's ``n`` lines are cut at two places drawn from the id and ``seed``.
    ``percent`` of the documents are rearranged, ``spm_percent`` of them with the
    suffix first (``spm``) and the others prefix first (``psm``); markers precede
    the parts.  The rest, and texts that are empty or hold a marker themselves,
    stay as they are (``plain``).  A null text counts as empty, a null id draws as
    the number 0 in all places, and repeated rows are repeated.  Other columns are
    left out.
    """
    ship_package(documents.sparkSession)
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    kind = documents.schema["doc_id"].dataType.simpleString()

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = Summaries()
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            draws = [batch.column(f"draw_{i}").to_pylist() for i in range(4)]
            for first, last in parts(offsets):
                low = offsets[first]
                rows = []
                for i, lines in enumerate(lines_of(data[low : offsets[last]], offsets[first : last + 1] - low, summaries), first):
                    n, text = len(lines), lines.text
                    if not text or draws[2][i] % 100 >= percent or any(m in text for m in markers):
                        rows.append((n, "plain", None, None, text))
                        continue
                    cuts = sorted((draws[0][i] % (n + 1), draws[1][i] % (n + 1)))
                    (a, a_chars), (b, b_chars) = map(lines.end_of, cuts)
                    prefix, suffix = markers[0] + text[:a], markers[1] + text[b:]
                    suffix_first = draws[3][i] % 100 < spm_percent
                    output = (suffix + prefix if suffix_first else prefix + suffix) + markers[2] + text[a:b]
                    rows.append((n, "spm" if suffix_first else "psm", a_chars, b_chars - a_chars, output))
                columns = list(zip(*rows, strict=True))
                types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
                arrays = [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), *arrays[:4], arrays[4].cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    drawn = documents.select("doc_id", "text", *(F.coalesce(_draw(seed, i), F.lit(0)).alias(f"draw_{i}") for i in range(4)))
    return drawn.mapInArrow(
        rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored_text(output: Column, form: Column) -> Column:
    """The original text of an example of ``fill_in_middle``."""

    def part(text: Column, marker: str, number: int) -> Column:
        return F.split_part(text, F.lit(marker), F.lit(number))

    after_prefix, after_suffix = part(output, PREFIX, 2), part(output, SUFFIX, 2)
    return (
        F.when(form == "psm", F.concat(part(after_prefix, SUFFIX, 1), part(output, MIDDLE, 2), part(after_suffix, MIDDLE, 1)))
        .when(form == "spm", F.concat(part(after_prefix, MIDDLE, 1), part(output, MIDDLE, 2), part(after_suffix, PREFIX, 1)))
        .otherwise(output)
    )
