"""Language identification by cross-parsing against labelled text.

Each language's sample text is indexed by a suffix automaton, which follows a
text as long as it occurs anywhere in the sample.  Reading a document this way
cuts it into phrases, each the longest match from where the last one ended; the
fewer phrases a language's sample needs, the closer the document is to it.

Texts are read whole.  They are cut into lines of equal length that all advance
together, one table lookup per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.runtime import ship_package
from rentscope.llm.words import buffers, parts

UNDETERMINED = "und"
_LINE = 256
# Symbols: 0 pads lines, 1 is any gap between words, the next few are shared by
# rare letters, and the most frequent letters have their own.
_OWN, _SHARED = 120, 8
_DEAD, _ROOT = 0, 1


@dataclass(frozen=True)
class Automaton:
    """Transitions from state and symbol to state.

    Most states have few, so all share one table: those of a state lie from its
    ``base`` on, one place per symbol, between those of others.  ``owner`` tells
    whose each place is.
    """

    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray

    def follow(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The next states, dead where there is no transition; the padding symbol changes nothing."""
        place = self.base[state] + symbol
        after = np.where(self.owner[place] == state, self.target[place], _DEAD)
        return np.where(symbol == 0, state, after)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the symbol of every character, and one automaton each."""

    languages: list[str]
    symbols: np.ndarray
    automata: list[Automaton]


def _interleaved(follow: list[dict[int, int]], width: int) -> Automaton:
    """The transitions in one table: states with several first, single ones in the gaps."""
    taken = bytearray(4 * width)
    base = np.zeros(len(follow), dtype=np.int32)
    at, single = width, False
    for state in sorted(range(len(follow)), key=lambda s: -len(follow[s])):
        symbols = follow[state]
        if not symbols:
            break
        if len(symbols) == 1 and not single:
            at, single = width, True
        lowest = min(symbols)
        at = taken.find(0, at)
        while any(taken[at - lowest + s] for s in symbols):
            at = taken.find(0, at + 1)
        base[state] = at - lowest
        for s in symbols:
            taken[at - lowest + s] = 1
        if at + 2 * width > len(taken):
            taken.extend(bytes(len(taken)))
    owner = np.full(len(taken), -1, dtype=np.int32)
    target = np.zeros(len(taken), dtype=np.int32)
    for state, symbols in enumerate(follow):
        for symbol, to in symbols.items():
            owner[base[state] + symbol], target[base[state] + symbol] = state, to
    return Automaton(base, owner, target)


def suffix_automaton(text: np.ndarray, width: int) -> Automaton:
    """The automaton of all substrings of ``text``, whose symbols are below ``width``."""
    follow: list[dict[int, int]] = [{}, {}]
    link, length = [0, 0], [0, 0]
    last = _ROOT
    for symbol in text.tolist():
        now = len(follow)
        follow.append({})
        link.append(_ROOT)
        length.append(length[last] + 1)
        at = last
        while at and symbol not in follow[at]:
            follow[at][symbol] = now
            at = link[at]
        if at:
            to = follow[at][symbol]
            if length[to] == length[at] + 1:
                link[now] = to
            else:
                copy = len(follow)
                follow.append(dict(follow[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = link[now] = copy
                while at and follow[at].get(symbol) == to:
                    follow[at][symbol] = copy
                    at = link[at]
        last = now
    return _interleaved(follow, width)


def _points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)


def _symbol_table(sample: str) -> np.ndarray:
    """Every character's symbol; letters fold to lower case, all others are gaps."""
    points, counts = np.unique(_points(sample.lower().encode()), return_counts=True)
    letters = [p for p in points[np.argsort(-counts, kind="stable")].tolist() if chr(p).isalpha()][:_OWN]
    own = {p: 2 + _SHARED + i for i, p in enumerate(letters)}
    table = np.ones(0x110000, dtype=np.uint8)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = ord(char.lower()[0])
            table[point] = own.get(low, 2 + low % _SHARED)
    return table


def learn_languages(
    labelled: DataFrame, *, documents_per_language: int = 300, characters_per_document: int = 150
) -> LanguageModel:
    """A model from ``text`` and ``lang``.

    It is fitted on a sample of at most ``documents_per_language`` distinct texts of
    each language, in order of their hash, and ``characters_per_document``
    characters of each, taken at a place that the hash decides.
    """
    place = F.xxhash64("text")
    usable = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", place.alias("place"), "text")
    begin = F.pmod("place", F.greatest(F.length("text") - characters_per_document, F.lit(1))).cast("int") + 1
    excerpt = usable.filter(F.length("text") > 0).select(
        "lang", "place", F.substring("text", begin, F.lit(characters_per_document)).alias("text")
    )
    # Copies of a text share its hash and excerpt, and would crowd out other texts.
    excerpt = excerpt.distinct()
    order = Window.partitionBy("lang").orderBy("place", "text")
    rows = excerpt.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= documents_per_language).collect()
    samples: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["n"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    joined = {lang: " ".join(texts) for lang, texts in sorted(samples.items())}
    symbols = _symbol_table(" ".join(joined.values()))
    width = int(symbols.max()) + 1
    automata = []
    for text in joined.values():
        line = symbols[_points(text.encode())]
        automata.append(suffix_automaton(line[_one_gap(line)], width))
    return LanguageModel(list(joined), symbols, automata)


def _one_gap(symbols: np.ndarray) -> np.ndarray:
    """Marks all symbols but gaps that follow a gap."""
    return (symbols != 1) | (np.concatenate(([0], symbols[:-1])) != 1)


def phrase_counts(model: LanguageModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of each text by language, and its symbols; a null counts as empty."""
    data, offsets = buffers(column)
    phrases = np.zeros((len(column), len(model.languages)), dtype=np.int64)
    symbols = np.zeros(len(column), dtype=np.int64)
    for first, last in parts(offsets):
        own = data[offsets[first] : offsets[last]]
        if not len(own):
            continue
        leads = np.concatenate(([0], np.cumsum((own & 0xC0) != 0x80)))
        bounds = leads[offsets[first : last + 1] - offsets[first]]
        line = model.symbols[_points(own.tobytes())]
        keep = _one_gap(line)
        bounds = np.concatenate(([0], np.cumsum(keep)))[bounds]
        line = line[keep]
        sizes = np.diff(bounds)
        rows = -(-sizes // _LINE)
        text = np.repeat(np.arange(len(sizes)), rows)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
        begin = bounds[text] + nth * _LINE
        length = np.minimum(bounds[text + 1] - begin, _LINE)
        at = begin[:, None] + np.arange(_LINE)
        padded = np.where(np.arange(_LINE) < length[:, None], line[np.minimum(at, len(line) - 1)], 0).T.astype(np.int64)
        for number, automaton in enumerate(model.automata):
            state = np.full(len(text), _ROOT, dtype=np.int64)
            count = np.ones(len(text), dtype=np.int64)
            for step in padded:
                after = automaton.follow(state, step)
                ended = np.flatnonzero(after == _DEAD)
                count[ended] += 1
                again = automaton.follow(np.full(len(ended), _ROOT), step[ended])
                after[ended] = np.where(again == _DEAD, _ROOT, again)
                state = after
            phrases[first:last, number] = np.bincount(text, count, len(sizes))
        symbols[first:last] = sizes
    return phrases, symbols


def has_letter() -> Column:
    """Whether ``text`` has a letter; false for null."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``documents`` with ``lang_pred`` and ``score`` added.

    ``lang_pred`` is the language whose sample needs the fewest phrases, the
    first by name on ties, and ``und`` for texts that are null or have no
    letter, or if no language was learned.  ``score`` runs from 0 (undetermined)
    over 0.5 (two languages fit alike) to 1.  Only ``text`` decides.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            phrases, _ = phrase_counts(known, batch.column("text"))
            ordered = np.sort(phrases, axis=1)
            second = ordered[:, min(1, phrases.shape[1] - 1)]
            score = second / np.maximum(ordered[:, 0] + second, 1) if phrases.shape[1] > 1 else np.ones(len(phrases))
            names = pa.array(known.languages).take(pa.array(phrases.argmin(axis=1)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, names, pa.array(score, pa.float64())], names=[*batch.schema.names, "lang_pred", "score"]
            )

    def undetermined(rows: DataFrame) -> DataFrame:
        return rows.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    if not model.languages:
        return undetermined(documents)
    schema = documents.drop("lang_pred", "score").schema.add("lang_pred", "string").add("score", "double")
    found = documents.drop("lang_pred", "score").mapInArrow(identify, schema)
    return found.withColumns(
        {
            "lang_pred": F.when(has_letter(), F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(has_letter(), F.col("score")).otherwise(0.0),
        }
    )
