"""Credentials in texts: known patterns, and strings too random to be words.

Patterns find assignments to telling names, access keys and long hexadecimal
numbers.  Other long unbroken strings go through a battery of tests.  Each
string's encoding is inferred from its characters, then

* a chi-squared statistic compares its characters with a uniform alphabet,
* a runs test counts changes between lower case, upper case and digits,
* the serial correlation of neighbouring characters rules out counting
  sequences and repetitions.

The first two give the probability that written text of the same length looks
as random.  Strings of similar length are judged together, and a limit on the
share of false discoveries decides how small that probability must be: short
strings carry little evidence and need to stand out more.

All steps are column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.runtime import bind, stored

_ASSIGNMENT = (
    r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
# By kind, in order of rank: the pattern, and the least length of what counts.
PATTERNS = {
    "assign": _ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
_LEAST_VALUE = 6
_CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = (*PATTERNS, "random")

# Encodings from narrow to wide: pattern and size of the alphabet.  Strings of
# digits or of letters in one case are numbers and words, never taken for random.
_ENCODINGS = (
    (r"^([0-9a-f]+|[0-9A-F]+)$", 16),
    (r"^[A-Z2-7]+=*$", 32),
    (r"^([0-9a-z]+|[0-9A-Z]+)$", 36),
    (r"^[0-9A-Za-z]+$", 62),
    (r"^.*$", 64),
)
_PLAIN = r"^([0-9]+|[a-z]+|[A-Z]+)$"
# In written text: the chance that two characters are equal, and that one is of
# another kind (lower case, upper case, digit) than the one before.
_TEXT_REPEAT, _TEXT_CHANGE = 0.065, 0.12
# Evidence is counted in steps of 1 / _STEPS, up to _MOST.
_STEPS, _MOST = 4, 60
# Characters per block when texts are put together again.
_BLOCK = 512


def _occurrences(documents: DataFrame) -> DataFrame:
    """``doc_id, text_id, kind, start, end, match`` of all matches of all patterns.

    Splitting a text at a pattern gives what lies between its matches, so the
    running sum of both lengths gives their places.
    """
    found = []
    for kind, pattern in (PATTERNS | {"random": _CANDIDATE}).items():
        matches = F.regexp_extract_all("text", F.lit(pattern), 0)
        between = F.split("text", pattern, -1)
        both = F.when(F.col("text").rlike(pattern), F.arrays_zip(matches.alias("match"), between.alias("between")))
        found.append(F.struct(F.lit(kind).alias("kind"), both.alias("parts")))
    listed = documents.select("doc_id", F.xxhash64("text").alias("text_id"), F.explode(F.array(*found)).alias("found"))
    rows = listed.filter("found.parts IS NOT NULL").select(
        "doc_id", "text_id", "found.kind", F.posexplode("found.parts").alias("nth", "part")
    )
    order = Window.partitionBy("doc_id", "text_id", "kind").orderBy("nth")
    match, length = F.col("part.match"), F.length("part.match")
    end = F.sum(F.length("part.between") + F.coalesce(length, F.lit(0))).over(order)
    return (
        rows.distinct()
        .withColumn("end", end)
        .filter(match.isNotNull())
        .select("doc_id", "text_id", "kind", (F.col("end") - length).alias("start"), "end", match.alias("match"))
    )


def _tail_digits(z: Column) -> Column:
    """-log10 of the normal probability above ``z``; 0.3 for all ``z`` below 0."""
    z = F.greatest(z, F.lit(0.0))
    return (z * z / 2 + F.log(z + F.sqrt(z * z + 8 / math.pi)) - math.log(2 / math.pi) / 2) / math.log(10)


def _changes(codes: str) -> Column:
    """How often neighbouring characters are of different kinds, symbols left out."""
    kinds = F.filter(
        F.transform(codes, lambda c: F.when(c < 58, F.when(c > 47, 0)).when(c < 91, 1).when(c > 96, 2)), lambda k: k.isNotNull()
    )
    return F.aggregate(
        kinds,
        F.struct(F.lit(None).cast("int").alias("last"), F.lit(0).alias("n")),
        lambda a, k: F.struct(k.alias("last"), (a["n"] + F.coalesce((a["last"] != k).cast("int"), F.lit(0))).alias("n")),
    )["n"]


def randomness(strings: DataFrame) -> DataFrame:
    """``strings`` with test results for each ``match``.

    ``evidence`` is -log10 of the probability that written text of this length
    looks as random, and 0 for strings that are plainly not random.
    """
    n = F.length("match").cast("double")
    alphabet = F.coalesce(*(F.when(F.col("match").rlike(pattern), float(size)) for pattern, size in _ENCODINGS))
    codes = F.transform(F.filter(F.split("match", ""), lambda c: c != ""), lambda c: F.ascii(c))
    squares = F.aggregate(
        F.array_distinct("codes"),
        F.lit(0.0),
        lambda total, c: total + F.pow(F.length("match") - F.length(F.replace("match", F.char(c), F.lit(""))), F.lit(2)),
    )
    mean = F.aggregate("codes", F.lit(0.0), lambda total, c: total + c) / n
    variance = F.aggregate("codes", F.lit(0.0), lambda total, c: total + F.pow(c - F.col("mean"), F.lit(2)))
    products = F.aggregate(
        "codes",
        F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("sum")),
        lambda a, c: F.struct((c - F.col("mean")).alias("last"), (a["sum"] + a["last"] * (c - F.col("mean"))).alias("sum")),
    )["sum"]
    tested = (
        strings.withColumns({"n": n, "alphabet": alphabet, "codes": codes})
        .withColumns({"chi_squared": F.col("alphabet") * squares / n - n, "changes": _changes("codes"), "mean": mean})
        .withColumn("serial", F.coalesce(F.try_divide(products, variance), F.lit(1.0)))
    )
    n, alphabet, chi_squared = F.col("n"), F.col("alphabet"), F.col("chi_squared")
    # The statistic of written text: its equal pairs are more than a uniform alphabet has.
    written = alphabet * (1 + (n - 1) * _TEXT_REPEAT) - n
    even = (written - chi_squared) / (alphabet * F.sqrt(2 * _TEXT_REPEAT * (n - 1) / n))
    mixed = (F.col("changes") - (n - 1) * _TEXT_CHANGE) / F.sqrt((n - 1) * _TEXT_CHANGE * (1 - _TEXT_CHANGE))
    possible = (
        ~F.col("match").rlike(_PLAIN)
        & (chi_squared <= alphabet - 1 + 6 * F.sqrt(2 * (alphabet - 1)))
        & (F.abs("serial") * F.sqrt(n) <= 4)
    )
    evidence = F.when(possible, _tail_digits((even + mixed) / math.sqrt(2))).otherwise(0.0)
    return tested.withColumn("evidence", evidence).drop("codes", "mean")


def _discoveries(tested: DataFrame, false_share: float) -> DataFrame:
    """The rows of ``tested`` that stand out among strings of similar length.

    Of the ``m`` strings in a length class, ``m * 10 ** -evidence`` written ones
    reach a given evidence by chance.  The bar is the lowest evidence at which
    these are at most ``false_share`` of all strings that reach it.
    """
    classed = tested.withColumns(
        {
            "class": F.floor(2 * F.log2("n")),
            "step": F.least(F.floor(F.col("evidence") * _STEPS), F.lit(_MOST * _STEPS)),
        }
    )
    # At most one row per class and step.
    counts = classed.groupBy("class", "step").agg(F.count("*").alias("n"))
    above = Window.partitionBy("class").orderBy(F.desc("step"))
    reach, total = F.sum("n").over(above), F.sum("n").over(Window.partitionBy("class"))
    bars = (
        counts.select("class", "step", reach.alias("reach"), total.alias("total"))
        .filter(F.col("total") * F.pow(F.lit(10.0), -F.col("step") / _STEPS) <= false_share * F.col("reach"))
        .groupBy("class")
        .agg(F.min("step").alias("bar"))
    )
    return classed.join(bars, "class").filter(F.col("step") >= F.col("bar"))


def find_secrets(documents: DataFrame, *, false_share: float = 0.01) -> DataFrame:
    """``doc_id, text_id, spans`` for every text in which something was found.

    ``spans`` holds ``(start, rank, end, kind)`` in order of start and then of
    ``KINDS``; places count characters and ``end`` is exclusive.  Spans of different
    kinds may overlap.  ``text_id`` is the ``xxhash64`` of the text; rows equal in
    both ids share one result.  Null and empty texts have none.
    """
    found = stored(_occurrences(documents), "secret-candidates")
    value = F.regexp_extract("match", _ASSIGNMENT, 2)
    known = found.filter("kind != 'random'").filter((F.col("kind") != "assign") | (F.length(value) >= _LEAST_VALUE))
    random = _discoveries(randomness(found.filter("kind = 'random'")), false_share)
    columns = ("doc_id", "text_id", "kind", "start", "end")
    spans = known.select(*columns).union(random.select(*columns))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return spans.groupBy("doc_id", "text_id").agg(
        F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans")
    )


def with_secrets(documents: DataFrame, *, false_share: float = 0.01) -> DataFrame:
    """The rows of ``documents`` with the column ``spans`` of ``find_secrets``, empty if nothing was found."""
    found = find_secrets(documents, false_share=false_share)
    # Hashed before the join, so that texts travel only if the caller reads them. Findings
    # grow with the documents, so they are never broadcast.
    keyed = documents.drop("spans").withColumn("_text_hash", F.xxhash64("text"))
    same = keyed["doc_id"].eqNullSafe(found["doc_id"]) & (keyed["_text_hash"] == found["text_id"])
    none = F.array().cast(found.schema["spans"].dataType)
    return keyed.join(found.hint("merge"), same, "left").select(
        *(keyed[c] for c in documents.columns if c != "spans"), F.coalesce(found["spans"], none).alias("spans")
    )


def _struck_out(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with ``mark`` for every span, or for several that overlap."""
    places = F.struct(
        F.array_sort(F.transform(spans, lambda s: s["start"])).alias("starts"),
        F.array_sort(F.transform(spans, lambda s: s["end"])).alias("ends"),
        # Places are looked up from the start of their block, not of the text.
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0)).alias("blocks"),
    )

    def cuts(p: Column) -> Column:
        # Both lists ascend: by the n-th start, all earlier spans have ended if n ends lie before it.
        starts = F.filter(p["starts"], lambda s, n: (n == 0) | (F.get(p["ends"], n - 1) <= s))
        ends = F.filter(p["ends"], lambda e, n: F.coalesce(F.get(p["starts"], n + 1) >= e, F.lit(True)))
        return F.struct(starts.alias("starts"), ends.alias("ends"), p["blocks"].alias("blocks"))

    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / _BLOCK).cast("int")
        touched = F.slice(blocks, first + 1, F.floor(end / _BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(touched, ""), (start - first * _BLOCK + 1).cast("int"), (end - start).cast("int"))

    def joined(c: Column) -> Column:
        before = F.transform(
            c["starts"],
            lambda s, n: F.concat(between(c["blocks"], F.coalesce(F.get(c["ends"], n - 1), F.lit(0).cast("long")), s), F.lit(mark)),
        )
        after = between(c["blocks"], F.element_at(c["ends"], -1), F.size(c["blocks"]).cast("long") * _BLOCK)
        return F.array_join(F.concat(before, F.array(after)), "")

    return bind(bind(places, cuts), joined)


def redact_secrets(documents: DataFrame, *, mark: str = "[secret]", false_share: float = 0.01) -> DataFrame:
    """``documents`` with every found span in ``text`` replaced by ``mark``; no row is dropped."""
    marked = with_secrets(documents, false_share=false_share)
    text = F.when(F.size("spans") > 0, _struck_out(F.col("text"), F.col("spans"), mark)).otherwise(F.col("text"))
    return marked.withColumn("text", text).select(*documents.columns)
