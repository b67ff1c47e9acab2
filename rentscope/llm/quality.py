"""Quality rules: plain limits, and robust multivariate outliers.

Every text gets a vector of transformed statistics.  For each language and
source, or for a wider group where those have few documents, the minimum
covariance determinant method estimates what is usual there: it looks for the
part of the documents whose covariance is smallest, by repeatedly keeping the
nearest ones and estimating again, so that outliers do not hide themselves.
Texts at a large Mahalanobis distance are rejected.

All steps are column expressions.  Distances are counted in narrow bins together
with the sums that means and covariances need, so each step is one aggregation
whose result has a few rows per group, however many documents a source has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.runtime import stored

_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
_SPACE_RUN = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"

# Deviation below which differences in a statistic do not count, by place in the vector.
_LEAST_DEVIATION = (0.5, 0.1, 0.5, 0.1, 0.2)
_SIZE = len(_LEAST_DEVIATION)
_BINS_PER_DOUBLING = 8
# Squared distances below which half and three quarters of normal vectors of this size lie.
_USUAL_MEDIAN, _USUAL_QUARTILE = 4.35, 6.63


def _repeat_words() -> Column:
    """Words inside runs of three that occur more than once, from ``ordered`` runs."""

    def shared(run: Column, at: Column) -> Column:
        before, after = F.get("ordered", at - 1)["run"], F.get("ordered", at + 1)["run"]
        return F.coalesce(run["run"] == before, F.lit(False)) | F.coalesce(run["run"] == after, F.lit(False))

    starts = F.sort_array(F.transform(F.filter("ordered", shared), lambda run: run["at"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("reached"), F.lit(0).alias("n")),
        lambda a, at: F.struct((at + 3).alias("reached"), (a["n"] + at + 3 - F.greatest(a["reached"], at)).alias("n")),
    )["n"]


def text_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` without ``text`` but with counts of its words, symbols and repetitions.

    Words are runs of anything but ASCII white space.  ``word_chars`` counts their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_lines`` the lines
    with a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words inside runs of three words that occur at least
    twice in the text.  All are 0 for null and empty texts.
    """
    text = F.coalesce("text", F.lit(""))
    hashes = F.transform(F.filter(F.split(text, _SPACE_RUN), lambda w: w != ""), lambda w: F.xxhash64(w))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    room = F.size("hashes") - 2
    runs = F.when(
        room > 0, F.transform(F.sequence(F.lit(1), room), lambda at: F.xxhash64(F.slice("hashes", at, 3)))
    ).otherwise(F.array().cast("array<bigint>"))
    ordered = F.sort_array(F.transform("runs", lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
    # Most texts repeat nothing; only the others are sorted.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    return (
        documents.withColumns(
            {
                "hashes": hashes,
                "lines": lines,
                "word_chars": F.length(F.translate(text, _SPACES, "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long"),
            }
        )
        .drop("text")
        .withColumns(
            {
                "runs": runs,
                "n_words": F.size("hashes").cast("long"),
                "n_lines": F.size("lines").cast("long"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            }
        )
        .drop("hashes", "lines")
        .withColumn("ordered", F.when(repeats, ordered))
        .drop("runs")
        .withColumn("n_repeat_words", F.when(F.col("ordered").isNotNull(), _repeat_words()).otherwise(0).cast("long"))
        .drop("ordered")
    )


def _vector() -> list[Column]:
    words = F.col("n_words")
    return [
        F.log(words),
        F.log(F.col("word_chars") / words),
        F.log1p(100 * F.col("n_symbols") / words),
        F.sqrt(F.col("n_repeat_words") / words),
        F.sqrt(F.col("n_dup_lines") / F.col("n_lines")),
    ]


def _distances(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """``vectors`` with the squared Mahalanobis distance to their group's estimate."""
    joined = vectors.join(estimates, "group")
    for i in range(_SIZE):
        rest = F.col("x")[i] - F.col("center")[i]
        for j in range(i):
            rest = rest - F.col("root")[i * _SIZE + j] * F.col(f"z{j}")
        joined = joined.withColumn(f"z{i}", rest / F.col("root")[i * _SIZE + i])
    distance = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(1, _SIZE)), F.col("z0") * F.col("z0"))
    return joined.withColumn("distance", distance).drop("center", "root", *(f"z{i}" for i in range(_SIZE)))


def _binned(distances: DataFrame, *sums: Column) -> DataFrame:
    """Counts and sums by group and bin of distance, with the documents before each bin."""
    place = F.floor(_BINS_PER_DOUBLING * F.log2(F.greatest("distance", F.lit(2.0**-20)))).alias("bin")
    counted = distances.groupBy("group", place).agg(F.count("*").alias("n"), *sums)
    nearer = Window.partitionBy("group").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    return counted.withColumns(
        {"before": F.coalesce(F.sum("n").over(nearer), F.lit(0)), "total": F.sum("n").over(Window.partitionBy("group"))}
    )


def _concentrated(vectors: DataFrame, estimates: DataFrame, share: float) -> DataFrame:
    """Center and covariance root of the nearest ``share`` of each group's documents."""
    x, pairs = F.col("x"), [(i, j) for i in range(_SIZE) for j in range(i + 1)]
    sums = [F.sum(x[i]).alias(f"s{i}") for i in range(_SIZE)]
    sums += [F.sum(x[i] * x[j]).alias(f"s{i}_{j}") for i, j in pairs]
    nearest = _binned(_distances(vectors, estimates), *sums).filter(F.col("before") < share * F.col("total"))
    names = [f"s{i}" for i in range(_SIZE)] + [f"s{i}_{j}" for i, j in pairs]
    out = nearest.groupBy("group").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in names))
    # The lower triangular root of the covariance, column by column.
    for i, j in pairs:
        entry = F.col(f"s{i}_{j}") / F.col("n") - F.col(f"s{i}") * F.col(f"s{j}") / (F.col("n") * F.col("n"))
        for k in range(j):
            entry = entry - F.col(f"r{i}_{k}") * F.col(f"r{j}_{k}")
        if i == j:
            least = _LEAST_DEVIATION[i] ** 2
            entry = F.sqrt(F.greatest(entry, F.lit(0.0)) + least)
        else:
            entry = entry / F.col(f"r{j}_{j}")
        out = out.withColumn(f"r{i}_{j}", entry)
    root = [F.col(f"r{i}_{j}") if j <= i else F.lit(0.0) for i in range(_SIZE) for j in range(_SIZE)]
    center = [F.col(f"s{i}") / F.col("n") for i in range(_SIZE)]
    return out.select("group", F.array(*center).alias("center"), F.array(*root).alias("root"))


def _judges(vectors: DataFrame, least_group: int) -> DataFrame:
    """For each narrowest group ``own`` the first of its ``groups`` with ``least_group`` documents or more."""
    counts = stored(vectors.groupBy("groups").agg(F.count("*").alias("n")), "group-sizes")
    levels = counts.select(F.col("groups")[0].alias("own"), "n", F.posexplode("groups").alias("level", "group"))
    large = levels.groupBy("group").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_group).select("group")
    return levels.join(large, "group").groupBy("own").agg(F.min_by("group", "level").alias("group"))


def _first_estimates(vectors: DataFrame) -> DataFrame:
    """Medians and interquartile ranges of each group."""
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(_SIZE)]
    center = F.array(*(F.col(f"q{i}")[1] for i in range(_SIZE)))
    spread = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.35, F.lit(d)) for i, d in enumerate(_LEAST_DEVIATION)]
    root = F.array(*(spread[i] if i == j else F.lit(0.0) for i in range(_SIZE) for j in range(_SIZE)))
    return vectors.groupBy("group").agg(*quartiles).select("group", center.alias("center"), root.alias("root"))


def _tails(distances: DataFrame, most_distance: float) -> DataFrame:
    """Scale and limit of each group's distances, from the median and upper quartile of all its documents.

    Differences below the least deviations do not count, so distances are never
    scaled up.  A group whose quartile lies further out than that of normal data
    has a heavier tail, and its limit lies further out in proportion.
    """

    def reached(share: float) -> Column:
        last = F.max(F.when(F.col("before") < share * F.col("total"), F.struct("bin", "before", "n", "total")))
        place = last["bin"] + (share * last["total"] - last["before"]) / last["n"]
        return F.pow(F.lit(2.0), place / _BINS_PER_DOUBLING)

    out = _binned(distances).groupBy("group").agg(reached(0.5).alias("median"), reached(0.75).alias("quartile"))
    scale = F.greatest(F.col("median") / _USUAL_MEDIAN, F.lit(1.0))
    weight = (F.col("quartile") / F.col("scale") - _USUAL_MEDIAN) / (_USUAL_QUARTILE - _USUAL_MEDIAN)
    limit = _USUAL_MEDIAN + F.greatest(weight, F.lit(1.0)) * (most_distance - _USUAL_MEDIAN)
    return out.withColumn("scale", scale).select("group", "scale", limit.alias("limit"))


def judge_quality(
    documents: DataFrame,
    *,
    by: Sequence[str] = ("lang", "source"),
    least_words: int = 50,
    most_repeated_percent: int = 50,
    share: float = 0.75,
    steps: int = 4,
    most_distance: float = 20.5,
    least_group: int = 100,
) -> DataFrame:
    """The statistics of every document, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``least_words`` words, or with more
    than ``most_repeated_percent`` per cent of them in repeated runs.  The others
    are compared within their group of equal ``by`` columns (a null is a value of
    its own).  ``distance`` is the squared Mahalanobis distance to the center of
    the most concentrated ``share`` of the group, scaled down where its median is
    above that of normal data.  Documents beyond ``most_distance``, which one in a
    thousand normal vectors exceeds, are not kept; in groups with heavier tails
    than normal data the limit is wider in proportion.  Groups of fewer than
    ``least_group`` documents say too little about what is usual, so theirs are
    compared with all documents that agree on all ``by`` columns but the last, and
    so on up to all documents.  Only if those are too few as well, distances are
    null and documents are kept.  Repeated rows are repeated.
    """
    # From the narrowest group to all documents; the number tells groups of different width apart.
    groups = [F.concat(F.lit(f"{n} "), F.to_json(F.struct(*by[:n]))) for n in range(len(by), 0, -1)]
    counted = text_statistics(documents.select("doc_id", "text", F.array(*groups, F.lit("0")).alias("groups")))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed), "text-statistics")
    vectors = counted.filter("NOT base_failed AND n_words > 0").withColumn("x", F.array(*_vector()))
    judges = stored(_judges(vectors, least_group), "judges")
    members = vectors.withColumn("group", F.explode("groups")).join(judges.select("group").distinct(), "group", "left_semi")
    estimates = stored(_first_estimates(members), "estimates")
    for _ in range(steps):
        estimates = stored(_concentrated(members, estimates, share), "estimates")
    known = stored(estimates.join(_tails(_distances(members, estimates), most_distance), "group"), "estimates")
    unjudged = {"distance": F.lit(None).cast("double"), "limit": F.lit(None).cast("double")}
    usual = counted.filter("base_failed OR n_words = 0").withColumns(unjudged)
    vectors = vectors.withColumn("own", F.col("groups")[0])
    judged = _distances(vectors.join(judges, "own"), known)
    judged = judged.withColumn("distance", F.col("distance") / F.col("scale")).drop("x", "scale", "own", "group")
    few = vectors.join(judges, "own", "left_anti").drop("x", "own").withColumns(unjudged)
    whole = usual.unionByName(judged).unionByName(few)
    near = F.coalesce(F.col("distance") <= F.col("limit"), F.lit(True))
    return whole.withColumn("kept", ~F.col("base_failed") & near).drop("groups", "limit")
