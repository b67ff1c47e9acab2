"""Repair of conversations whose turns break the order that training expects.

A conversation should be empty or have an optional system turn followed by pairs
of user and assistant.  A generalised LR parser reads the roles and may also
delete a turn, give it another role or insert one, each at a cost.  All readings
advance together in a graph-structured stack: a pair is reduced as soon as it
closes, so readings with the same top accept the same continuations, and of those
only the least by (cost, edits) goes on.

Turns are sorted over the whole cluster, and a long conversation may spread over
several tasks.  A task that starts inside one parses its turns from every top; these
maps from top to top are then joined in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.runtime import ship_package, stored

START, SYSTEM, USER, PAIRS = range(4)
_SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): PAIRS, (PAIRS, "u"): USER}
_COMPLETE = (START, PAIRS)
_LEGAL = ("su", "ua", "au")
# Edits by their letters: keep, rerole, delete, insert.
_REROLE, _DELETE, _INSERT, _TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
_WHITE = " \t\n\v\f\r"
# Turns after which the edits that all readings share are put aside, and rows per output batch.
_STRETCH = 256
_BATCH = 10_000

# A reading of the turns so far: cost, letters of its edits, and the role initial each gives.
Reading = tuple[int, str, str]
Tops = dict[int, Reading]


def _offer(tops: Tops, top: int, reading: Reading) -> bool:
    if top in tops and tops[top] <= reading:
        return False
    tops[top] = reading
    return True


def with_inserts(tops: Tops) -> Tops:
    """All tops that inserted turns can reach."""
    out, queue = dict(tops), list(tops)
    while queue:
        top = queue.pop()
        cost, edits, roles = out[top]
        for role in ROLES:
            to = _SHIFT.get((top, role))
            if to is not None and _offer(out, to, (cost + _INSERT, edits + "I", roles + role)):
                queue.append(to)
    return out


def _read(tops: Tops, initial: str, fault: str | None) -> Tops:
    """The tops after one more turn."""
    out: Tops = {}
    for top, (cost, edits, roles) in with_inserts(tops).items():
        _offer(out, top, (cost + _DELETE, edits + "D", roles + "-"))
        if fault in ("blank", "duplicate"):
            continue
        extra = _TRUNCATED if fault == "truncated" else 0
        for role in {initial, *ROLES}:
            to = _SHIFT.get((top, role))
            if to is not None:
                own = (cost + extra, "K") if role == initial else (cost + extra + _REROLE, "R")
                _offer(out, to, (own[0], edits + own[1], roles + role))
    return out


def parse(turns: Iterable[tuple[str, str | None]], top: int = START) -> Tops:
    """The best reading of ``(role initial, fault)`` turns for every top it can end with."""
    tops: Tops = {top: (0, "", "")}
    turns, shared = iter(turns), []
    while stretch := list(islice(turns, _STRETCH)):
        for initial, fault in stretch:
            tops = _read(tops, initial, fault)
        n = len(commonprefix([edits for _, edits, _ in tops.values()]))
        some = next(iter(tops.values()))
        shared.append((some[1][:n], some[2][:n]))
        tops = {to: (cost, edits[n:], roles[n:]) for to, (cost, edits, roles) in tops.items()}
    edits, roles = ("".join(s) for s in zip(*shared, strict=True)) if shared else ("", "")
    return {to: (cost, edits + e, roles + r) for to, (cost, e, r) in tops.items()}


def best_reading(pieces: Iterable[dict[int, Tops]]) -> Reading:
    """The cheapest complete reading of consecutive pieces, each parsed from every top."""
    tops: Tops = {START: (0, "", "")}
    for piece in pieces:
        following: Tops = {}
        for top, (cost, edits, roles) in tops.items():
            for to, (more, e, r) in piece.get(top, {}).items():
                _offer(following, to, (cost + more, edits + e, roles + r))
        tops = following
    return min(reading for top, reading in with_inserts(tops).items() if top in _COMPLETE)


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, _BATCH)):
        arrays = [pa.array(c, type=f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def _fault(repeated: Column) -> Column:
    """The first fault of a turn: ``blank``, ``duplicate``, ``truncated`` or none."""
    said = F.rtrim(F.col("text"), F.lit(_WHITE))
    return (
        F.when(said == "", F.lit("blank"))
        .when(repeated, F.lit("duplicate"))
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), F.lit("truncated"))
    )


def _edits(turns: DataFrame) -> DataFrame:
    """One row per edit of the sorted ``turns``: which turn it concerns, and the role it gives."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    text, number = pa.string(), pa.int64()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed(rows: Iterator[tuple]) -> Iterator[tuple]:
            for _, own in groupby(rows, key=lambda r: r[0]):
                # Only the first conversation of a sorted part can have begun before it.
                tops = range(4)
                for conv_id, group in groupby(own, key=lambda r: r[1]):
                    group = list(group)
                    initials = "".join(r[3] for r in group)
                    for top in tops:
                        for to, reading in parse(((r[3], r[4]) for r in group), top).items():
                            yield (conv_id, group[0][2], initials, top, to, *reading)
                    tops = (START,)

        first = next(batches, None)
        if first is None:
            return
        fields = [("conv_id", first.schema.field("conv_id").type), ("at", number), ("initials", text), ("top", pa.int32())]
        fields += [("to", pa.int32()), ("cost", number), ("edits", text), ("roles", text)]
        rows = _tuples(batch for some in ((first,), batches) for batch in some)
        yield from _batches(parsed(rows), pa.schema(fields))

    def unrolled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
            for conv_id, group in groupby(rows, key=lambda r: r[0]):
                maps, initials, places = [], "", []
                for (at, own), readings in groupby(group, key=lambda r: r[1:3]):
                    piece: dict[int, Tops] = {}
                    for _, _, _, top, to, *reading in readings:
                        piece.setdefault(top, {})[to] = tuple(reading)
                    maps.append(piece)
                    initials += own
                    places.extend(range(at, at + len(own)))
                _, edits, roles = best_reading(maps)
                nth, step = 0, 0
                for edit, role in zip(edits, roles, strict=True):
                    if edit == "I":
                        yield conv_id, places[nth] if nth < len(places) else places[-1] + 1, step, edit, role, False
                        step += 1
                    else:
                        yield conv_id, places[nth], step, edit, role, nth > 0 and initials[nth - 1 : nth + 1] not in _LEGAL
                        nth, step = nth + 1, 0

        first = next(batches, None)
        if first is None:
            return
        fields = [("conv_id", first.schema.field("conv_id").type), ("at", number), ("step", number), ("edit", text)]
        fields += [("given", text), ("illegal", pa.bool_())]
        rows = _tuples(batch for some in ((first,), batches) for batch in some)
        yield from _batches(edited(rows), pa.schema(fields))

    # Numbers of rows name their sorted part in the high bits.
    part = F.shiftright("at", 33).alias("part")
    initial = F.rpad(F.left("role", F.lit(1)), 1, " ").alias("initial")
    light = turns.select(part, "conv_id", "at", initial, "fault").repartition("part").sortWithinPartitions("at")
    maps = light.mapInArrow(
        pieces, f"conv_id {kind}, at long, initials string, top int, to int, cost long, edits string, roles string"
    )
    return (
        maps.repartition("conv_id")
        .sortWithinPartitions("conv_id", "at")
        .mapInArrow(unrolled, f"conv_id {kind}, at long, step long, edit string, given string, illegal boolean")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations ``conv_id, turn, role, text``, at least cost.

    Returns ``conv_id, at, step, turn, fault, illegal, edit, role, text``; by ``at`` and
    ``step`` the rows of a conversation are in order, and those whose ``edit`` isn't
    ``D`` are the repaired conversation.  Edits are ``K`` (keep), ``R`` (another role,
    cost 1), ``D`` (delete, cost 2; always for blank turns and repeats) and ``I``
    (insert an empty turn, cost 5); a truncated turn that stays costs 5 more.
    ``illegal`` marks turns that may not follow the one before.

    Turns are taken in the order of ``turn``, nulls first, then role and text.  A null
    role or text counts as empty, and turns without ``conv_id`` as one conversation.
    Other columns are left out.
    """
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    judged = rows.withColumn("nth", F.row_number().over(earlier)).withColumn("fault", _fault(F.col("nth") > 1)).drop("nth")
    keys = ("conv_id", "turn", "role")
    ordered = judged.repartitionByRange(*keys).sortWithinPartitions(*keys, "text")
    placed = stored(ordered.withColumn("at", F.monotonically_increasing_id()), "turns")
    edits = stored(_edits(placed), "edits")
    given = F.when(F.col("given") == "u", ROLES["u"]).otherwise(ROLES["a"])
    columns = ("conv_id", "at", "step", "turn", "fault", "illegal", "edit")
    stay = edits.filter("edit != 'I'").drop("conv_id").join(placed, "at")
    role = F.when(F.col("edit") == "R", given).otherwise(F.col("role"))
    inserted = edits.filter("edit = 'I'").select("conv_id", "at", "step", "illegal", "edit", given.alias("role"), F.lit("").alias("text"))
    return stay.select(*columns, role.alias("role"), "text").unionByName(inserted, allowMissingColumns=True)


def repair_summary(edits: DataFrame) -> DataFrame:
    """Per conversation its missing turns (``gaps``), faults, and the cost and letters of its edits."""
    spent = (
        F.when(F.col("edit") == "D", _DELETE)
        .when(F.col("edit") == "I", _INSERT)
        .otherwise((F.col("edit") == "R").cast("int") * _REROLE + F.coalesce((F.col("fault") == "truncated").cast("int"), F.lit(0)) * _TRUNCATED)
    )
    letters = F.array_sort(F.collect_list(F.struct("at", "step", "edit")))
    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    return edits.groupBy("conv_id").agg(
        F.coalesce(turns, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.sum(spent).cast("long").alias("cost"),
        F.array_join(F.transform(letters, lambda x: x["edit"]), "").alias("audit"),
    )


def repaired_texts(edits: DataFrame) -> DataFrame:
    """Per conversation its repaired turns as one text, ``role:text`` on each line."""
    lines = F.array_sort(F.collect_list(F.struct("at", "step", F.concat_ws(":", "role", "text").alias("line"))))
    kept = edits.filter("edit != 'D'")
    return kept.groupBy("conv_id").agg(F.array_join(F.transform(lines, lambda x: x["line"]), "\n").alias("repaired"))
