"""Conversation repair: worked cases, and parsing in pieces against parsing at once."""

from __future__ import annotations

import numpy as np

from rentscope.llm.conversations import best_reading, parse, repair_conversations, repair_summary, repaired_texts

SCHEMA = "conv_id long, turn long, role string, text string, at long"


def test_pieces_join_to_the_same_reading():
    rng = np.random.default_rng(3)
    faults = [None, None, None, "blank", "duplicate", "truncated"]
    for n in (0, 1, 2, 5, 40, 700):
        turns = [("suax"[rng.integers(0, 4)], faults[rng.integers(0, 6)]) for _ in range(n)]
        whole = best_reading([{0: parse(turns)}])
        cuts = [0, *sorted(rng.integers(0, n + 1, 3).tolist()), n]
        pieces = [{top: parse(turns[a:b], top) for top in range(4)} for a, b in zip(cuts, cuts[1:], strict=False)]
        assert best_reading(pieces) == whole
        assert len(whole[1]) == n + whole[1].count("I")


def test_repairs_worked_by_hand(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be kind.", 9), (1, 1, "user", "Hi!", 9), (1, 2, "assistant", "Hello.", 9),
        (2, 0, "user", "Hi!", 9), (2, 0, "user", "Hi!", 9), (2, 3, "assistant", "Hello.", 9),
        (3, 0, "user", "Who?", 9), (3, 1, "user", "Me.", 9),
        (4, None, None, None, 9),
        (5, 0, "user", "One.", 9), (5, 1, "assistant", "Two.", 9), (5, 2, "user", "Three", 9),
        (None, 1, "user", "Lost.", 9), (None, 2, "assistant", "Found.", 9),
    ]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    summary = {r.conv_id: tuple(r)[1:] for r in repair_summary(edits).collect()}
    assert summary == {
        # gaps, blank, duplicate, truncated, illegal, cost, edits
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 0, 1, 2, "KDK"),
        3: (0, 0, 0, 0, 1, 1, "KR"),
        4: (0, 1, 0, 0, 0, 2, "D"),
        5: (0, 0, 0, 1, 0, 2, "KKD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    texts = {r.conv_id: r.repaired for r in repaired_texts(edits).collect()}
    assert texts[3] == "user:Who?\nassistant:Me."
    assert texts[2] == "user:Hi!\nassistant:Hello." and 4 not in texts


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_conversation_over_several_tasks(spark):
    # Made-up conversation without faults but one lost answer, sorted into many parts.
    turns = [(1, i, "ua"[i % 2], f"{i}.", 0) for i in range(4000) if i != 2001]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        (row,) = repair_summary(repair_conversations(spark.createDataFrame(turns, SCHEMA))).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (1, 1, 2, 3999)
    assert row.audit.index("D") == 2000
