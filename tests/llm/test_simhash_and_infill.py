"""SimHash groups and fill-in-middle examples against plain Python on odd texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import xxhash

from rentscope.llm import infill, simhash
from rentscope.llm.words import buffers

WORDS = "alpha beta gamma delta Epsilon zeta eta theta iota kappa lambda mu nu xi ömega 東京".split()


def odd_documents():
    """Made-up texts: copies, near copies, blanks, markers, long lines and nulls."""
    rng = np.random.default_rng(11)
    texts = [None, "", " \n\t", "one", "One two", "\n", "a\n\nb", "no <S> here", "\x85 \xa0 x", "é" * 70_000]
    for _ in range(12):
        words = [WORDS[i] for i in rng.integers(0, len(WORDS), 300)]
        for _ in range(6):
            copy = list(words)
            copy[rng.integers(0, 300)] = "changed"
            texts.append(" ".join(copy).replace(" mu ", "\n"))
        texts.append(texts[-1])
    return list(enumerate(texts))


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(near):
    component = np.arange(len(near))
    while True:
        least = np.where(near, component[None, :], len(near)).min(axis=1)
        if (least == component).all():
            return component
        component = least


@pytest.mark.parametrize("block,few", [(1024, 16), (3, 1)])
def test_fingerprint_groups(spark, monkeypatch, block, few):
    monkeypatch.setattr(simhash, "_BLOCK", block)
    monkeypatch.setattr(simhash, "_FEW", few)
    rows = odd_documents()
    prints = np.array([plain_fingerprint(t) for _, t in rows], dtype=np.uint64)
    component = smallest_reachable(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    table = spark.createDataFrame([(i, t, 0) for i, t in rows] + [(None, "one", 0)], "doc_id long, text string, bucket int")
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.simhash_duplicates(table).collect()}
    assert got.pop(None) == (int(prints[3]), None)
    assert got == {i: (int(p), int(c)) for i, (p, c) in enumerate(zip(prints, component, strict=True))}


def test_unequal_thresholds_miss_no_pair():
    """For every plan that the search can take, two fingerprints in reach share a bucket."""
    rng = np.random.default_rng(2)
    sample = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    for count, distance in ((10, 3), (10**6, 3), (10**10, 3), (10**5, 1), (10**8, 5)):
        partitions = simhash.plan_partitions(sample, count, distance)
        for _ in range(300):
            flipped = rng.choice(64, distance, replace=False).tolist()
            assert any(len(set(p.bits) & set(flipped)) <= p.threshold for p in partitions)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.simhash_duplicates(empty).count() == infill.fill_in_middle(empty).count() == 0


def test_infill_examples(spark):
    rows = odd_documents()
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, output string")
    found = infill.fill_in_middle(table)
    restored = found.withColumn("restored", infill.restored_text(found.output, found.form)).collect()
    assert len(restored) == len(rows)
    for r in restored:
        text = rows[r.doc_id][1] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()
        draw = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        assert (r.n, r.restored) == (len(lines), text)
        if not text or "<S>" in text:
            assert (r.form, r.prefix_chars, r.output) == ("plain", None, text)
            continue
        a, b = sorted(d % (len(lines) + 1) for d in draw[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        psm = draw[3] % 100 >= 50
        assert r.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if psm else f"<S>{suffix}<P>{prefix}<M>{middle}")
        assert (r.form, r.prefix_chars, r.middle_chars) == ("psm" if psm else "spm", len(prefix), len(middle))


def test_shared_passages_are_summarised_once():
    import pyarrow as pa

    rng = np.random.default_rng(4)
    shared = " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), 20_000))
    summaries = infill.Summaries()
    data, offsets = buffers(pa.array([f"start {i}\n" * i + shared for i in range(1, 9)]))
    assert [len(lines) for lines in infill.lines_of(data, offsets, summaries)] == list(range(2, 10))
    assert sum(map(len, summaries.known)) < 1.5 * len(shared.encode())
    # Forgetting everything in between changes nothing.
    again = infill.lines_of(data, offsets, infill.Summaries(limit=0))
    assert [lines.end_of(2) for lines in again][1:] == [(16, 16)] * 7
