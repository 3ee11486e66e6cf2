"""Counts of hashes are the same for any number of ranges, and no frequent hash is missed."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm import near_duplicates
from fleetlens.llm.hashcounts import CLASS_BITS, FREQUENT, RANGE_BYTES, count_hashes, range_bits, with_seen
from fleetlens.llm.tables import prepared


def test_ranges_grow_with_the_input():
    assert range_bits(0) == range_bits(1 << 30) == 9
    assert range_bits(1 << 40) == 17 and range_bits(1 << 50) == 24


def test_counts_for_any_number_of_ranges(spark):
    random = np.random.default_rng(7)
    values = random.integers(0, 2**63, 3000, dtype=np.uint64) * np.uint64(2)
    docs = [np.unique(random.choice(values, 40, p=np.arange(3000, 0, -1) ** 3 / (np.arange(3001.0) ** 3).sum())) for _ in range(900)]
    table = prepared(spark).createDataFrame([(" ".join(map(str, d.tolist())),) for d in docs] + [("",)], "text string")

    def hashes_of(texts):
        return (np.array(t.split(), dtype=np.uint64) for t in texts.to_pylist())

    held = Counter(v for d in docs for v in d.tolist())
    slots = {}
    for v, n in held.items():
        slots[v >> (64 - CLASS_BITS)] = max(n, slots.get(v >> (64 - CLASS_BITS), 0))
    known = np.array(sorted(held), dtype=np.uint64)
    expected = [int(np.log2(n)) if (n := slots[v >> (64 - CLASS_BITS)]) >= FREQUENT else 0 for v in known.tolist()]
    assert max(expected) >= 4 and min(expected) == 0
    for text_bytes in (0, RANGE_BYTES << 12, 1 << 60):
        counts = count_hashes(table, hashes_of, text_bytes, ranked=True)
        assert counts.frequency_class(known).tolist() == expected
        assert all(counts.shared(np.array([v for v, n in held.items() if n > 1], dtype=np.uint64)))
        assert counts.shared(np.array([v for v, n in held.items() if n == 1], dtype=np.uint64)).mean() < 0.1


def test_common_paragraph_gives_no_pairs(spark, monkeypatch):
    """Documents that share only a standard paragraph are never compared."""
    compared = []
    similar = near_duplicates._Verifier.similar

    def counted(self, pairs):
        compared.append(pairs.count())
        return similar(self, pairs)

    monkeypatch.setattr(near_duplicates._Verifier, "similar", counted)
    paragraph = " ".join(f"standard{i}" for i in range(40))
    docs = [(i, " ".join(f"own{i}x{k}" for k in range(60)) + " " + paragraph) for i in range(200)]
    found = near_duplicates.near_duplicates(prepared(spark).createDataFrame(docs, "doc_id long, text string"))
    assert found.where("doc_id = component_id").count() == 200 and compared == [0, 0]


def test_seen_keys_without_a_shuffle(spark, capsys):
    """All keys of the other table are seen, and hardly any others; the rows themselves stay in place."""
    keys = prepared(spark).range(0, 4000, 1, 4).select(F.xxhash64("id").alias("key"), "id")
    found = with_seen(keys, keys.where("id % 3 = 0"), "key", "seen")
    rows = found.collect()
    assert len(rows) == 4000 and found.columns == ["key", "id", "seen"]
    assert all(r.seen for r in rows if r.id % 3 == 0)
    assert sum(r.seen for r in rows if r.id % 3) < 10
    found.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
