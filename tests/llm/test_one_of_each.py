"""Exactly one row of each group of near duplicates stays."""

from __future__ import annotations

from fleetlens.llm.near_duplicates import one_of_each
from fleetlens.llm.tables import prepared


def test_copies_with_equal_or_no_ids(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(30)) for x in "abc")
    docs = [(7, a), (7, a), (3, a + " end"), (None, a), (None, b), (None, b), (9, b + " end"), (5, c), (5, a), (8, ""), (8, ""), (None, None)]
    table = prepared(spark).createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, _row_key int")
    found = one_of_each(table)
    assert found.columns == table.columns
    left = sorted(((r.doc_id, r.text) for r in found.collect()), key=str)
    assert left == sorted([(3, a + " end"), (9, b + " end"), (5, c), (8, ""), (8, ""), (None, None)], key=str)
    alone = one_of_each(table.where("doc_id is null and text is not null"))
    assert [r.text for r in alone.orderBy("text").collect()] == [a, b]
