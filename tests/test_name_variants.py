"""Alike names are found by sorted joins, however small the stored names are."""

from __future__ import annotations

from kassa.plans.name_variants import similar_pairs

# Made-up names: one more space, one replaced and one inserted letter, another model number.
NAMES = ["Лампа Луч 12", "Лампа  Луч 12", "Лампа Лук 12", "Лампа Луч 13", "Ламппа Луч 12", "Стол"]


def test_no_side_of_the_pairing_is_broadcast(spark):
    pairs = similar_pairs(spark.createDataFrame([("goods", n) for n in NAMES], "table_name string, name string"))
    got = {(frozenset((r["name_a"], r["name_b"])), r["typo"]) for r in pairs.collect()}
    plain, spaced, replaced, _, inserted, _ = NAMES
    typos = [(plain, replaced), (spaced, replaced), (plain, inserted), (spaced, inserted)]
    assert got == {(frozenset((plain, spaced)), False), *((frozenset(p), True) for p in typos)}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
