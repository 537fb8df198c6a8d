"""Shard placement: even slots, few moves when shards change, the same result as a plain look-up."""

from __future__ import annotations

from collections import Counter

import pytest

from lamina.llm import shard_lookup as lookup


def test_slots_are_even_and_few_move():
    names = tuple(f"s{i}" for i in range(40))
    table = lookup.fill_table(names)
    counts = Counter(table)
    assert len(counts) == 40 and max(counts.values()) - min(counts.values()) <= 1
    fewer = lookup.fill_table(names[:-1])
    moved = sum(a != b for a, b in zip(table, fewer) if a != 39)
    assert moved < 0.1 * len(table)


@pytest.mark.parametrize("shards,slots", [((), 7), (("a", "a"), 7), (("a",), 8), (tuple("abcd"), 3)])
def test_impossible_tables_are_refused(shards, slots):
    with pytest.raises(ValueError):
        lookup.fill_table(shards, slots)


def test_every_row_has_a_shard(spark, documents):
    docs = documents([(i, "x") for i in range(2000)] + [(5, "again"), (None, "no id")]).selectExpr("*", "lang AS slot", "lang AS shard")
    rows = lookup.place_on_shards(docs).collect()
    table = lookup.fill_table(lookup.SHARDS)
    assert len(rows) == 2002
    assert all(r.shard == lookup.SHARDS[table[r.slot]] for r in rows)
    assert len({r.slot for r in rows if r.doc_id == 5}) == 1
    assert lookup.place_on_shards(docs.where("false")).count() == 0
