"""Incremental analysis table and the day-by-day runner against a brute-force replay."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from lamina.plans import gold
from lamina.schemas import GOLD_SCHEMA
from replay import replay
from helpers import norm, rows_of_spark, sf_dir

GOLD_NAMES = GOLD_SCHEMA.fieldNames()


def expected_gold(sf: str) -> Counter:
    _, rows = replay(sf_dir(sf))
    return Counter(tuple(norm(r[c]) for c in GOLD_NAMES) for r in rows)


def diff(got: Counter, want: Counter) -> str:
    missing, extra = want - got, got - want
    return f"{sum(missing.values())} missing e.g. {list(missing)[:2]}; {sum(extra.values())} extra e.g. {list(extra)[:2]}"


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_incremental_gold_equals_daily_replay(spark, sf):
    got = rows_of_spark(gold.gold_orders_incremental(spark, sf_dir(sf)).select(*GOLD_NAMES))
    want = expected_gold(sf)
    assert got == want, diff(got, want)
