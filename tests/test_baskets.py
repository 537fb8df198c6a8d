"""Product pairs against reference SQL and a plain count, with orders larger than a slice."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from lamina.plans import baskets
from helpers import rows_of_spark


def test_pairs_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(baskets, "SLICE", 4)
    pick = random.Random(3)
    orders = {f"o{i}": {f"p{pick.randint(0, 30)}" for _ in range(pick.choice((1, 2, 5, 40)))} for i in range(60)}
    rows = [(o, p) for o, ps in orders.items() for p in ps for _ in range(pick.randint(1, 2))]
    rows += [("o1", None), (None, "p1"), ("only null", None)]
    held = Counter(p for ps in orders.values() for p in ps)
    both = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    want = Counter((a, b, n, held[a], held[b], round(n * len(orders) / (held[a] * held[b]), 6))
                   for (a, b), n in both.items() if n >= 5)
    assert want
    assert rows_of_spark(baskets.product_pairs(spark.createDataFrame(rows, "id_pedido string, id_produto string"))) == want
    assert baskets.product_pairs(spark.createDataFrame([], "id_pedido string, id_produto string")).count() == 0


def test_small_tasks_find_the_same_pairs(spark, monkeypatch):
    rows = [(f"o{i}", f"p{p}") for i in range(30) for p in range(i % 7)]
    lines = spark.createDataFrame(rows, "id_pedido string, id_produto string")
    want = rows_of_spark(baskets.product_pairs(lines))
    monkeypatch.setattr(baskets, "TASK_LINES", 8)
    assert want and rows_of_spark(baskets.product_pairs(lines)) == want
