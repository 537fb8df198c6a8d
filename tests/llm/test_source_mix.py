"""The mix: targets against step-by-step sharing, words near the targets, repeatable choice."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from lamina.llm import source_mix as mix


def shared_out(sizes, weights, total, most):
    """Give by weight, cap, and give the excess again until nobody is above."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, target = set(), {}
    while True:
        rest = total - sum(sizes[s] * most for s in full)
        open_ = [s for s in names if s not in full]
        target = {s: sizes[s] * most for s in full} | {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if target[s] > sizes[s] * most + 1e-9}
        if not above:
            return target
        full |= above


def made_up_rows(seed):
    rng = random.Random(seed)
    names = [None, "Z", "a", "é", "b", "src10", "src9", "big"]
    rows = []
    for i in range(3000):
        source = "big" if i % 3 == 0 else rng.choice(names)
        rows.append((i, " ".join("w" for _ in range(int(rng.paretovariate(1.5) * 5))) if i % 50 else rng.choice([None, "", " \n"]), source))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_targets_and_taken_words(spark, documents, seed):
    rows = made_up_rows(seed)
    docs = documents(rows)
    got = mix.mix_sources(docs, seed=seed).collect()
    assert len(got) == len(rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for i, text, source in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += n
        largest[source] = max(largest[source], n)
    want = shared_out(sizes, mix.WEIGHTS, 1.5 * sum(sizes.values()), 2)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * r.target + 1e-6
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    for source in sizes:
        assert abs(taken[source] - want[source]) <= largest[source]
    assert {(r.doc_id, r.copies) for r in got} == {(r.doc_id, r.copies) for r in mix.mix_sources(docs.repartition(5), seed=seed).collect()}


def test_mixed_rows_and_odd_tables(spark, documents):
    docs = documents([(1, "a b c", "x"), (1, "a b c", "x"), (2, "d", None), (3, None, "y")]).selectExpr("*", "lang AS copies")
    out = mix.mixed_documents(docs)
    assert out.columns == docs.columns and {r.doc_id for r in out.collect()} <= {1, 2}
    assert mix.mixed_documents(docs.where("false")).count() == 0
    assert mix.mix_sources(documents([(1, None), (2, "")])).where("copies > 0").count() == 0


def test_long_texts_are_drawn_less_often(spark, documents):
    docs = documents([(i, "w " * (100 if i % 2 else 4), "a") for i in range(2000)])
    drawn = {r["size"]: r["n"] for r in mix.mix_sources(docs, share=0.5).where("copies > 0").groupBy("size").count()
             .withColumnRenamed("count", "n").collect()}
    assert drawn[4] > 1.3 * drawn[100]


def test_short_texts_fill_what_a_long_one_leaves(spark, documents):
    docs = documents([(0, "w " * 3000, "a")] + [(i, "w " * 10, "a") for i in range(1, 200)])
    taken = mix.mix_sources(docs, share=0.3).selectExpr("sum(copies * size) AS taken", "max(target) AS target").first()
    assert abs(taken.taken - taken.target) <= 5
