"""Near-duplicate classes against all pairs of weighted shingle sets."""

from __future__ import annotations

import random

import numpy as np

from lamina.llm import near_duplicates as near
from lamina.llm.components import connected_components
from lamina.llm.hashing import word_bytes


def made_up_texts(seed=5, families=12):
    """Families of edited copies, unrelated texts and texts that share only a long passage."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghi", k=rng.randint(2, 9))) for _ in range(3000)]
    say = lambda n: rng.choices(words, k=n)
    texts = []
    for _ in range(families):
        base = say(rng.randint(120, 400))
        texts.append(" ".join(base))
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 12])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    passage = say(60)
    texts += [" ".join(say(150) + passage) for _ in range(8)] + [" ".join(say(80)) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def classes_of_all_pairs(texts, rarity):
    sets = [near.weighted_shingles(word_bytes(t), rarity) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i][0]) and len(sets[j][0]) and near.weighted_jaccard(sets[i], sets[j]) >= near.SIMILARITY:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_same_classes_as_all_pairs(spark, documents):
    texts = made_up_texts()
    docs = documents(texts)
    want = classes_of_all_pairs(texts, near.shingle_rarity(docs))
    got = {r.doc_id: r.class_id for r in near.near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want
    assert len(set(want)) < len(texts) - 15


def test_large_group_of_near_copies_is_one_class(spark, documents):
    rng = random.Random(3)
    base = ["w%d" % rng.randrange(10**6) for _ in range(300)]
    texts = []
    for i in range(400):
        copy = list(base)
        copy[rng.randrange(300)] = "edit%d" % i
        texts.append(" ".join(copy))
    kept = near.first_of_each_class(documents(texts)).collect()
    assert [r.doc_id for r in kept] == [0]


def test_copies_that_are_alike_only_through_their_original(documents):
    rng = random.Random(11)
    word = lambda: "w%d" % rng.randrange(10**6)
    base = [word() for _ in range(400)]
    texts = []
    for _ in range(60):
        copy = list(base)
        for at in range(20, 400, 65):
            copy[at + rng.randrange(40)] = word()
        texts.append(" ".join(copy))
    texts.insert(30, " ".join(base))
    docs = documents(texts)
    assert set(classes_of_all_pairs(texts, near.shingle_rarity(docs))) == {0}
    assert {r.class_id for r in near.near_duplicate_classes(docs).collect()} == {0}


def test_close_pairs_inside_a_large_template_family(documents):
    rng = random.Random(17)
    word = lambda: "w%d" % rng.randrange(10**6)
    template, texts = [word() for _ in range(320)], []
    for i in range(400):
        own = [word() for _ in range(48)]
        texts.append(" ".join(template + own))
        if i % 10 == 0:
            texts.append(" ".join(template + own[:26] + [word() for _ in range(22)]))
    rng.shuffle(texts)
    docs = documents(texts)
    want = classes_of_all_pairs(texts, near.shingle_rarity(docs))
    assert len(set(want)) == 400
    got = {r.doc_id: r.class_id for r in near.near_duplicate_classes(docs).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_near_duplicates_share_one_of_their_rarest_shingles():
    rng = np.random.default_rng(4)
    counts, found = rng.integers(1, 50, near.FREQUENCY_CLASSES).astype(float), 0
    for _ in range(400):
        ids = np.unique(rng.integers(0, 2**63, 300, dtype=np.int64).astype(np.uint64))
        weights = rng.uniform(0.5, 4, len(ids)).astype(np.float32)
        cut, start = rng.integers(0, 50, 2)
        one, two = (ids[:len(ids) - cut], weights[:len(ids) - cut]), (ids[start:], weights[start:])
        if near.weighted_jaccard(one, two) >= 0.8:
            found += 1
            (rare_one, left_one), (rare_two, left_two) = (near.rarest_shingles(*s, counts, 0.8) for s in (one, two))
            _, i, j = np.intersect1d(rare_one, rare_two, return_indices=True)
            assert np.minimum(left_one[i], left_two[j]).max() >= (left_one[0] + left_two[0]) * 0.8 / 1.8 - 1e-3
    assert found > 50


def test_odd_rows(spark, documents):
    rows = [(1, None), (2, ""), (3, "  \n"), (4, "!!!"), (5, "!!!"), (6, "Two words"), (7, "two, words."), (8, "two other"),
            (9, "x " * 50000), (9, "x " * 50000), (10, "x " * 50000)]
    docs = documents(rows).selectExpr("*", "lang AS class_id", "lang AS content")
    got = {r.doc_id: r.class_id for r in near.near_duplicate_classes(docs).collect()}
    assert got == {4: 4, 5: 4, 6: 6, 7: 6, 8: 8, 9: 9, 10: 9}
    kept = near.first_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 8, 9, 9]
    assert near.first_of_each_class(docs.where("false")).count() == 0


def test_samples_agree_as_often_as_texts_are_alike():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 2**63, 400, dtype=np.int64).astype(np.uint64)
    weights = rng.uniform(0.5, 8, 400).astype(np.float32)
    one, two = (ids[:300], weights[:300]), (ids[100:], weights[100:] * np.float32(1.3))
    want = near.weighted_jaccard(*((np.sort(x), w[np.argsort(x)]) for x, w in (one, two)))
    a, b = (near.weighted_samples(x, w, np.array([0]), 3000) for x, w in (one, two))
    assert abs((a == b).mean() - want) < 0.03


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, k) for k in range(200, 230)] + [(7, 7), (229, 300), (300, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(101, 141)}, **{k: 5 for k in [*range(200, 230), 300]}}
