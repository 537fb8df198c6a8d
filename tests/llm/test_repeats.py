"""Repeated passages against a brute-force search over every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from lamina.llm import repeats


def covered_bytes(texts, size):
    """For each text, which bytes lie in a window of ``size`` bytes that starts elsewhere too."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + size] for r in raw for i in range(len(r) - size + 1))
    out = []
    for r in raw:
        mask = np.zeros(len(r), bool)
        for i in range(len(r) - size + 1):
            if seen[r[i:i + size]] > 1:
                mask[i:i + size] = True
        out.append(mask)
    return raw, out


def corpus(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(400)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    shared = [say(n) for n in (12, 25, 60, 60, 200)]
    texts = [say(rng.randint(0, 150)) for _ in range(60)]
    for i in range(0, 60, 2):
        cut = rng.randint(0, len(texts[i]))
        texts[i] = texts[i][:cut] + rng.choice(shared) + texts[i][cut:]
    return texts + [texts[3], texts[3], None, "", "a" * 900, say(100) * 3, "short", *("x" + shared[4] + str(i) for i in range(9))]


@pytest.mark.parametrize("size,block", [(60, 1000), (60, 2), (100, 1000)])
def test_same_bytes_as_brute_force(spark, documents, monkeypatch, size, block):
    monkeypatch.setattr(repeats, "BLOCK_PIECES", block)
    texts = corpus(size)
    raw, want = covered_bytes(texts, size)
    rows = repeats.with_ranges(documents(texts), size).collect()
    assert len(rows) == len(texts)
    for row in rows:
        i = row["row"]["doc_id"]
        mask = np.zeros(len(raw[i]), bool)
        for a, b in repeats.merged(row["ranges"]):
            mask[a:b] = True
        assert (mask == want[i]).all(), (i, texts[i][:80])


def test_interval_tree_lists_every_occurrence():
    text = np.frombuffer(b"xabcabd_yabcabe_zabcq_", np.uint8)
    starts = np.arange(len(text))
    order, common = repeats.suffix_array(text, starts, len(text) - starts)
    assert [bytes(text[i:]) for i in order] == sorted(bytes(text[i:]) for i in starts)
    found = repeats.maximal_repeats(common, [int(text[i - 1]) if i else -1 for i in order], 2)

    def all_of(i):
        return set(order[found[i][1]]) | {x for j, f in enumerate(found) if f[2] == i for x in all_of(j)}
    groups = {bytes(text[min(all_of(i)):][:found[i][0]]): sorted(map(int, all_of(i))) for i in range(len(found))}
    assert groups == {b"abcab": [1, 9], b"abc": [1, 9, 17], b"ab": [1, 4, 9, 12, 17]}


def test_cut_keeps_rows_columns_and_characters(spark, documents):
    passage = "é" * 40 + "üß" * 40
    rows = [(1, "one " + passage + " end"), (2, passage), (2, "same id, other text"), (3, None), (4, ""), (5, "row"), (5, "row")]
    docs = documents(rows).selectExpr("*", "source AS ranges", "lang AS row")
    out = repeats.cut_repeats(docs, 50)
    assert out.columns == docs.columns
    got = Counter((r.doc_id, r.text) for r in out.collect())
    assert got == Counter([(1, "one  end"), (2, ""), (2, "same id, other text"), (3, None), (4, ""), (5, "row"), (5, "row")])


def test_empty_table(spark, documents):
    assert repeats.cut_repeats(documents([(1, "a")]).where("false")).count() == 0


def test_digest_of_kept_bytes():
    runs = repeats.merged(np.array([2, 4, 3, 6, 8, 9]))
    assert runs == [(2, 6), (8, 9)]
    assert hashlib.sha256(repeats.without(b"0123456789", runs)).hexdigest() == hashlib.sha256(b"01679").hexdigest()
