"""Fingerprints: anchors by definition, order of neighbours and likeness of edited texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from lamina.llm import syncmers
from lamina.llm.hashing import mix


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdeéfgh", k=rng.randint(2, 8))) for _ in range(n))


def test_anchors_follow_the_definition():
    data = np.frombuffer(sentence(random.Random(1), 80).encode(), np.uint8)
    inner = [int(mix(np.frombuffer(data[i:i + 8].tobytes(), "<u8"))[0]) for i in range(len(data) - 7)]
    want = [i for i in range(len(data) - 23) if min(inner[i:i + 17]) in (inner[i], inner[i + 16])]
    assert syncmers.anchors(data)[1].tolist() == want


def test_short_texts_have_fingerprints_of_their_own():
    rng = random.Random(6)
    for size in range(1, 41):
        one, two = (syncmers.fingerprint(rng.randbytes(size // 2 + 1) + b"." * (size - size // 2 - 1)) for _ in range(2))
        assert len(one) and len(two)
        if size >= 8:
            assert syncmers.likeness(one, two) < 1 == syncmers.likeness(one, one)
    assert not len(syncmers.fingerprint(b""))


def test_every_text_meets_the_next_smaller_id(spark, documents):
    rng = random.Random(2)
    texts = {i * 7 + 3: sentence(rng, rng.randint(0, 60)) for i in range(150)} | {5000: None, 5001: "", 5002: "ab", 9000: "x" * 30000}
    rows = {r.doc_id: r for r in syncmers.compare_with_next(documents(list(texts.items()))).collect()}
    assert rows.keys() == texts.keys()
    order = sorted(texts, reverse=True)
    for doc_id, following in zip(order, order[1:] + order[:1]):
        text, other = texts[doc_id] or "", texts[following] or ""
        edited = (text[:len(text) - len(text) // 2] + other[:len(text) // 2]).encode()
        row = rows[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited).hexdigest())
        assert bytes.fromhex(row.fingerprint) == syncmers.fingerprint(text.encode()).astype(">u4").tobytes()
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1


def test_likeness_estimates_the_equal_share():
    rng = random.Random(3)
    halves, apart = [], []
    for _ in range(60):
        a, b = sentence(rng, 400), sentence(rng, 400)
        mine = syncmers.fingerprint(a.encode())
        halves.append(syncmers.likeness(mine, syncmers.fingerprint((a[:len(a) // 2] + b[:len(a) // 2]).encode())))
        apart.append(syncmers.likeness(mine, syncmers.fingerprint(b.encode())))
        assert syncmers.likeness(mine, mine) == 1
        assert syncmers.likeness(mine, syncmers.fingerprint((a[:900] + "edit" + a[900:]).encode())) > 0.85
    assert abs(np.mean(halves) - 0.5) < 0.05 and max(apart) < 0.05 < min(halves)


def test_one_row_and_no_rows_and_equal_ids(spark, documents):
    assert syncmers.compare_with_next(documents([(1, "alone in the world")])).first().near_next == 1
    assert syncmers.compare_with_next(documents([(1, "a")]).where("false")).count() == 0
    rows = syncmers.compare_with_next(documents([(4, "same")] * 5 + [(None, "no id")])).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["4"] * 5 + ["None"]
