"""Token alignment against a plain pass over every text's tokens (texts are made up for the tests)."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lamina.llm import token_alignment as alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_rows(rows):
    """Rows as the operator gives them, from the tokenizers' own libraries and nested loops."""
    one = Tokenizer.from_file(FILES[0])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    alphabet = alignment.byte_level_alphabet()

    def piece(i):
        return bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode()

    texts = []
    for doc_id, text in rows:
        text = text or ""
        a = [(i, bytes(alphabet[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in two.encode(text)]
        raw = b" " + text.encode()
        if not text or b"".join(x for _, x in a) != raw or b"".join(x for _, x in b) != raw:
            texts.append((doc_id, 0, 0, [], []))
            continue
        groups, links, i, j, at_a, at_b = [([], [])], [], 0, 0, 0, 0
        groups[-1][0].append(a[0][0])
        groups[-1][1].append(b[0][0])
        while i < len(a) and j < len(b):
            links.append((a[i][0], b[j][0]))
            end_a, end_b = at_a + len(a[i][1]), at_b + len(b[j][1])
            if end_a <= end_b:
                i, at_a = i + 1, end_a
            if end_b <= end_a:
                j, at_b = j + 1, end_b
            if end_a == end_b and i < len(a):
                groups.append(([], []))
            if end_a <= end_b and i < len(a):
                groups[-1][0].append(a[i][0])
            if end_b <= end_a and j < len(b):
                groups[-1][1].append(b[j][0])
        texts.append((doc_id, len(a), len(b), groups, links))
    count = Counter(link for *_, links in texts for link in links)
    highest = defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    return Counter(
        (doc_id, n_a, n_b, len(groups), len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links),
         hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups).encode()).hexdigest() if groups else "")
        for doc_id, n_a, n_b, groups, links in texts)


def odd_texts():
    draw = random.Random(11)
    made = ["".join(draw.choices(["the ", "lamp", " ", "\n", "é", "漢字", "🙂", "1", "23", "'s", "ing", "\t", "\x00", "."], k=draw.randint(1, 60)))
            for _ in range(60)]
    return [None, "", " ", "a", "the lamp", "the lamp", "▁ own mark", "<|endoftext|> and </s><s>", "x" * 3000, " " * 500, *made, *made[:5]]


def test_odd_and_repeated_texts(spark, documents):
    rows = [*enumerate(odd_texts()), (3, "a"), (None, "no id")]
    got = alignment.align(documents(rows).withColumns({"texts": F.lit(1), "batch": F.lit("x")}), *FILES)
    assert Counter(map(tuple, got.collect())) == plain_rows(rows)


def test_batches_hold_every_text_once(monkeypatch):
    monkeypatch.setattr(alignment, "STEP", 10)
    monkeypatch.setattr(alignment, "BATCH", 30)
    batch = pa.record_batch([pa.array([1, 2, 3, 4, 5]), pa.array(["four", "more", None, "a text of many letters", ""])], ["doc_id", "text"])
    assert list(alignment._cut([batch, batch.slice(4)])) == [
        ([1, 2, 3], ["four", "more", ""]), ([4], ["a text of many letters"]), ([5, 5], ["", ""])]


def test_whole_documents(spark):
    for name in ("sf0.001", "odd"):
        root = os.path.join(os.environ["TEST_DATA_DIR"], name)
        table = pq.read_table(f"{root}/documents.parquet", columns=["doc_id", "text"])
        want = plain_rows(zip(*table.to_pydict().values()))
        assert Counter(map(tuple, alignment.aligned_documents(spark, root).collect())) == want


def test_no_texts(spark, documents):
    assert alignment.align(documents([(1, "a")]).limit(0), *FILES).count() == 0
