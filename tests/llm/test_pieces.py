"""Encoding by round trip and against the library's ids; token counts against the library."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from lamina.llm import pieces, token_counts

ODD_TEXTS = [None, "", " ", "   ", "a", " a", "a ", "a   b  ", "▁", "a▁b ▁ c", "\n\n a\r\n\tb", "<s> </s> <unk> <0x41>", "日本語 テキスト 😀",
             "Zoë naïve　x", "\x00\x01", "word " * 3000, "x" * 20000, "ab" * 5000 + " " * 50 + "end"]


def random_texts(n=300):
    rng = random.Random(7)
    marks = [" ", " ", "  ", "\n", "▁", "the", "ing", "é", "Ü", ".", "##", "12", "漢", "Hello", "tion"]
    return ["".join(rng.choices(marks, k=rng.randint(1, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


def test_round_trip_gives_every_text_back(spark, documents):
    texts = ODD_TEXTS + random_texts()
    rows = {r.doc_id: r for r in pieces.encode_texts(documents(texts), pieces.default_model()).collect()}
    coder = pieces.encoder(pieces.default_model())
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert rows[i].restored and rows[i].n_pieces == len(rows[i].pieces)
        assert coder.decode(rows[i].pieces) == (text or "")


def test_ids_equal_the_library(library):
    coder = pieces.encoder(pieces.default_model())
    rng = random.Random(11)
    letters = ["".join(rng.choices("aeinorst lmdh.,0123456789-\n", k=rng.randint(1, 80))) for _ in range(3000)]
    for text in letters + [t for t in ODD_TEXTS + random_texts(2000) if t and pieces.SPACE not in t]:
        assert coder.encode(text).tolist() == library.encode(text), text[:80]


def test_repeated_rows_and_clashing_columns(spark, documents):
    docs = documents([(1, "to be"), (1, "to be"), (None, "or not")]).selectExpr("*", "lang AS pieces", "n_chars AS n_pieces")
    assert sorted((r.doc_id or 0, r.n_pieces) for r in pieces.encode_texts(docs, pieces.default_model()).collect()) \
        == [(0, 2), (1, 2), (1, 2)]


def test_counts_equal_the_library(spark, documents, library):
    texts = ODD_TEXTS + random_texts()
    for row in token_counts.count_tokens(documents(texts), pieces.default_model(), limit=2000).collect():
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text)), text[:80]
        assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 2000)


def test_tables_without_rows(spark, documents):
    docs = documents([(1, "a")]).where("false")
    assert pieces.encode_texts(docs, pieces.default_model()).count() == 0
    assert token_counts.count_tokens(docs, pieces.default_model()).count() == 0
