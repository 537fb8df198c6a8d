"""Quality scores: accuracy on texts that training never saw, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from lamina.llm import quality_ranking as ranking


def made_up_labelled_texts(count=600, seed=4):
    """Made-up sentences (good) and made-up runs of symbols and repeated words (poor)."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(800)]
    texts, labels = [], []
    for i in range(count):
        good = i % 3 > 0
        if good:
            text = " ".join(" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(6))
        else:
            text = " ".join(rng.choices(["BUY NOW!!!", "$$$ 99", "click >>", "##|##"], k=40))
        texts.append(text)
        labels.append(int(good))
    return texts, labels


def test_held_out_texts_are_told_apart(spark, documents):
    texts, quality = made_up_labelled_texts()
    docs = documents(texts)
    labels = spark.createDataFrame(list(enumerate(quality)), "doc_id long, quality int")
    model = ranking.train(docs, labels.where(~ranking.held_out()))
    rows = ranking.scored(docs, model).where(ranking.held_out()).collect()
    assert len(rows) > 80
    assert np.mean([(r.score >= ranking.ACCEPTED) == bool(quality[r.doc_id]) for r in rows]) > 0.95


def test_held_out_labels_do_not_change_the_model(spark, documents):
    texts, quality = made_up_labelled_texts(150)
    docs = documents(texts)
    labels = spark.createDataFrame(list(enumerate(quality)), "doc_id long, quality int")
    turned = labels.selectExpr("doc_id", "IF(crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0, 1 - quality, quality) AS quality")
    assert turned.exceptAll(labels).count() > 10
    kept, again = (sorted(r.doc_id for r in ranking.good_documents(docs, x).collect()) for x in (labels, turned))
    assert kept == again and 0 < len(kept) < 150


def test_every_labelled_text_counts(spark):
    """The slope that training follows is that of all pairs, and each text moves the model."""
    rng = np.random.default_rng(5)
    rows = rng.random((300, ranking.FEATURES)).astype(np.float32)
    good = rng.random(300) < 0.6
    rows[good, 7] += 0.3

    def fitted(keep):
        table = [(int(g), r.tobytes()) for r, g in zip(rows[keep], good[keep])]
        return ranking.fit_preferences(spark.createDataFrame(table, "label int, features binary").repartition(3), steps=1)
    everything = np.arange(300)
    scale = rows.std(axis=0) + 1e-3
    gap = (rows[good].mean(axis=0) - rows[~good].mean(axis=0)) / scale  # at equal scores every pair pulls alike
    got = fitted(everything).weights * scale
    assert got @ gap / np.linalg.norm(got) / np.linalg.norm(gap) > 0.99999
    assert all(np.abs(fitted(everything != i).weights - fitted(everything).weights).max() > 1e-6 for i in (0, 150, 299))


def test_training_has_no_upper_limit(spark, documents):
    """All labelled texts reach the training, however many there are (made-up texts of two kinds)."""
    docs = spark.range(21_000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'plain words here', '$$$ 99 ##') AS text")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 = 0 AS INT) AS quality")
    seen = []
    original = ranking.fit_preferences
    ranking.fit_preferences = lambda features: seen.append(features.count()) or original(features, steps=1)
    try:
        ranking.train(docs, labels)
    finally:
        ranking.fit_preferences = original
    assert seen == [21_000]


def test_odd_rows_have_scores(spark, documents):
    texts, quality = made_up_labelled_texts(150)
    docs = documents([*texts, None, "", " \n", "long " * 200_000, (3, texts[3])]).selectExpr("*", "lang AS quality")
    labels = spark.createDataFrame([*enumerate(quality), (150, 1), (None, 1), (7, None)], "doc_id long, quality int")
    rows = ranking.scored(docs, ranking.train(docs, labels)).collect()
    assert len(rows) == 155 and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if not r.text}) == 1
    assert ranking.good_documents(docs, labels).columns == docs.columns


def test_without_documents_or_labels(spark, documents):
    docs = documents(["some text", "another text"])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in ranking.scored(docs, ranking.train(docs, none)).collect()} == {
        ranking.scored(docs, ranking.train(docs, none)).first().score}
    assert ranking.good_documents(docs.where("false"), none).count() == 0
