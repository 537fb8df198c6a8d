"""From raw documents to a tokenised training mix, in five stages.

Each stage takes the session, the documents that the stage before kept and the folder of
the input tables, and returns a DataFrame. All but the last return the columns of
``documents``. :func:`run` writes each result to the shared checkpoint folder and
gives it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lamina.llm import near_duplicates, pieces, quality_ranking, repeats, source_mix
from lamina.llm.work import stored

#: Shortest repeated passage to cut, in bytes: about fifty short words.
PASSAGE_BYTES = 200


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_ranking.good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.first_of_each_class(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return repeats.cut_repeats(docs, PASSAGE_BYTES)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their weights."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn every text of the mix into piece ids."""
    return pieces.encode_texts(docs, pieces.default_model())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, starting from the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
