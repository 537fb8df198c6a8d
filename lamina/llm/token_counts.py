"""Token counts of whole texts without their token ids.

Byte-pair merges of a SentencePiece model never join a letter with a following
space, so the tokens of a text are those of its pre-tokens. A task counts how often
each pre-token occurs in each text, has the model's own library encode every
distinct pre-token once, joins the two by look-up and sums. Nothing is shuffled,
and no text's ids are ever held.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from lamina.llm.pieces import PRE_TOKENS, SPACE, Remembered, check_vocabulary, default_model

#: Tokens beyond which a text doesn't fit one training sequence.
TOKEN_LIMIT = 4096


@lru_cache(maxsize=2)
def piece_counts(model_file: str) -> Remembered:
    """Number of tokens by pre-token, for one model and Python process."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    check_vocabulary(model.id_to_piece(i) for i in range(model.get_piece_size()))
    # The library puts a space in front itself, and an empty text would give no token at all.
    return Remembered(lambda token: len(model.encode(token[1:].replace(SPACE, " "))) if token != SPACE else 1)


def token_count(text: str, counts: Remembered) -> int:
    """Tokens of one whole text."""
    if not text:
        return 0
    return sum(n * counts[token] for token, n in Counter(PRE_TOKENS.findall(SPACE + text.replace(" ", SPACE))).items())


def count_tokens(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit for every row; a null text counts as empty.

    Begin and end markers are not counted, and marker strings inside a text are plain text.
    The model file must be readable under this path on every worker.
    """
    def rows(batches):
        counts = piece_counts(model_file)
        for batch in batches:
            texts = [value.as_buffer() for value in batch.column(1)]
            tokens = [token_count(str(t, "utf-8"), counts) if t is not None else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([t.size if t is not None else 0 for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_model())
