"""SentencePiece encoding and decoding.

A text becomes ``▁`` for every space with one more in front. No piece of the
vocabulary continues from a letter into a ``▁``, so a text is the sequence of its
pre-tokens: a run of ``▁`` with the letters behind it. Each is solved once per task
and remembered, whole texts are then look-ups.

:class:`PieceEncoder` finds the segmentation that the model itself gives. An
Aho-Corasick automaton reads a pre-token once; at every position the matched
piece and those on its output links relax the best score that ends there. The
models merge neighbours in the order of their scores, so a piece may only follow one
that merging would have left apart from it. A sequence in which that holds for all
neighbours is the merge result, with the same ids as the library's.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"
#: Pre-tokens that a task remembers before it starts afresh, and the longest one kept.
REMEMBERED = 500_000
REMEMBERED_LENGTH = 64

PRE_TOKENS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Remembered(dict):
    """Results by pre-token, worked out when first asked for; size and key length are bounded."""

    def __init__(self, solve: Callable[[str], object]):
        super().__init__()
        self._solve = solve

    def __missing__(self, key: str):
        value = self._solve(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


def check_vocabulary(pieces: Iterable[str]) -> None:
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("a piece spans two words; texts can't be split into pre-tokens")


class PieceEncoder:
    """Segmentation into the pieces of a SentencePiece merge model, and its inverse."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._bytes = [model.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        self._raw: list[bytes] = []
        self._scores: dict[str, float] = {}
        self._automaton = ahocorasick.Automaton()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self._raw.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self._raw.append(b"")
            else:
                self._raw.append(piece.replace(SPACE, " ").encode())
                self._automaton.add_word(piece, (i, len(piece), model.get_score(i)))
                self._scores[piece] = model.get_score(i)
        check_vocabulary(self._scores)
        self._automaton.make_automaton()
        self._by_bytes = min(self._scores.values()) - 10.0  # a character outside the vocabulary, for each of its bytes
        self._edges = Remembered(self._growth)
        self._apart = lru_cache(maxsize=REMEMBERED)(self._stay_apart)
        self._ids = Remembered(self._solve)

    def _growth(self, piece: str) -> tuple[list, list] | None:
        """How the last and the first part of a piece grow while its characters merge.

        Each is a list of parts with the score of the merge that takes the part up. None if merging never gives the piece.
        """
        parts = list(piece)
        lasts, firsts = [], []
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                return None
            at = scores.index(best)
            if at == len(parts) - 2:
                lasts.append((parts[-1], best))
            if at == 0:
                firsts.append((parts[0], best))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return lasts + [(piece, -np.inf)], firsts + [(piece, -np.inf)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are; ``left`` may be empty.

        They don't stay if two parts at their border merge before either is taken up on its own side.
        Of equal merges the one further left comes first.
        """
        before, after = self._edges[left], self._edges[right]
        if before is None or after is None:
            return False
        for last, last_until in before[0] if left else ():
            for first, first_until in after[1]:
                score = self._scores.get(last + first)
                if score is not None and score > last_until and score >= first_until:
                    return False
        return True

    def _solve(self, token: str) -> bytes:
        """Ids of one pre-token as little-endian 32-bit numbers."""
        best = [0.0] + [None] * len(token)
        back: list[tuple[int, int]] = [(0, -1)] * (len(token) + 1)
        apart, matches = self._apart, self._automaton.iter(token)
        match = next(matches, None)
        for end in range(1, len(token) + 1):
            char = token[end - 1]
            while match is not None and match[0] == end - 1:
                piece, length, score = match[1]
                start = end - length
                total = best[start] + score
                if best[end] is None or total > best[end]:
                    earlier, known = back[start]
                    if apart(token[earlier:start] if known >= 0 else "", token[start:end]):
                        best[end], back[end] = total, (start, piece)
                match = next(matches, None)
            if best[end] is None:
                best[end] = best[end - 1] + self._by_bytes * len(char.encode("utf-8", "surrogatepass"))
                back[end] = (end - 1, -1)
        ids: list[int] = []
        at = len(token)
        while at:
            start, piece = back[at]
            if piece >= 0:
                ids.append(piece)
            else:
                ids += [self._bytes[b] for b in reversed(token[start].encode("utf-8", "surrogatepass"))]
            at = start
        return np.array(ids[::-1], "<i4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; a null or empty one has none.

        A ``▁`` that stands in the text itself is spelled by its bytes, so it comes back.
        """
        if not text:
            return np.zeros(0, np.int32)
        if SPACE not in text:
            return np.frombuffer(self._words(SPACE + text.replace(" ", SPACE)), "<i4")
        literal = np.array([self._bytes[b] for b in SPACE.encode()], "<i4").tobytes()
        parts = text.split(SPACE)
        out = [self._words((SPACE if not i else "") + p.replace(" ", SPACE)) for i, p in enumerate(parts)]
        return np.frombuffer(literal.join(out), "<i4")

    def _words(self, text: str) -> bytes:
        return b"".join(map(self._ids.__getitem__, PRE_TOKENS.findall(text)))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids; the space that encoding put in front is dropped."""
        raw = b"".join(map(self._raw.__getitem__, ids))
        return raw[1:].decode("utf-8", "surrogatepass") if raw[:1] == b" " else raw.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """One encoder per model and Python process."""
    return PieceEncoder(model_file)


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, number of pieces, ``pieces`` (ids) and whether decoding them gives the text back.

    One row per input row. Null and empty texts have no pieces and count as restored.
    The model file must be readable under this path on every worker.
    """
    def rows(batches):
        coder = encoder(model_file)
        for batch in batches:
            ids, same = [], []
            for value in batch.column(1):
                text = value.as_py()
                ids.append(coder.encode(text))
                same.append(coder.decode(ids[-1].tolist()) == (text or ""))
            sizes = np.array([len(x) for x in ids], np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), pa.array(np.concatenate(ids))),
                 pa.array(same)], ["doc_id", "n_pieces", "pieces", "restored"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_pieces int, pieces array<int>, restored boolean")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as piece ids, with the result of the round trip."""
    return encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_model())
