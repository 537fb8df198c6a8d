"""Align the tokens of two tokenizers on the same texts.

A is a byte-level BPE and reads the text with a space in front, B a SentencePiece model that adds
that space itself. Both cut the same bytes, so their tokens are intervals over one line. The
tokens of a whole batch of texts are sorted by start; where a start reaches the running maximum
of the ends, both tokenizers have a cut and a new group begins. Within a group, every A token is
linked to the B tokens whose bytes it shares.

How often a pair of ids is linked is counted over the whole corpus and goes back to the texts.
Texts wait for it in batches: a batch sends each of its distinct pairs once, however
often they occur in it, so very common pairs are small before anything is shuffled.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from lamina.llm.work import stored

#: Characters of text that are aligned in one step; a longer text is a step of its own.
STEP = 1 << 19
#: Characters of text whose links are gathered in one batch, from several steps.
BATCH = 4 << 20
#: Batches that one task brings together with the counts of their pairs, on average.
BATCHES_A_TASK = 4
#: The split pattern of the byte-level BPE.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelTokens:
    """The byte-level BPE of a ``tokenizers`` file, without special tokens.

    The ids of such a vocabulary are the order of its merges, so ``tiktoken`` gives the same ids from it in
    a fifth of the time.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"] for t in content["added_tokens"]}
        alphabet = byte_level_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A SentencePiece model's own encoding."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [self._bytes(i) for i in range(self._model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        if self._model.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return piece.replace(SPACE, " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def tokenizers(a_file: str, b_file: str) -> tuple[ByteLevelTokens, PieceTokens]:
    """Both tokenizers, once per Python process."""
    return ByteLevelTokens(a_file), PieceTokens(b_file)


def _decimal_rows(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digits of every number as bytes, right-aligned, and which of them count."""
    digits = max(1, len(str(int(numbers.max(initial=0)))))
    values = numbers[:, None] // 10 ** np.arange(digits - 1, -1, -1)
    used = values > 0
    used[:, -1] = True
    return (values % 10 + ord("0")).astype(np.uint8), used


def group_text(ids: np.ndarray, side: np.ndarray, group: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Ids as ``a1,a2|b1;a3|b2,b3``, and where the text of each token ends (with its separator).

    Tokens come by group, A before B.
    """
    digits, used = _decimal_rows(ids)
    last = np.append(group[1:] != group[:-1], True)
    turn = np.append(side[1:] != side[:-1], True)
    separator = np.where(last, ord(";"), np.where(turn, ord("|"), ord(","))).astype(np.uint8)
    table = np.concatenate((digits, separator[:, None]), axis=1)
    used = np.concatenate((used, np.ones((len(ids), 1), bool)), axis=1)
    return table[used].tobytes(), np.cumsum(used.sum(axis=1))


class Alignment:
    """Groups and links of a batch of texts whose A and B tokens spell the same bytes.

    ``a`` and ``b`` hold, per text, its ids; ``a_sizes`` and ``b_sizes`` the bytes of every id.
    """

    def __init__(self, a: list[list[int]], b: list[list[int]], a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.n_a, self.n_b = (np.array([len(x) for x in side], np.int64) for side in (a, b))
        a_ids, b_ids = (np.array([i for ids in side for i in ids], np.int64) for side in (a, b))
        a_ends, b_ends = np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids])
        a_starts, b_starts = a_ends - a_sizes[a_ids], b_ends - b_sizes[b_ids]
        ids, starts, ends = (np.concatenate(x) for x in ((a_ids, b_ids), (a_starts, b_starts), (a_ends, b_ends)))
        side = np.repeat(np.array([0, 1]), [len(a_ids), len(b_ids)])
        text = np.concatenate([np.repeat(np.arange(len(a)), n) for n in (self.n_a, self.n_b)])

        order = np.lexsort((side, starts))
        reached = np.maximum.accumulate(ends[order])
        group = np.cumsum(np.concatenate((np.zeros(1, bool), starts[order][1:] >= reached[:-1])))[:len(order)]
        by_group = np.argsort(group * 2 + side[order], kind="stable")
        order, group = order[by_group], group[by_group]
        firsts = np.flatnonzero(np.concatenate((np.ones(1, bool), group[1:] != group[:-1])))[:len(order)]
        self.n_groups = np.bincount(text[order][firsts], minlength=len(a))
        self._text, self._token_ends = group_text(ids[order], side[order], group)

        # B tokens that share bytes with an A token follow each other.
        first = np.searchsorted(b_ends, a_starts, "right")
        self._links = np.searchsorted(b_starts, a_ends, "left") - first
        skipped = np.repeat(first - np.cumsum(self._links) + self._links, self._links)
        self.link_text = np.repeat(text[:len(a_ids)], self._links)
        self.a_linked = np.repeat(a_ids, self._links)
        self.b_linked = b_ids[skipped + np.arange(len(skipped))]

    def group_digests(self) -> list[str]:
        """SHA-256 of every text's groups; empty for texts without tokens."""
        ends = np.concatenate((np.zeros(1, np.int64), self._token_ends))[np.cumsum(self.n_a + self.n_b)]
        starts = np.concatenate((np.zeros(1, np.int64), ends[:-1]))
        return [hashlib.sha256(self._text[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(starts, ends)]


def _shared(texts: list[str], a: ByteLevelTokens, b: PieceTokens) -> tuple[list[list[int]], list[list[int]]]:
    """Tokens of every text; none where the joined bytes of A or B aren't the text's with a space in front."""
    kept_a, kept_b = [], []
    for text, in_a, in_b in zip(texts, a.encode(texts), b.encode(texts)):
        raw = b" " + text.encode()
        same = text and b"".join(map(a.pieces.__getitem__, in_a)) == raw == b"".join(map(b.pieces.__getitem__, in_b))
        kept_a.append(in_a if same else [])
        kept_b.append(in_b if same else [])
    return kept_a, kept_b


BATCH_TYPE = ("batch long, texts array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>, "
              "pair binary, a array<int>, b array<int>, n array<long>")


def _align(a_file: str, b_file: str):
    """One row per batch: its texts' figures, the distinct pairs (a, b, n) and the place of each link's pair."""
    def rows(batches):
        a, b = tokenizers(a_file, b_file)
        sizes = [np.array([len(p) for p in side.pieces]) for side in (a, b)]
        number = TaskContext.get().partitionId() << 32
        steps, size = [], 0
        for docs, texts in _cut(batches):
            steps.append(_step(docs, Alignment(*_shared(texts, a, b), *sizes)))
            size += sum(map(len, texts))
            if size >= BATCH:
                yield _gathered(number, steps)
                number, steps, size = number + 1, [], 0
        if steps:
            yield _gathered(number, steps)
    return rows


def _step(docs: list[int], found: Alignment) -> tuple[pa.StructArray, np.ndarray]:
    """The figures of a step's texts, and the pair of ids of each link as one number."""
    links = np.bincount(found.link_text, minlength=len(docs))
    figures = pa.StructArray.from_arrays(
        [pa.array(docs, pa.int64()), *map(pa.array, (found.n_a, found.n_b, found.n_groups, links)),
         pa.array(found.group_digests(), pa.string())], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    return figures, found.a_linked << 32 | found.b_linked


def _gathered(number: int, steps: list[tuple[pa.StructArray, np.ndarray]]) -> pa.RecordBatch:
    """One row for several steps, with each distinct pair once."""
    figures = pa.concat_arrays([figures for figures, _ in steps])
    pairs, place, n = np.unique(np.concatenate([links for _, links in steps]), return_inverse=True, return_counts=True)
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x))
             for x in (figures, (pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32), n.astype(np.int64))]
    return pa.RecordBatch.from_arrays(
        [pa.array([number]), lists[0], pa.array([place.astype("<i4").tobytes()], pa.binary()), *lists[1:]],
        ["batch", "texts", "pair", "a", "b", "n"])


def _cut(batches):
    """Ids and texts in steps of bounded size; null texts count as empty."""
    docs, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            value = text.as_py() or ""
            if size and size + len(value) > STEP:
                yield docs, texts
                docs, texts, size = [], [], 0
            docs.append(doc)
            texts.append(value)
            size += len(value)
    if docs:
        yield docs, texts


def _score(batches):
    """Per text, how many of its links are the best of their B id, and the sum of their counts."""
    for batch in batches:
        for texts, pair, known in zip(*(batch.column(i) for i in range(3))):
            links = texts.values.field("n_links").to_numpy()
            ends = np.cumsum(links)
            held, order = known.values, np.frombuffer(pair.as_buffer(), "<i4")
            sums = []
            for name in ("best", "count"):
                of_pair = np.zeros(len(held), np.int64)
                of_pair[held.field("place").to_numpy()] = held.field(name).to_numpy(zero_copy_only=False)
                sums.append(np.concatenate((np.zeros(1, np.int64), np.cumsum(of_pair[order]))))
            n_best, count_sum = (pa.array(s[ends] - s[ends - links]) for s in sums)
            yield pa.RecordBatch.from_arrays([texts.values, n_best, count_sum], ["text", "n_best", "count_sum"])


def align(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the figures of its alignment.

    n_a and n_b count tokens, n_groups the groups between common cuts, n_links the pairs of an A and a B
    token that share bytes. A pair of ids counts as often as it is linked in the whole corpus; n_best is the
    number of links whose pair has the highest count among those of its B id (ties included), count_sum adds
    up the counts of all links. groups_sha256 is the digest of the ids by group, ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts have no tokens, nor have those that a tokenizer can't spell exactly (for instance with
    a ``▁`` of their own): their figures are 0 and the digest is an empty string. Special tokens inside texts are plain text.
    Both files must be readable under these paths on every worker.
    """
    batches = stored(docs.select("doc_id", "text").mapInArrow(_align(a_file, b_file), BATCH_TYPE), "aligned-texts", wide=True)
    # Batches are large rows, so the number of partitions follows theirs and no task sorts more than a few.
    parts = max(1, -(-batches.count() // BATCHES_A_TASK))
    pairs = batches.select("batch", F.posexplode(F.arrays_zip("a", "b", "n")).alias("place", "pair")).select("batch", "place", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    back = pairs.join(known, ["a", "b"]).repartition(parts, "batch").groupBy("batch").agg(F.collect_list(F.struct("place", "count", "best")).alias("known"))
    empty = F.array().cast("array<struct<place: int, count: long, best: boolean>>")
    scored = (batches.select("batch", "texts", "pair").repartition(parts, "batch").join(back, "batch", "left").select("texts", "pair", F.coalesce("known", empty).alias("known"))
              .mapInArrow(_score, "text struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>, "
                                  "n_best long, count_sum long"))
    return scored.select("text.doc_id", "text.n_a", "text.n_b", "text.n_groups", "text.n_links", "n_best", "count_sum", "text.groups_sha256")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's alignment between the byte-level and the SentencePiece vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    return align(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                 os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
