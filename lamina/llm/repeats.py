"""Exact repeated passages through common-prefix interval trees of suffix arrays.

A passage of at least ``min_bytes`` bytes that occurs at two places, in one
text or in two, is found and cut without ever comparing pairs of texts:

1. *Anchors.* Every window of ``min_bytes`` bytes is owned by the smallest hash
   of the short substrings inside it. Equal windows have equal owners, so only
   stretches ("pieces") whose owner occurs twice can hold a repeat. Neighbouring
   windows share an owner, which leaves one small row per 150 bytes or so.
2. *Equal pieces* are recognised by their hash and counted before anything else
   moves, so thousands of copies of a text shrink to one piece with a count.
3. *Enhanced suffix array.* The remaining distinct pieces of an owner meet in one
   task, in blocks of bounded size. A suffix array with common-prefix lengths is
   built over each block, a stack scan walks its interval tree, and every interval
   whose occurrences are preceded by different bytes is a maximal repeat with all
   its occurrences.
4. Owners with very many distinct pieces (one passage in a large part of the
   corpus, each time in other surroundings) would not fit a block. Their windows
   are compared by hash in ordinary grouped counts instead, which spread over
   all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from lamina.llm.hashing import STRETCH, U64, RangeHasher, sliding_min
from lamina.llm.work import stored

#: Shortest repeated passage that counts, in bytes.
MIN_BYTES = 400
#: Distinct pieces of one owner beyond which its windows are compared by hash.
BLOCK_PIECES = 1000
#: Bytes of pieces in one suffix array.
BLOCK_BYTES = 1 << 19
#: Neighbouring windows that are first compared together where hashes decide.
STRETCH_WINDOWS = 8
#: Bits that hold a place within the stretch of text that is hashed at a time.
_PLACE_BITS = U64(23)


def grain_bytes(min_bytes: int) -> int:
    """Length of the substrings that own windows."""
    return max(8, min_bytes // 3)


def owner_pieces(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Pieces of one text: first and last window start, owner hash and content hash.

    A piece covers the bytes from its first window's start to its last window's end.
    """
    grain = grain_bytes(min_bytes)
    firsts, lasts, owners, contents = [], [], [], []
    for base in range(0, max(0, len(data) - min_bytes + 1), STRETCH):
        hasher = RangeHasher(data[base:base + STRETCH + min_bytes - 1])
        grains = hasher.windows(grain)
        # The place rides in the low bits: of equal substrings the leftmost is the owner.
        placed = (grains >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grains), dtype=U64)
        owner = sliding_min(placed, min_bytes - grain + 1) & U64((1 << int(_PLACE_BITS)) - 1)
        change = np.flatnonzero(owner[1:] != owner[:-1]) + 1
        first = np.concatenate(([0], change))
        last = np.concatenate((change - 1, [len(owner) - 1]))
        firsts.append(first + base)
        lasts.append(last + base)
        owners.append(grains[owner[first].astype(np.int64)])
        contents.append(hasher.ranges(first, last + min_bytes))
    if not firsts:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    return (np.concatenate(firsts), np.concatenate(lasts),
            np.concatenate(owners).view(np.int64), np.concatenate(contents).view(np.int64))


def suffix_array(text: np.ndarray, starts: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` and give each one's common prefix with the one before.

    ``room`` is the number of bytes that belong to each suffix; longer common
    prefixes are cut to it. Ranks of 8 bytes are doubled until they cover the
    longest suffix.
    """
    size, longest = len(text), int(room.max(initial=0))
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    word = np.zeros(size, U64)
    for i in range(8):
        word = (word << U64(8)) | padded[i:i + size]
    ranks, length = [np.unique(word, return_inverse=True)[1].astype(np.int64)], 8
    while length < longest:
        after = np.zeros(size, np.int64)
        after[:max(0, size - length)] = ranks[-1][length:] + 1
        ranks.append(np.unique(ranks[-1] * (size + 1) + after, return_inverse=True)[1].astype(np.int64))
        length *= 2
    order = np.argsort(ranks[-1][starts], kind="stable")
    one, two = starts[order[:-1]], starts[order[1:]]
    common = np.zeros(len(one), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = np.concatenate((ranks[level], [-1]))
        common += (8 << level) * (rank[np.minimum(one + common, size)] == rank[np.minimum(two + common, size)])
    going = np.ones(len(one), bool)
    for _ in range(7):
        a, b = np.minimum(one + common, size), np.minimum(two + common, size)
        going &= padded[a] == padded[b]
        common += going
    limit = room[order]
    return order, np.concatenate(([0], np.minimum(common, np.minimum(limit[:-1], limit[1:]))))


def maximal_repeats(common: np.ndarray, before: np.ndarray, least: int) -> list[tuple[int, list[int], int]]:
    """Scan one enhanced suffix array for maximal repeats.

    ``common[i]`` is the prefix length shared by suffixes i-1 and i, ``before[i]``
    the code of the byte in front of suffix i. Returns (length, own, parent) per
    repeat of at least ``least`` bytes: an interval of suffixes with at least two
    different bytes in front. ``own`` lists the suffixes that no longer repeat
    holds, ``parent`` is the index of the enclosing repeat or -1. All occurrences
    of a repeat are its own ones and those of the repeats below it, so the
    output never exceeds the number of suffixes, however deep the tree is.
    """
    found: list[list] = []
    # An open interval: length, byte in front (None once they differ), own suffixes, repeats below.
    stack: list[list] = []

    def absorb(node: list, child: list) -> None:
        if node[1] != child[1]:
            node[1] = None
        for part in (2, 3):
            if len(child[part]) > len(node[part]):
                node[part], child[part] = child[part], node[part]
            node[part] += child[part]

    for i in range(1, len(common) + 1):
        shared = int(common[i]) if i < len(common) else 0
        inner = [None, before[i - 1], [i - 1], []]
        while stack and stack[-1][0] > shared:
            node = stack.pop()
            absorb(node, inner)
            if node[1] is None and node[0] >= least:
                for child in node[3]:
                    found[child][2] = len(found)
                found.append([node[0], node[2], -1])
                node = [node[0], None, [], [len(found) - 1]]
            inner = node
        if stack and stack[-1][0] == shared:
            absorb(stack[-1], inner)
        else:
            stack.append([shared, *inner[1:]])
    return [tuple(x) for x in found]


def block_repeats(pieces: list[bytes], min_bytes: int) -> Iterator[tuple[int, int, int]]:
    """(piece, offset, length) of every occurrence of a maximal repeat in a block of pieces."""
    marks = [i.to_bytes(8, "big") for i in range(len(pieces))]  # ends each piece differently
    text = np.frombuffer(b"".join(x for pair in zip(pieces, marks) for x in pair), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    base = np.concatenate(([0], np.cumsum(sizes + 8)[:-1]))
    windows = sizes - min_bytes + 1
    piece = np.repeat(np.arange(len(pieces)), windows)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = base[piece] + offset
    order, common = suffix_array(text, starts, sizes[piece] - offset)
    # In front of a piece's first window nothing is known: a code of its own.
    before = np.where(offset > 0, text[starts - 1].astype(np.int64), -1 - piece)[order]
    joined = common >= min_bytes
    run = np.cumsum(~joined) - 1
    first = np.flatnonzero(~joined)
    varied = np.logical_or.reduceat(before != before[first][run], first)
    ends = np.append(first[1:], len(common))
    for i in np.flatnonzero(varied):
        a, b = first[i], ends[i]
        inside = common[a:b].copy()
        inside[0] = 0
        for length, own, _ in maximal_repeats(inside, before[a:b].tolist(), min_bytes):
            for k in own:
                at = order[a + k]
                yield int(piece[at]), int(offset[at]), length


def _piece_rows(min_bytes: int):
    def rows(batches):
        for batch in batches:
            ids, keys, texts = batch.column(0), batch.column(1), batch.column(2)
            at, parts = [], []
            for i in range(batch.num_rows):
                text = texts[i].as_buffer()
                if text is not None and text.size >= min_bytes:
                    part = owner_pieces(np.frombuffer(text, np.uint8), min_bytes)
                    at.append(np.full(len(part[0]), i))
                    parts.append(part)
            if parts:
                where = pa.array(np.concatenate(at))
                first, last, owner, content = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(where), keys.take(where), pa.array(first), pa.array(last),
                     pa.array(owner), pa.array(content)],
                    ["doc_id", "text_key", "first", "last", "owner", "content"])
    return rows


def _cut_pieces(batches):
    """Cut the listed pieces out of each text."""
    for batch in batches:
        out: list[tuple] = []
        for text, wanted in zip(batch.column(0), batch.column(1)):
            raw = text.as_buffer()
            for w in wanted.as_py():
                out.append((w["owner"], w["content"], w["pieces"], raw[w["first"]:w["end"]].to_pybytes()))
        if out:
            owner, content, pieces, piece = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner, pa.int64()), pa.array(content, pa.int64()),
                 pa.array(pieces, pa.int64()), pa.array(piece, pa.binary())],
                ["owner", "content", "pieces", "piece"])


_FOUND = "owner long, content long, offset long, length long"


def _block_rows(min_bytes: int):
    """Find repeats block by block; rows come sorted by owner, and an owner stays in one block."""
    def solve(block: list[tuple]) -> pa.RecordBatch:
        found = list(block_repeats([x[2] for x in block], min_bytes))
        at = [x[0] for x in found]
        return pa.RecordBatch.from_arrays(
            [pa.array([block[i][0] for i in at], pa.int64()), pa.array([block[i][1] for i in at], pa.int64()),
             pa.array([x[1] for x in found], pa.int64()), pa.array([x[2] for x in found], pa.int64())],
            ["owner", "content", "offset", "length"])

    def rows(batches):
        block, size = [], 0
        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if size > BLOCK_BYTES and row[0] != block[-1][0]:
                    yield solve(block)
                    block, size = [], 0
                block.append(row)
                size += len(row[2])
        if block:
            yield solve(block)
    return rows


def _stretch_rows(min_bytes: int):
    """Cut each piece into stretches of up to ``STRETCH_WINDOWS`` windows.

    Stretches are aligned to the owner's place, so equal windows lie in corresponding
    stretches; a piece's first and last may lack some windows. ``whole`` is the hash of all bytes
    of a stretch, ``core`` that of the bytes that all windows of a full one share,
    ``windows`` the hash of each window.
    """
    grain = grain_bytes(min_bytes)

    def rows(batches):
        for batch in batches:
            out: list[list] = [[] for _ in range(6)]
            for owner, content, piece in zip(*(batch.column(i) for i in range(3))):
                hasher = RangeHasher(np.frombuffer(piece.as_buffer(), np.uint8))
                windows = hasher.windows(min_bytes).view(np.int64)
                place = int(np.argmax(hasher.windows(grain).view(np.int64) == owner.as_py()))
                full = np.arange(place % STRETCH_WINDOWS - STRETCH_WINDOWS, len(windows), STRETCH_WINDOWS)
                full = full[full + STRETCH_WINDOWS > 0]
                first = np.maximum(full, 0)
                last = np.minimum(full + STRETCH_WINDOWS, len(windows)) - 1
                out[0] += [owner.as_py()] * len(first)
                out[1] += [content.as_py()] * len(first)
                out[2] += first.tolist()
                out[3] += hasher.ranges(first, last + min_bytes).view(np.int64).tolist()
                out[4] += hasher.ranges(full + STRETCH_WINDOWS - 1, full + min_bytes).view(np.int64).tolist()
                out[5] += [windows[i:j + 1] for i, j in zip(first, last)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.int64()) for x in out[:5]), pa.array(out[5], pa.list_(pa.int64()))],
                ["owner", "content", "offset", "whole", "core", "windows"])
    return rows


def _repeats_by_hash(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Repeats among pieces (owner, content, piece) whose owners have too many for one block.

    Most stretches are settled as a whole: they occur again as they are, or not even the
    part that their windows share does. Only where a repeat begins or ends are
    single windows compared.
    """
    stretches = stored(pieces.mapInArrow(
        _stretch_rows(min_bytes),
        "owner long, content long, offset long, whole long, core long, windows array<long>"), "repeat-stretches")
    wholes = stretches.groupBy("owner", "whole").agg(F.count("*").alias("copies"), F.min("windows").alias("windows"))
    again = wholes.where("copies > 1")
    settled = stretches.join(again.select("owner", "whole"), ["owner", "whole"]).select(
        "owner", "content", "offset", (F.size("windows") - 1 + min_bytes).cast("long").alias("length"))
    cores = stretches.groupBy("owner", "core").count().where("count > 1").select("owner", "core")
    edges = (stretches.join(cores, ["owner", "core"]).join(again.select("owner", "whole"), ["owner", "whole"], "left_anti")
             .select("owner", "content", "offset", F.posexplode("windows").alias("place", "window")))
    known = again.select("owner", F.explode("windows").alias("window"))
    twice = (edges.select("owner", "window").unionByName(known).groupBy("owner", "window").count()
             .where("count > 1").select("owner", "window"))
    return settled.unionByName(edges.join(twice, ["owner", "window"]).select(
        "owner", "content", (F.col("offset") + F.col("place")).alias("offset"),
        F.lit(min_bytes).cast("long").alias("length")))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))


def repeated_ranges(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Byte ranges of every text that lie in a passage found elsewhere too.

    Returns doc_id, text_key (``xxhash64`` of the text, which tells rows with one
    id apart) and ``ranges``: start and end of each occurrence in turn, sorted,
    possibly overlapping. Texts without repeats, null and empty texts have no row.
    """
    if min_bytes < 24:
        raise ValueError("passages shorter than 24 bytes are not worth an index")
    texts = _texts(docs)
    pieces = stored(texts.mapInArrow(
        _piece_rows(min_bytes), "doc_id long, text_key long, first long, last long, owner long, content long"),
        "repeat-pieces")
    shared = pieces.groupBy("owner").count().where("count > 1").select("owner")
    places = stored(pieces.join(shared, "owner"), "repeat-places")
    distinct = places.groupBy("owner", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_key", "first", "last")).alias("at"))
    several = distinct.groupBy("owner").agg(F.count("*").alias("pieces")).where("pieces > 1")
    wanted = (distinct.join(several, "owner")
              .groupBy("at.doc_id", "at.text_key")
              .agg(F.collect_list(F.struct("owner", "content", "pieces", "at.first",
                                           (F.col("at.last") + min_bytes).alias("end"))).alias("wanted")))
    cut = stored(
        texts.alias("t").join(wanted.alias("w").hint("merge"), F.expr("t.doc_id <=> w.doc_id AND t.text_key = w.text_key"))
        .select("text", "wanted").mapInArrow(_cut_pieces, "owner long, content long, pieces long, piece binary"),
        "repeat-texts")
    columns = cut.select("owner", "content", "piece", "pieces")
    in_blocks = (columns.where(F.col("pieces") <= BLOCK_PIECES).drop("pieces")
                 .repartition("owner").sortWithinPartitions("owner", "content")
                 .mapInArrow(_block_rows(min_bytes), _FOUND))
    by_hash = _repeats_by_hash(columns.where(F.col("pieces") > BLOCK_PIECES).drop("pieces"), min_bytes)
    whole = distinct.where("copies > 1").select(
        "owner", "content", F.lit(0).cast("long").alias("offset"),
        (F.col("at.last") - F.col("at.first") + min_bytes).alias("length"))
    # The windows of a piece all overlap, so what is covered of it is a single range.
    covered = (whole.unionByName(in_blocks).unionByName(by_hash).groupBy("owner", "content")
               .agg(F.min("offset").alias("from"), F.max(F.col("offset") + F.col("length")).alias("to")))
    return (places.join(covered, ["owner", "content"])
            .groupBy("doc_id", "text_key")
            .agg(F.flatten(F.sort_array(F.collect_set(F.array(F.col("first") + F.col("from"), F.col("first") + F.col("to")))))
                 .alias("ranges")))


def merged(ranges: np.ndarray | None) -> list[tuple[int, int]]:
    """Join sorted ranges that overlap or touch."""
    out: list[list[int]] = []
    for start, end in ([] if ranges is None else np.reshape(ranges, (-1, 2)).tolist()):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [tuple(x) for x in out]


def without(raw: bytes, runs: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for run in runs for x in run), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))


@F.pandas_udf(T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
                            T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType())]))
def _digest(text: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    import hashlib
    out = []
    for raw, spans in zip(text, ranges):
        raw, runs = bytes(raw or b""), merged(spans)
        out.append((len(raw), sum(b - a for a, b in runs), len(runs), hashlib.sha256(without(raw, runs)).hexdigest()))
    return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])


@F.pandas_udf(T.StringType())
def _kept_text(text: pd.Series, ranges: pd.Series) -> pd.Series:
    out = []
    for value, spans in zip(text, ranges):
        if value is None or spans is None:
            out.append(value)
            continue
        raw, runs = value.encode("utf-8", "surrogatepass"), []
        for start, end in merged(spans):  # a character is removed whole or not at all
            while start < end and raw[start] & 0xC0 == 0x80:
                start += 1
            while end > start and end < len(raw) and raw[end] & 0xC0 == 0x80:
                end -= 1
            runs.append((start, end))
        out.append(without(raw, runs).decode("utf-8", "surrogatepass"))
    return pd.Series(out, dtype=object)


def with_ranges(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` as the struct column ``row``, each with its repeated ``ranges`` (null: none)."""
    found = repeated_ranges(docs, min_bytes)
    rows = docs.select(F.struct("*").alias("row"))
    return rows.alias("d").join(
        found.alias("f").hint("merge"),  # grows with the corpus, so it is never broadcast
        F.expr("d.row.doc_id <=> f.doc_id AND xxhash64(d.row.text) = f.text_key"), "left").select("row", "ranges")


def cut_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove repeated passages from the texts; rows and other columns stay as they are.

    Every copy of a passage goes, so that no passage of ``min_bytes`` bytes is
    left that another text, or another place in the same text, held too. Null
    and empty texts stay. Rows with equal id and text count as copies.
    """
    return with_ranges(docs, min_bytes).select(*[
        (_kept_text("row.text", "ranges") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, bytes in repeated passages, number of such runs, digest of the rest and the rest as text.

    A character that is only partly covered stays in the text.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return (with_ranges(docs)
            .select("row.doc_id", _digest(F.col("row.text").cast("binary"), "ranges").alias("d"),
                    _kept_text("row.text", "ranges").alias("text"))
            .select("doc_id", "d.*", "text"))
