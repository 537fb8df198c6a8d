"""Archives: every page comes back, equal payloads are stored once, damage is reported."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from lamina.llm import web_archive as archive

PAGES = "page_id long, url string, html string"


def expected(rows):
    payload = {i: (html or "").encode() for i, _, html in rows}
    out = {}
    for i, raw in payload.items():
        same = max(j for j, other in payload.items() if other == raw)
        revisit = len(raw) >= 1000 and same != i
        out[i] = (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response", same if revisit else None)
    return out


def test_pages_come_back(spark, tmp_path):
    big, tricky = "<p>é</p>" * 300, "a\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nfake"
    rows = [(1, "http://a.example/x", big), (2, "http://b.example/ y\r\nz", big), (3, None, big), (4, "not a url", None), (5, "http://c.example", ""),
            (6, "http://c.example", "short"), (7, "http://c.example", "short"), (8, "http://d.example", tricky), (9, "http://e.example", "x" * 3_000_000)]
    spark.createDataFrame(rows, PAGES).selectExpr("*", "url AS digest").repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: tuple(r)[1:] for r in archive.archived_pages(spark, str(tmp_path)).collect()}
    assert got == expected(rows)


def test_capture_joins_its_records(spark, tmp_path):
    page = [(1, "http://a.example/x", "hello")]
    archive.write_archive(spark.createDataFrame(page, PAGES), str(tmp_path / "one"))
    row = archive.captures(archive.read_archive(spark, str(tmp_path / "one"))).collect()
    assert len(row) == 1
    assert bytes(row[0].response.payload) == b"hello" and row[0].request.fields["host"] == "a.example"
    assert row[0].metadata.concurrent_to == row[0].response.record_id == row[0].capture_id


def test_every_row_comes_back_also_if_ids_repeat(spark, tmp_path):
    big = "<p>long</p>" * 200
    rows = [(1, "http://a.example", "same")] * 3 + [(None, "http://a.example", text) for text in ("one", "two", None, big, big)] \
        + [(2, "http://b.example", big)] * 2 + [(None, None, "three")]
    spark.createDataFrame(rows, PAGES).repartition(3).write.parquet(str(tmp_path / "pages.parquet"))
    got = archive.archived_pages(spark, str(tmp_path)).collect()
    key = lambda row: (row[0] or 0, row[1])
    assert sorted(((r.page_id, r.payload_digest) for r in got), key=key) \
        == sorted(((i, hashlib.sha1((html or "").encode()).hexdigest()) for i, _, html in rows), key=key)
    copies = [(r.record_type, r.refers_to) for r in got if r.payload_bytes == len(big)]
    assert sorted(copies, key=str) == [("response", None)] + [("revisit", 2)] * 3


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    assert archive.archived_pages(spark, str(tmp_path)).count() == 0


def test_single_members_and_damage():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    packed = gzip.compress(record) + gzip.compress(record)
    assert [r["payload"] for r in archive.parse_archive(memoryview(packed))] == [b"abc", b"abc"]
    for broken in (record[:-7], b"junk" + record):
        with pytest.raises(ValueError, match="crawl-7"):
            list(archive.parse_archive(memoryview(broken), "crawl-7"))
