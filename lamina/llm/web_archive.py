"""WARC archives: write captures, read records back and join them to transactions.

Each page becomes three records: the request, the response and the metadata of one
capture. Request and metadata name their response in ``WARC-Concurrent-To``. Of
pages with equal payloads of some size only one keeps the payload; the others are
``revisit`` records that refer to it.

Records are laid out by SQL functions and written by Spark's text writer, so an
archive goes to any storage that Spark can write, and an interrupted task leaves no
half file. Reading takes whole archive files, one record at a time, hence files are
kept small (``RECORDS_PER_FILE``).
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lamina.session import work_location

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000
RECORDS_PER_FILE = 3000
_END = "\r\n"

RECORDS = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
           "payload_bytes long, payload_digest string, fields map<string,string>, payload binary")


def _record_id(kind: str, page: Column | str = "name", number: Column | str = "number") -> Column:
    """A stable UUID from the page's name and its number among equal pages."""
    name = F.md5(F.concat_ws(":", F.lit(kind), page, F.col(number).cast("string") if isinstance(number, str) else number))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
                    F.lit(">"))


def _record(kind: Column | str, record_id: Column, block: Column, date: str, **headers: Column | str) -> Column:
    """One record without the two line ends behind it; headers whose value is null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.concat(F.lit(f"WARC/1.1{_END}WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id),
             F.lit(f"WARC-Date: {date}")]
    lines += [F.concat(F.lit(f"{name.replace('_', '-')}: "), F.lit(value) if isinstance(value, str) else value)
              for name, value in headers.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws(_END, *lines), F.lit(_END * 2), block)


def write_archive(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z",
                  revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write a request, a response or revisit, and a metadata record for every page.

    ``pages`` has page_id, url and html. A null html is an empty payload; without a url the
    record has no target. Of equal payloads of at least ``revisit_bytes`` bytes the largest
    page_id keeps the payload. Every row has records of its own, also if rows are equal.
    """
    page = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20]", "%20").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    page = page.select("*", F.sha1(F.col("html").cast("binary")).alias("digest"), F.octet_length("html").alias("size"))
    page = page.withColumn("name", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    large = page.where(F.col("size") >= revisit_bytes).select("digest", "page_id", "name")
    keepers = (large.groupBy("digest").agg(F.count("*").alias("copies"), F.max(F.struct("page_id", "name")).alias("kept"))
               .where("copies > 1").select("digest", F.col("kept.name").alias("kept")))
    kept = large.select("digest", "name").distinct().join(keepers, "digest").select("name", "kept")
    # The join leaves equal rows side by side, so numbering them moves no payload again.
    page = (page.join(kept.hint("merge"), "name", "left")
            .withColumn("number", F.expr("count(*) OVER (PARTITION BY name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"))
            .withColumn("response_id", _record_id("response")))
    revisit = F.col("kept").isNotNull() & ((F.col("kept") != F.col("name")) | (F.col("number") > 1))
    target = F.col("url")
    host = F.coalesce(F.expr("try_parse_url(url, 'HOST')"), F.lit(""))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.col("size").cast("string"), F.lit(_END * 2))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), F.col("response_id"),
        F.when(revisit, head).otherwise(F.concat(head, "html")), date, WARC_Target_URI=target,
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), "digest"),
        WARC_Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        WARC_Refers_To=F.when(revisit, _record_id("response", "kept", F.lit("1"))), Content_Type="application/http; msgtype=response")
    request = _record("request", _record_id("request"), F.concat(F.lit(f"GET / HTTP/1.1{_END}Host: "), host, F.lit(_END * 2)),
                      date, WARC_Target_URI=target, WARC_Concurrent_To=F.col("response_id"),
                      Content_Type="application/http; msgtype=request")
    metadata = _record("metadata", _record_id("metadata"),
                       F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(_END)),
                       date, WARC_Target_URI=target, WARC_Concurrent_To=F.col("response_id"),
                       Content_Type="application/warc-fields")
    (page.select(F.explode(F.array(request, response, metadata)))
     .write.option("lineSep", _END * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .text(path))


def _unpacked(raw: memoryview) -> memoryview:
    """The content of a file that may consist of several gzip members."""
    if bytes(raw[:2]) != b"\x1f\x8b":
        return raw
    parts = []
    while raw:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(raw))
        raw = memoryview(member.unused_data)
    return memoryview(b"".join(parts))


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; lines without a colon are passed over."""
    lines = (line.partition(b":") for line in head.split(b"\r\n"))
    return {k.strip().lower().decode("utf-8", "replace"): v.strip().decode("utf-8", "replace") for k, colon, v in lines if colon}


def parse_archive(raw: memoryview, name: str = "archive") -> Iterator[dict]:
    """The records of one archive file; a damaged record raises an error that names the file."""
    data, at = bytes(_unpacked(raw)), 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if end < 0 or data[at:at + 5] != b"WARC/":
            raise ValueError(f"{name}: no record at byte {at}")
        head = _fields(data[at:end])
        start, size = end + 4, int(head.get("content-length", -1))
        if size < 0 or start + size > len(data):
            raise ValueError(f"{name}: the record at byte {at} is cut short")
        block, fields = data[start:start + size], {}
        kind = head.get("warc-type")
        if head.get("content-type", "").startswith("application/http"):
            top, _, block = block.partition(b"\r\n\r\n")
            fields = _fields(top)
        elif head.get("content-type") == "application/warc-fields":
            fields = _fields(block)
        revisit = kind == "revisit"
        length = fields.get("content-length", "") if revisit else ""
        yield {
            "record_id": head.get("warc-record-id"), "type": kind, "concurrent_to": head.get("warc-concurrent-to"),
            "refers_to": head.get("warc-refers-to"), "target_uri": head.get("warc-target-uri"), "date": head.get("warc-date"),
            "payload_bytes": (int(length) if length.isdigit() else None) if revisit else len(block),
            "payload_digest": head.get("warc-payload-digest", "").rpartition(":")[2] or None if revisit
            else hashlib.sha1(block).hexdigest(),
            "fields": list(fields.items()), "payload": None if revisit else block}
        at = start + size
        while data[at:at + 2] == b"\r\n":
            at += 2


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row per record of all archive files under ``path`` (plain or gzip).

    Size and SHA-1 are taken from the payload as read, for a revisit from its headers, which
    describe the full payload. Leave the payload out where only these are needed.
    """
    schema = RECORDS if payload else RECORDS.removesuffix(", payload binary")

    def rows(batches):
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary(), "fields": pa.map_(pa.string(), pa.string())}
        names = [part.split()[0] for part in schema.split(", ")]

        def batch_of(held):
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in held], kinds.get(n, pa.string())) for n in names], names)

        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                held, size = [], 0
                for record in parse_archive(memoryview(content.as_buffer()), name.as_py()):
                    held.append(record)
                    size += record["payload_bytes"] or 0 if payload else 0
                    if len(held) == 1000 or size > 1 << 24:
                        yield batch_of(held)
                        held, size = [], 0
                if held:
                    yield batch_of(held)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(rows, schema)


def captures(records: DataFrame) -> DataFrame:
    """Join the records of each transaction to one row.

    A request or metadata record belongs to the record it is concurrent to. Returns capture_id
    and the structs ``response`` (a response or revisit), ``request`` and ``metadata``; a
    missing part is null. Of several records of a kind, the smallest id counts, and
    records concurrent to nothing that is there make a capture of their own.
    """
    kind = F.when(F.col("type").isin("response", "revisit"), "response").otherwise(F.col("type"))
    row = F.struct("record_id", *[c for c in records.columns if c not in ("record_id", "fields")], "fields")
    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(*[F.min_by(F.when(kind == part, row), F.when(kind == part, F.col("record_id"))).alias(part)
                   for part in ("response", "request", "metadata")]))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to an archive, read it back and describe the payload of each capture."""
    path = work_location(spark, "web-archive")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    found = captures(read_archive(spark, path, payload=False)).select(
        "capture_id", F.nullif(F.col("metadata.fields")["page-id"], F.lit("")).cast("long").alias("page_id"), "response")
    kept = found.where("response.type = 'response'").select(
        F.col("capture_id").alias("kept_id"), F.col("page_id").alias("refers_to"))
    return (found.join(kept, F.col("response.refers_to") == F.col("kept_id"), "left")
            .select("page_id", "response.payload_bytes", "response.payload_digest",
                    F.col("response.type").alias("record_type"), "refers_to"))
