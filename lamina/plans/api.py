"""API ingestion: raw paged replies -> one table of customer and order records.

The replies of every request attempt are kept in a reply log (``request_id,
endpoint, page, attempt, status_code, fetched_at, body``). Ingestion takes each
request's first successful attempt (failing the whole job if a request has
none within three attempts), cuts the records out of the reply envelopes, and
cleans each endpoint in this order: tag ``_source_table``, drop fields that are
null in every record, parse date/time fields by name, drop identical rows.
The endpoints are then stacked by column name.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from lamina.functions import coerce_temporal, is_numeric_text, parse_timestamp
from lamina.operators.records import (
    drop_null_columns,
    field_order,
    field_values,
    first_success,
    json_text,
    land_records,
    parse_records,
    text_tasks,
    union_by_name,
    unwrap,
)
from lamina.session import work_location

log = logging.getLogger(__name__)

SOURCE_TABLE = "_source_table"

#: Canonical names per endpoint (API field -> canonical column).
COLUMN_MAPPING = {
    "customers": {"id": "customer_id", "name": "customer_name"},
    "orders": {"id": "order_id", "total": "order_amount"},
}
#: Types of canonical columns that the API sends as text.
CANONICAL_TYPES = {"order_id": "bigint"}

#: Field types per endpoint; other fields are text. Endpoints not listed here are inferred.
FIELD_TYPES = {
    "customers": {"active": "boolean"},
    "orders": {"customer_id": "bigint", "shipping": "struct<uf: string, zip: string>"},
}


@dataclass(frozen=True)
class Filter:
    """Keep rows whose ``column`` satisfies ``op`` against ``value`` (null fails)."""

    column: str
    op: str
    value: object = None

    def condition(self):
        c = F.col(self.column)
        if self.op == "is_true":
            return c == F.lit(True)
        if self.op == "==":
            return c == F.lit(self.value)
        if self.op == ">":
            return c > F.lit(self.value)
        if self.op == ">=":
            return c >= F.lit(self.value)
        if self.op == "<":
            return c < F.lit(self.value)
        raise ValueError(f"unknown filter operator {self.op!r}")


#: Declared source filters: active customers created after 2024-01-01, completed orders.
SOURCE_FILTERS = {
    "customers": (Filter("active", "is_true"),
                  Filter("signup_date", ">", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))),
    "orders": (Filter("status", "==", "completed"),),
}

REPLIES = "api_responses"


def read_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{REPLIES}.parquet")


@dataclass
class Endpoints:
    """Per-endpoint record tables, cleaned up to (not including) de-duplication."""

    frames: dict[str, DataFrame]
    dropped: dict[str, list[str]]
    order: dict[str, list[str]]
    tasks: int

    def distinct(self, endpoint: str) -> DataFrame:
        """The endpoint's rows without identical ones, compared in as many tasks as their text needs."""
        rows = self.frames[endpoint]
        # The source name is the same in all rows; dealing by it too would cost a second shuffle.
        return rows.repartition(self.tasks, *[F.col(f"`{c}`") for c in rows.columns if c != SOURCE_TABLE]).dropDuplicates()


def records_of(replies: DataFrame, tasks: int | None = None) -> DataFrame:
    """Records of the successful replies: ``request_id, endpoint, page, pos, record``."""
    return unwrap(first_success(replies, tasks=tasks).select("request_id", "endpoint", "page", "body"))


def clean_endpoints(spark: SparkSession, replies: DataFrame, work: str | None = None,
                    mapping: Mapping[str, Mapping[str, str]] | None = None,
                    temporal: Sequence[str] | None = None) -> Endpoints:
    """Tag, drop all-null fields and parse dates per endpoint (no de-duplication yet).

    ``mapping`` renames fields per endpoint after cleaning. ``temporal``
    overrides the name rule for date/time fields.
    """
    work = work or work_location(spark, "api_records")
    tasks = text_tasks(replies)
    records = records_of(replies, tasks)
    land_records(records, work)
    order = field_order(records)
    frames, dropped = {}, {}
    for endpoint in sorted(order):
        parsed = parse_records(spark, f"{work}/endpoint={endpoint}", order[endpoint], FIELD_TYPES.get(endpoint))
        tagged = parsed.withColumn(SOURCE_TABLE, F.lit(endpoint))
        kept, gone = drop_null_columns(tagged)
        timed = coerce_temporal(kept, None if temporal is None else [c for c in kept.columns if c in temporal])
        renames = dict((mapping or {}).get(endpoint, {}))
        typed = {c: F.col(c).cast(CANONICAL_TYPES[c]) for c in renames.values() if c in CANONICAL_TYPES}
        frames[endpoint] = timed.withColumnsRenamed(renames).withColumns(typed)
        dropped[endpoint] = gone
    return Endpoints(frames, dropped, order, tasks)


def stack(endpoints: Endpoints, distinct: bool = True) -> DataFrame:
    frames = [endpoints.distinct(e) if distinct else endpoints.frames[e]
              for e in sorted(endpoints.frames)]
    return union_by_name(frames)


def ingest(spark: SparkSession, replies: DataFrame, work: str | None = None,
           mapping: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """The stacked, cleaned records of every endpoint; row counts are logged."""
    out = stack(clean_endpoints(spark, replies, work, mapping))
    for r in row_counts_of(out).collect():
        log.info("api rows %s: %s", r["endpoint"] or "total", r["row_count"])
    return out


def row_counts_of(df: DataFrame) -> DataFrame:
    """Rows per endpoint plus a total row (endpoint null), in one rollup."""
    return df.rollup(F.col(SOURCE_TABLE).alias("endpoint")).agg(F.count(F.lit(1)).alias("row_count"))


INGEST_COLUMNS = ("_source_table", "id", "name", "active", "signup_date", "created_at", "updated_by",
                  "customer_id", "total", "status", "order_time", "shipping")
MAPPED_COLUMNS = ("_source_table", "customer_id", "customer_name", "active", "signup_date", "created_at",
                  "updated_by", "order_id", "order_amount", "status", "order_time", "shipping")


def _project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[c for c in columns if c in df.columns],
                     *[c for c in df.columns if c not in columns])


def api_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and order records from the reply log, cleaned per endpoint and stacked."""
    return _project(ingest(spark, read_replies(spark, source_dir)), INGEST_COLUMNS)


def mapped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records with canonical column names per endpoint (ids, names and amounts)."""
    return _project(ingest(spark, read_replies(spark, source_dir), mapping=COLUMN_MAPPING), MAPPED_COLUMNS)


def column_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records renamed to canonical names per endpoint before stacking."""
    return mapped(spark, source_dir)


def apply_filters(df: DataFrame, filters: Mapping[str, Sequence[Filter]]) -> DataFrame:
    """Keep each endpoint's rows that pass all of its filters; other endpoints pass through."""
    keep = F.lit(False)
    other = F.lit(True)
    for endpoint, rules in filters.items():
        mine = F.col(SOURCE_TABLE) == F.lit(endpoint)
        cond = F.lit(True)
        for rule in rules:
            cond = cond & F.coalesce(rule.condition(), F.lit(False))
        keep = keep | (mine & cond)
        other = other & ~mine
    return df.filter(keep | F.coalesce(other, F.lit(False)))


def source_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers created after 2024-01-01 and completed orders."""
    return apply_filters(mapped(spark, source_dir), SOURCE_FILTERS)


def row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingested rows per endpoint and in total."""
    return row_counts_of(ingest(spark, read_replies(spark, source_dir)))


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per endpoint, records before and after removing identical rows."""
    eps = clean_endpoints(spark, read_replies(spark, source_dir))
    out = None
    for e in sorted(eps.frames):
        f = eps.frames[e]
        counted = f.agg(F.count(F.lit(1)).alias("rows_in")).select(F.lit(e).alias("endpoint"), "rows_in")
        distinct = eps.distinct(e).agg(F.count(F.lit(1)).alias("rows_out")).select(
            F.lit(e).alias("endpoint"), "rows_out")
        part = counted.join(distinct, "endpoint")
        out = part if out is None else out.unionByName(part)
    return out


def union_by_name_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stacked table's columns: position, name and SQL type."""
    df = stack(clean_endpoints(spark, read_replies(spark, source_dir)))
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def json_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per record cut out of the successful replies, with its id and member count."""
    recs = records_of(read_replies(spark, source_dir))
    return recs.select("request_id", F.col("pos").cast("int").alias("pos"),
                       json_text("record", "id").alias("id"),
                       F.size(F.json_object_keys("record")).cast("int").alias("n_fields"))


def drop_null_columns_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per endpoint and field seen in any record, whether it is null or absent in all of them."""
    recs = records_of(read_replies(spark, source_dir))
    fields = field_values(recs)
    return (fields.groupBy("endpoint", "field")
                  .agg((F.count("value") == 0).alias("dropped")))


def coerce_temporal_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw value of the date/time fields with its parsed timestamp."""
    recs = records_of(read_replies(spark, source_dir))
    fields = field_values(recs).filter(F.col("value").isNotNull())
    names = F.lower(F.col("field"))
    chosen = fields.filter(names.contains("date") | names.contains("time"))
    return (chosen.select(F.col("field").alias("column"), F.col("value").alias("raw")).distinct()
                  .withColumn("parsed", parse_timestamp(F.col("raw"))))


def numeric_amount(c: str = "order_amount"):
    """The amount as a number when its text is a plain decimal number, else null."""
    text = F.col(c).cast("string")
    return F.when(is_numeric_text(text), text.try_cast("double"))


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and spend per buyer in the order feed, and whether the customer feed knows the buyer."""
    rows = mapped(spark, source_dir)
    orders = rows.filter(F.col(SOURCE_TABLE) == "orders")
    customers = (rows.filter((F.col(SOURCE_TABLE) == "customers") & F.col("customer_id").isNotNull())
                     .select(F.col("customer_id").alias("_c_id")).distinct()
                     .withColumn("_known", F.lit(True)))
    per_buyer = orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum(numeric_amount()), F.lit(0.0)).alias("amount"))
    joined = per_buyer.join(customers, per_buyer["customer_id"] == customers["_c_id"], "left")
    return joined.select("customer_id", "orders", "amount",
                         F.coalesce("_known", F.lit(False)).alias("known"))


def api_order_status_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily order counts and amounts per normalised status."""
    orders = mapped(spark, source_dir).filter(F.col(SOURCE_TABLE) == "orders")
    return (orders.groupBy(F.to_date("order_time").alias("order_day"),
                           F.lower(F.trim("status")).alias("status"))
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.coalesce(F.sum(numeric_amount()), F.lit(0.0)).alias("amount")))


#: Reference SQL (DuckDB) over the reply log: the records of each request's first
#: successful attempt, cut out of their envelopes.
API_RECORDS_SQL = """
WITH ok AS (SELECT request_id, min(attempt) AS a FROM api_responses
            WHERE status_code = 200 AND attempt <= 3 GROUP BY request_id),
b AS (SELECT r.request_id, r.endpoint, r.body FROM api_responses r
      JOIN ok ON r.request_id = ok.request_id AND r.attempt = ok.a),
l AS (SELECT request_id, endpoint,
             CASE WHEN json_type(body::JSON) = 'ARRAY' THEN body::JSON
                  WHEN list_contains(json_keys(body::JSON), 'data') THEN json_extract(body::JSON, '$.data')
                  ELSE json_array(body::JSON) END AS arr FROM b)
SELECT request_id, endpoint, CAST(i AS INTEGER) AS pos, json_extract(arr, '$[' || (i - 1) || ']') AS rec
FROM l, range(1, CAST(json_array_length(arr) AS BIGINT) + 1) t(i)
"""
JSON_ENVELOPE_SQL = "WITH r AS (" + API_RECORDS_SQL + """)
SELECT request_id, pos, json_extract_string(rec, '$.id') AS id, CAST(len(json_keys(rec)) AS INTEGER) AS n_fields FROM r
"""
DROP_NULL_COLUMNS_SQL = "WITH r AS (" + API_RECORDS_SQL + """), k AS (SELECT endpoint, rec, unnest(json_keys(rec)) AS field FROM r)
SELECT endpoint, field, bool_and(json_type(rec, '$."' || field || '"') = 'NULL') AS dropped FROM k GROUP BY ALL
"""
COERCE_TEMPORAL_SQL = "WITH r AS (" + API_RECORDS_SQL + """), k AS (SELECT rec, unnest(json_keys(rec)) AS field FROM r),
v AS (SELECT DISTINCT field AS "column", json_extract_string(rec, '$."' || field || '"') AS raw FROM k
      WHERE (lower(field) LIKE '%date%' OR lower(field) LIKE '%time%'))
SELECT "column", raw,
       CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?)?')
            THEN try_strptime(substr(raw, 1, 10) || ' ' || coalesce(nullif(substr(raw, 12, 8), ''), '00:00:00'),
                              '%Y-%m-%d %H:%M:%S') END AS parsed
FROM v WHERE raw IS NOT NULL
"""
