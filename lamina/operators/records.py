"""Shaping JSON API replies into record tables.

Replies are kept as text until the records are cut out of their envelopes.
The records of one endpoint are then parsed with Spark's JSON reader under the
types declared for it. For an unknown endpoint the reader infers one schema over
all records (a distributed pass) and widens conflicting types to text.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from lamina.operators.upsert import passes

RECORD = "record"
#: Bytes of reply text that one task sorts or compares. Shuffled text is compressed, so its size there says little about memory.
TASK_TEXT = 32 * 1024 * 1024


def text_tasks(replies: DataFrame) -> int:
    """How many tasks the reply texts need so that each holds about ``TASK_TEXT`` of them, however many replies there are."""
    size = replies.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    return max(replies.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_TEXT))


def first_success(replies: DataFrame, max_attempts: int = 3, extra: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Per request, its first attempt with status 200 among the first ``max_attempts``.

    ``tasks`` is the result of :func:`text_tasks`, if the caller has it already.

    Output: ``request_id, endpoint, page, attempts, body`` and the ``extra`` columns. Evaluating the
    result fails when some request has no such attempt, so a job built on it
    writes nothing in that case.
    """
    ok = (F.col("status_code") == 200) & (F.col("attempt") <= max_attempts)
    # Dealt by request first, so that no task sorts all the reply texts it reads; those of failed attempts stay behind.
    tried = replies.select("request_id", F.when(ok, F.struct("attempt", "endpoint", "page", "body", *extra)).alias("_try"))
    best = tried.repartition(tasks or text_tasks(replies), "request_id").groupBy("request_id").agg(F.min("_try").alias("_ok"))
    ok = best.where(passes(F.col("_ok").isNotNull(), f"api: a request has no successful reply within {max_attempts} attempts"))
    return ok.select("request_id", F.col("_ok.endpoint").alias("endpoint"), F.col("_ok.page").alias("page"),
                      F.col("_ok.attempt").alias("attempts"), F.col("_ok.body").alias("body"),
                      *[F.col("_ok")[c].alias(c) for c in extra])


def unwrap(bodies: DataFrame, body: str = "body") -> DataFrame:
    """Cut records out of reply bodies: one row per record with its 1-based ``pos``.

    A JSON array gives its elements; an object with a ``data`` member gives
    that member's elements (its other members, such as ``next`` and ``count``,
    are dropped); any other object is one record; ``[]`` gives nothing. Each
    record is kept as compact JSON text in ``record``.
    """
    text = F.trim(F.col(body))
    is_list = text.startswith("[")
    has_data = F.array_contains(F.json_object_keys(F.col(body)), "data")
    records = (F.when(is_list, F.from_json(F.col(body), T.ArrayType(T.StringType())))
                .when(has_data, F.from_json(F.col(body), "struct<data: array<string>>").getField("data"))
                .otherwise(F.array(F.col(body))))
    others = [c for c in bodies.columns if c != body]
    return (bodies.select(*others, F.posexplode(records).alias("pos", RECORD))
                  .withColumn("pos", F.col("pos") + 1))


def json_text(record: str = RECORD, field: str = "id"):
    """A record member as text: strings as is, numbers in their JSON spelling, null as null."""
    return F.get_json_object(F.col(record), f"$.{field}")


def field_values(records: DataFrame) -> DataFrame:
    """One row per record member: ``field`` and ``value`` (text; JSON null is null)."""
    others = [c for c in records.columns if c != RECORD]
    return records.select(*others, F.explode(F.from_json(F.col(RECORD), "map<string,string>"))
                          .alias("field", "value"))


def field_order(records: DataFrame, group: str = "endpoint") -> dict[str, list[str]]:
    """Member names per group in first-seen order (by record position, then member position).

    The result has one entry per distinct member name, so collecting it is
    bounded by the width of the API, not by its volume.
    """
    # Records come in few shapes, so members are only listed for the first record of each shape.
    shapes = (records.groupBy(group, F.json_object_keys(F.col(RECORD)).alias("fields"))
              .agg(F.min(F.struct("request_id", "pos")).alias("_at")))
    keyed = shapes.select(group, "_at.*", F.posexplode("fields").alias("kpos", "field"))
    firsts = keyed.groupBy(group, "field").agg(F.min(F.struct("request_id", "pos", "kpos")).alias("_f"))
    order: dict[str, list[tuple]] = {}
    for r in firsts.collect():
        order.setdefault(r[group], []).append((tuple(r["_f"]), r["field"]))
    return {g: [f for _, f in sorted(items)] for g, items in order.items()}


def land_records(records: DataFrame, path: str, group: str = "endpoint") -> None:
    """Store record texts once, as JSON lines partitioned by ``group``.

    Later steps read this copy instead of re-evaluating the replies, so the
    source is read exactly once. Line breaks can only stand between the members
    of a record, never inside a value, so an indented record becomes one line.
    """
    records.select(group, F.regexp_replace(RECORD, r"[\r\n]+", " ").alias(RECORD)).write.mode("overwrite").partitionBy(group).text(path)


def parse_records(spark: SparkSession, path: str, order: Sequence[str],
                  declared: Mapping[str, str] | None = None) -> DataFrame:
    """Parse landed records, columns in API order.

    ``declared`` gives the SQL types of an endpoint's fields; fields that it does not
    name are text. Every plain value is read as text and then cast, so a number that
    some records send as a string fits, and one that does not parse fails the job.
    Without ``declared`` one schema is inferred over all records.
    """
    reader = spark.read.option("mode", "FAILFAST")
    if declared is None:
        parsed = reader.json(path)
        return parsed.select(*[c for c in order if c in parsed.columns])
    nested = {c: declared[c] for c in order if declared.get(c, "").startswith(("struct", "array", "map"))}
    raw = reader.schema(", ".join(f"`{c}` {nested.get(c, 'string')}" for c in order)).json(path)
    return raw.select(*[F.col(f"`{c}`") if c in nested else F.col(f"`{c}`").cast(declared.get(c, "string")).alias(c)
                        for c in order])


def drop_null_columns(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop columns that are null in every row, found with one aggregation.

    A struct counts as present even when its members are null. A frame without
    rows loses all of its columns.
    """
    if not df.columns:
        return df, []
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]).first()
    dropped = [c for c in df.columns if not counts[c]]
    return df.drop(*dropped), dropped


def _widen(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return T.LongType()
    if isinstance(a, (*numeric, T.FloatType, T.DoubleType)) and isinstance(b, (*numeric, T.FloatType, T.DoubleType)):
        return T.DoubleType()
    return T.StringType()


def _as(col: str, src: T.DataType, dst: T.DataType):
    if src == dst:
        return F.col(f"`{col}`")
    if isinstance(dst, T.StringType) and isinstance(src, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(F.col(f"`{col}`"))
    return F.col(f"`{col}`").cast(dst)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, columns in first-seen order, gaps null.

    Conflicting column types widen (integers to bigint, numbers to double,
    anything else to text) before the union, so the union cannot fail at run
    time on a value that does not cast.
    """
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    for f in frames:
        for field in f.schema.fields:
            if field.name not in types:
                order.append(field.name)
                types[field.name] = field.dataType
            else:
                types[field.name] = _widen(types[field.name], field.dataType)
    aligned = []
    for f in frames:
        have = {x.name: x.dataType for x in f.schema.fields}
        aligned.append(f.select(*[_as(c, have[c], types[c]).alias(c) if c in have
                                  else F.lit(None).cast(types[c]).alias(c) for c in order]))
    out = aligned[0]
    for f in aligned[1:]:
        out = out.unionByName(f)
    return out
