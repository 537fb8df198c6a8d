"""Reading and writing layer tables stored as Parquet folders.

A table is a folder, partitioned by one date column:

* A replacement (of the whole table or of some partitions) is first stored in
  full beside the table and then put in place. A job that fails while computing leaves the table as it
  was. A run that stops while the rows move in is completed by
  :func:`finish_pending`, which every write and every run starts with: putting
  stored rows in place again gives the same table. One writer per table at a time is assumed.
* Partitions are put in place with Spark's dynamic partition overwrite; those
  that end up with no rows are cleared with a static overwrite of an empty
  frame (dynamic overwrite cannot clear them).
* Rows are clustered before writing: rebalanced by the partition column
  (adaptive execution splits oversized partitions and merges small ones) and
  sorted by the partition and cluster columns, so each file covers a narrow
  range and Parquet min/max statistics let readers skip files.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from typing import Iterable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table folder with a fixed schema; a missing folder reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def cluster(df: DataFrame, partition: str | None, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Lay rows out for a partitioned, clustered write.

    The ``rebalance`` hint hash-partitions rows by the table's partition
    column, so each table partition is written by one task into one file,
    while adaptive execution splits a partition that is much larger than the
    advisory size over several tasks and merges small ones; unlike range
    partitioning it needs no sampling pass over the input. Within each task
    rows are sorted by the partition and cluster columns, so files are sorted
    and Parquet min/max statistics let readers skip them.
    """
    lead = [c for c in [partition, *cluster_by] if c]
    if not lead:
        return df
    if partition:
        spread = df.hint("rebalance", partition)
    else:
        spread = df.repartitionByRange(*[F.col(c) for c in lead])
    return spread.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in lead])


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition: str | None = None,
                cluster_by: Sequence[str] = ()) -> None:
    """Write a whole table (``mode`` 'overwrite' replaces all of it, 'append' adds to it).

    A replacement is computed and stored beside the table first, so a failing
    job leaves the old contents as they were.
    """
    spark = df.sparkSession
    finish_pending(spark, path)
    if mode == "overwrite" and _exists(spark, path):
        _swap(_stage(df, path, "table", partition, cluster_by, ()), spark, path)
        return
    _writer(cluster(df, partition, cluster_by), mode, "static", partition).parquet(path)


def write_tables(tables: Mapping[str, DataFrame]) -> None:
    """Replace several whole tables (path to rows) together.

    All rows are stored beside their tables first. Only then is the replacement declared
    valid, with one marker for all tables, and put in place. A job that fails before
    leaves every table as it was; a stop after it is made good by :func:`finish_pending` of each table.
    """
    spark = next(iter(tables.values())).sparkSession
    for path in tables:
        finish_pending(spark, path)
    marker = f"{_pending_root(next(iter(tables)))}/valid-{time.time_ns():020d}"
    staged = {path: _stage(df, path, "table", None, (), (), marker) for path, df in tables.items()}
    fs, where = _file_system(spark, marker)
    fs.create(where).close()
    for path, stage in staged.items():
        _swap(stage, spark, path)


def _writer(df: DataFrame, mode: str, overwrite: str, partition: str | None):
    writer = df.write.mode(mode).options(partitionOverwriteMode=overwrite, compression="zstd")
    return writer.partitionBy(partition) if partition else writer


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def _exists(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return fs.exists(where)


def _pending_root(path: str) -> str:
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_pending_{name}"


def _stage(df: DataFrame, path: str, kind: str, partition: str | None, cluster_by: Sequence[str],
           emptied: Iterable, valid_with: str | None = None) -> str:
    """Store the new rows and what to do with them beside the table; return the folder.

    ``emptied`` are partitions to clear unless the new rows hold them.
    The rows' own success marker is written last, so a stage is either whole or ignored.
    With ``valid_with``, it is also ignored until that file exists.
    """
    spark = df.sparkSession
    staged = f"{_pending_root(path)}/{time.time_ns():020d}"
    plan = json.dumps({"kind": kind, "partition": partition, "cluster_by": list(cluster_by),
                       "schema": df.schema.json(), "emptied": [None if v is None else str(v) for v in emptied], "valid_with": valid_with})
    spark.createDataFrame([(plan,)], "value string").coalesce(1).write.text(f"{staged}/plan")
    df.write.option("compression", "zstd").parquet(f"{staged}/rows")
    return staged


def _swap(staged: str, spark: SparkSession, path: str, made_here: bool = True) -> None:
    """Put staged rows in place. Repeating it changes nothing, so an interrupted swap is simply run again."""
    plan = json.loads(spark.read.text(f"{staged}/plan").first()[0])
    schema = T.StructType.fromJson(json.loads(plan["schema"]))
    rows = spark.read.schema(schema).parquet(f"{staged}/rows")
    partition = plan["partition"]
    spread = cluster(rows, partition, plan["cluster_by"])
    if plan["kind"] == "table":
        _writer(spread, "overwrite", "static", partition).parquet(path)
    else:
        _writer(spread, "overwrite", "dynamic", partition).parquet(path)
        empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != partition]))
        held = {None if v is None else str(v) for v in partition_values(rows, partition)} if plan["emptied"] else set()
        for value in sorted(set(plan["emptied"]) - held, key=str):
            empty.write.mode("overwrite").parquet(partition_dir(path, partition, value))
    fs, where = _file_system(spark, staged)
    if made_here:
        fs.delete(where, True)
    else:
        fs.mkdirs(where.suffix("/done"))


def finish_pending(spark: SparkSession, path: str) -> None:
    """Complete a replacement that an earlier run had stored but not yet put in place."""
    fs, root = _file_system(spark, _pending_root(path))
    if not fs.exists(root):
        return
    for status in sorted(fs.listStatus(root), key=lambda s: s.getPath().getName()):
        staged = status.getPath()
        if fs.exists(staged.suffix("/rows/_SUCCESS")) and not fs.exists(staged.suffix("/done")):
            marker = json.loads(spark.read.text(f"{staged.toString()}/plan").first()[0]).get("valid_with")
            if marker is None or _exists(spark, marker):
                _swap(staged.toString(), spark, path, made_here=False)


def partition_dir(path: str, column: str, value) -> str:
    if value is None:
        text = NULL_PARTITION
    elif isinstance(value, (dt.date, dt.datetime)):
        text = value.isoformat()[:10]
    else:
        text = str(value)
    return f"{path.rstrip('/')}/{column}={text}"


def replace_partitions(df: DataFrame, path: str, partition: str, touched: Iterable | None,
                       cluster_by: Sequence[str] = (), present: Iterable | None = None) -> None:
    """Replace exactly the ``touched`` partitions of a table with the rows of ``df``.

    ``df`` must only hold rows of touched partitions. Partitions outside
    ``touched`` are never read or written. ``touched=None`` means the
    partitions ``df`` holds, which needs no extra pass. ``present`` (the
    partition values that ``df`` holds) may be given when the caller already
    knows them; otherwise they are taken from the stored rows.
    """
    if touched is None:
        _writer(cluster(df, partition, cluster_by), "overwrite", "dynamic", partition).parquet(path)
        return
    touched = set(touched)
    if not touched:
        return
    spark = df.sparkSession
    finish_pending(spark, path)
    stored = existing_partitions(spark, path, partition) & touched
    if not stored:
        # Nothing is replaced: a stopped write is made good by writing the same partitions again.
        _writer(cluster(df, partition, cluster_by), "overwrite", "dynamic", partition).parquet(path)
        return
    _swap(_stage(df, path, "partitions", partition, cluster_by, sorted(stored - set(present or ()), key=str)), spark, path)


def existing_partitions(spark: SparkSession, path: str, partition: str) -> set:
    """Partition values that currently have a folder under the table, from one directory listing.

    Only the table's first level is listed (one entry per partition), never
    its data files, so the cost does not grow with the number of files.
    """
    fs, root = _file_system(spark, path)
    if not fs.exists(root):
        return set()
    prefix = f"{partition}="
    found = set()
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            text = name[len(prefix):]
            found.add(None if text == NULL_PARTITION else _parse_partition(text))
    return found


def _parse_partition(text: str):
    from urllib.parse import unquote
    text = unquote(text)
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        try:
            return int(text)
        except ValueError:
            return text


def partition_values(df: DataFrame, partition: str) -> set:
    """Distinct values of a partition column (bounded by the calendar, not by volume)."""
    return {r[0] for r in df.select(partition).distinct().collect()}
