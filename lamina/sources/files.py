"""Delivered daily files.

Each source file arrives once a day. Two physical forms are supported:

* a *landing table*: all delivered rows of one file kind in a Parquet table,
  each row tagged with ``delivery_dt``, the day whose file held it;
* comma-separated files with one header row, read by header name.

Either way the rows are bound by column name and cast to the file's fixed
schema, so the column order of the delivery does not matter.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from lamina.operators.upsert import passes
from lamina.schemas import FILE_SCHEMAS

DELIVERY_DT = "delivery_dt"


def landing_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob.

    The file stream source discovers new files under a folder or a glob; a
    landing table stored as one file is addressed through a one-file glob.
    """
    if path.rstrip("/").endswith(".parquet"):
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def delivered(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All delivered rows of one file kind from its landing table, typed by name."""
    schema = FILE_SCHEMAS[name]
    raw = spark.read.parquet(landing_path(root, name))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def day_file(rows: DataFrame, day: dt.date) -> DataFrame:
    """The rows of the file delivered on ``day`` (a pushed-down filter on the landing table)."""
    return rows.filter(F.col(DELIVERY_DT) == F.lit(day))


def delivery_days(rows: DataFrame) -> list[dt.date]:
    """The distinct delivery days, ascending (a calendar-sized list)."""
    return sorted(r[0] for r in rows.select(DELIVERY_DT).distinct().collect())


def latest_delivery(rows: DataFrame) -> dt.date | None:
    return rows.agg(F.max(DELIVERY_DT)).first()[0]


def read_csv_by_header(spark: SparkSession, paths: str | Sequence[str],
                       schema: T.StructType, file_column: str | None = None) -> DataFrame:
    """Read comma-separated files with a header row into ``schema``, binding by each file's own header.

    Folders are read with all folders in them; ``file_column`` adds each row's file path under that name.

    Every field is first read as text and then cast to the declared type, so a
    value that does not parse fails the read instead of turning into null; a row
    with the wrong number of fields fails too (``FAILFAST``). Files may order their
    columns differently but must hold the same ones. Quotes are doubled inside
    quoted fields, which may hold line breaks. An empty unquoted field is null, a quoted one is empty text.
    """
    reader = (spark.read.option("inferSchema", False).option("multiLine", True).option("recursiveFileLookup", True)
              .option("sep", ",").option("quote", '"').option("escape", '"')
              .option("nullValue", "\0")  # else quoted empty text is read as null, too
              .option("mode", "FAILFAST").option("encoding", "UTF-8")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    paths = paths if isinstance(paths, str) else list(paths)
    names = reader.option("header", True).csv(paths).columns
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"delivered file lacks columns {missing}; header has {names}")
    # A header is the row that holds exactly the column names, in any order. Most rows are told apart by their first field.
    plain = reader.option("header", False).schema(", ".join(f"_c{i} string" for i in range(len(names)))).csv(paths)
    maybe = F.col("_c0").isin(names)
    is_header = F.coalesce(maybe & (F.array_sort(F.array(*plain.columns)) == F.array(*[F.lit(n) for n in sorted(names)])), F.lit(False))
    file, line = F.col("_metadata.file_path").alias("file"), F.array(*plain.columns).alias("line")
    headers = plain.where(maybe).where(is_header).select(file, line).distinct().select(
        "file", *[F.array_position("line", f.name).cast("int").alias(f"_at_{f.name}") for f in schema.fields])
    # There is one header a file, so the rows stay where they are read.
    bound = plain.where(~is_header).select(file, line).join(F.broadcast(headers), "file", "left").where(
        passes(F.col(f"_at_{schema.fields[0].name}").isNotNull(), "a delivered file has no header row, or other columns than the rest"))
    columns = [F.element_at("line", F.col(f"_at_{f.name}")).cast(f.dataType).alias(f.name) for f in schema.fields]
    return bound.select(*columns, *([F.col("file").alias(file_column)] if file_column else []))
