"""Loading delivered comma-separated files into the raw snapshot tables.

Files lie in one folder per kind and day, ``<folder>/pedido/delivery_dt=2024-01-02/``, in any
number. Each has a header row, which binds its columns. Every day with a folder is
replaced by the rows of its files, so a day whose files hold only headers becomes empty. A
value that doesn't fit its type fails the load, and the tables keep the day's old rows.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from lamina.operators.records import union_by_name
from lamina.plans.bronze import load_days, read_bronze
from lamina.schemas import ENTITIES, FILE_SCHEMAS, Entity
from lamina.sources.files import DELIVERY_DT, read_csv_by_header
from lamina.sources.tables import existing_partitions, partition_dir


def load_csv_days(spark: SparkSession, entity: Entity, folder: str, path: str,
                  days: Iterable[dt.date] | None = None) -> set[dt.date]:
    """Load the files of ``days`` (default: every day with a folder) into the raw table at ``path``; return the days."""
    kind = f"{folder.rstrip('/')}/{entity.file}"
    found = {d for d in existing_partitions(spark, kind, DELIVERY_DT) if d is not None}
    chosen = found if days is None else set(days)
    if chosen - found:
        raise ValueError(f"no {entity.file} files for {', '.join(map(str, sorted(chosen - found)))}")
    if not chosen:
        return chosen
    schema = T.StructType([f for f in FILE_SCHEMAS[entity.file].fields if f.name != DELIVERY_DT])
    folders = kind if chosen == found else [partition_dir(kind, DELIVERY_DT, d) for d in sorted(chosen)]
    rows = read_csv_by_header(spark, folders, schema, file_column="_file")
    day = F.regexp_extract("_file", rf"/{DELIVERY_DT}=([0-9-]+)/", 1).cast("date")
    load_days(entity, rows.withColumn(DELIVERY_DT, day), path, chosen)
    return chosen


def load_csv_snapshots(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load every day of all five kinds into the raw tables under ``root``; return them stacked by column name."""
    tables = []
    for entity in ENTITIES:
        path = f"{root.rstrip('/')}/{entity.bronze_table}"
        load_csv_days(spark, entity, folder, path)
        tables.append(read_bronze(spark, entity, path).withColumn("table_name", F.lit(entity.file)))
    return union_by_name(tables).select("table_name", *STACKED)


#: Columns of the stacked tables, audit columns last.
STACKED = ("id", "nome", "id_marca", "categoria", "month_id", "vlr_meta", "data_pedido_dt", "sgl_uf_entrega", "vlr_total",
           "id_pedido", "id_produto", "vlr_unitario", "qtd_produto", "flg_cancelado", "aud_partition_dt", "aud_source")
