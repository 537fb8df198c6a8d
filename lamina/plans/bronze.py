"""Bronze layer: delivered files -> typed, date-stamped raw snapshots.

Each load stamps a day's file with its load day (``aud_partition_dt``) and the
source name (``aud_source``) and replaces exactly that day's partition. Rows
are copied as delivered: ids stay text with their leading zeros, and nothing is
trimmed, filtered, de-duplicated or corrected. The only derived columns are
the order date's name (``data`` -> ``data_pedido_dt``) and the unpadded
year-month key ``month_id``.

A catch-up over many days is the same load with every day's partition written
by one job: replacing partition by partition or all at once gives the same
table.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lamina.functions import month_key_from_date, month_key_from_parts
from lamina.schemas import BRANDS, ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS, TARGETS, Entity
from lamina.sources.files import DELIVERY_DT, delivered
from lamina.sources.tables import conform, read_table, replace_partitions

PARTITION = "aud_partition_dt"


def bronze_rows(entity: Entity, file_rows: DataFrame, day: Column | dt.date | None = None,
                source: str | None = None) -> DataFrame:
    """Shape delivered file rows as bronze rows of ``entity``.

    ``day`` is the load day; by default each row's own ``delivery_dt``, which
    is the run date that loads it.
    """
    load_day = F.col(DELIVERY_DT) if day is None else (day if isinstance(day, Column) else F.lit(day))
    if entity is TARGETS:
        derived = {"month_id": month_key_from_parts("ano", "mes")}
    elif entity is ORDERS:
        derived = {"data_pedido_dt": F.col("data"), "month_id": month_key_from_date("data")}
    else:
        derived = {}
    shaped = file_rows.select(
        *[derived.get(c, F.col(c)).alias(c) for c in entity.columns],
        load_day.cast("date").alias(PARTITION),
        F.lit(source or entity.source).alias("aud_source"))
    return conform(shaped, entity.bronze_schema())


def read_bronze(spark: SparkSession, entity: Entity, path: str) -> DataFrame:
    return read_table(spark, path, entity.bronze_schema())


def load_days(entity: Entity, file_rows: DataFrame, path: str,
              days: Iterable[dt.date] | None = None, source: str | None = None) -> set:
    """Load the files of ``days`` (default: every day present) into the bronze table.

    Each listed day's partition is replaced by that day's rows; a listed day
    without rows is cleared. Other days are untouched. Returns the listed days.
    """
    rows = file_rows
    if days is not None:
        days = set(days)
        rows = rows.filter(F.col(DELIVERY_DT).isin(sorted(days)))
    shaped = bronze_rows(entity, rows, source=source)
    if days is None:
        replace_partitions(shaped, path, PARTITION, None, cluster_by=entity.bronze_cluster)
        return None
    replace_partitions(shaped, path, PARTITION, days, cluster_by=entity.bronze_cluster)
    return days


def load_day(entity: Entity, file_rows: DataFrame, day: dt.date, path: str,
             source: str | None = None) -> None:
    """Load one day's file (already cut to that day; its ``delivery_dt`` is ignored).

    A re-run replaces the day; an empty file clears it.
    """
    shaped = bronze_rows(entity, file_rows, day=day, source=source)
    present = {day} if not file_rows.isEmpty() else set()
    replace_partitions(shaped, path, PARTITION, {day}, cluster_by=entity.bronze_cluster,
                       present=present)


def delete_partition(bronze: DataFrame, day: dt.date) -> DataFrame:
    """The table without load day ``day`` (a partition-pruned filter)."""
    return bronze.filter(~F.col(PARTITION).eqNullSafe(F.lit(day)))


def _load_all(spark: SparkSession, source_dir: str, entity: Entity, path: str | None = None) -> DataFrame:
    from lamina.session import work_location
    path = path or work_location(spark, entity.bronze_table)
    load_days(entity, delivered(spark, source_dir, entity.file), path)
    return read_bronze(spark, entity, path)


def bronze_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw brand snapshots after loading every delivered brand file."""
    return _load_all(spark, source_dir, BRANDS)


def bronze_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw product snapshots, files sorted by category within each load day."""
    return _load_all(spark, source_dir, PRODUCTS)


def bronze_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw monthly brand targets with the unpadded year-month key."""
    return _load_all(spark, source_dir, TARGETS)


def bronze_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order snapshots with the order date and its year-month key."""
    return _load_all(spark, source_dir, ORDERS)


def bronze_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order-line snapshots."""
    return _load_all(spark, source_dir, ORDER_ITEMS)


def bronze_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Bronze rows of every entity straight from the landing tables, without writing."""
    return {e.name: bronze_rows(e, delivered(spark, source_dir, e.file)) for e in ENTITIES}


#: Reference SQL (DuckDB) for the raw snapshot tables after loading every delivered day.
BRONZE_BRANDS_SQL = "SELECT id, nome, delivery_dt AS aud_partition_dt, 'marca.csv' AS aud_source FROM marca"
BRONZE_PRODUCTS_SQL = ("SELECT id, id_marca, nome, categoria, delivery_dt AS aud_partition_dt, "
                       "'produto.csv' AS aud_source FROM produto")
BRONZE_TARGETS_SQL = ("SELECT CAST(ano AS VARCHAR) || '-' || CAST(mes AS VARCHAR) AS month_id, id_marca, vlr_meta, "
                      "delivery_dt AS aud_partition_dt, 'meta.csv' AS aud_source FROM meta")
BRONZE_ORDERS_SQL = ("SELECT id, data AS data_pedido_dt, strftime(data, '%Y-%-m') AS month_id, sgl_uf_entrega, "
                     "vlr_total, delivery_dt AS aud_partition_dt, 'pedido.csv' AS aud_source FROM pedido")
BRONZE_ORDER_ITEMS_SQL = ("SELECT id_pedido, id_produto, vlr_unitario, qtd_produto, flg_cancelado, "
                          "delivery_dt AS aud_partition_dt, 'pedido_item.csv' AS aud_source FROM pedido_item")
