"""Maintenance of the raw snapshot tables: reloads, deletes and layouts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lamina.plans.bronze import PARTITION, bronze_rows, load_day, load_days, read_bronze
from lamina.schemas import ORDERS, PRODUCTS, Entity
from lamina.session import work_location
from lamina.sources.files import DELIVERY_DT, day_file, delivered
from lamina.sources.tables import read_table, replace_partitions, write_table

RELOAD_DAY = dt.date(2024, 6, 3)


def drop_day(entity: Entity, path: str, day: dt.date, spark: SparkSession) -> None:
    """Remove one load day from a bronze table; other days are untouched, a missing day is a no-op."""
    empty = spark.createDataFrame([], entity.bronze_schema())
    replace_partitions(empty, path, PARTITION, {day}, present=set())


def snapshot_reload(spark: SparkSession, source_dir: str, day: dt.date = RELOAD_DAY) -> DataFrame:
    """Reload one day of the raw order table three times: its file, the same file, an empty file.

    The result is the table with every other day untouched and ``day`` empty.
    """
    files = delivered(spark, source_dir, ORDERS.file)
    path = work_location(spark, "bronze_orders_reload")
    load_days(ORDERS, files, path)
    todays = day_file(files, day).drop(DELIVERY_DT)
    load_day(ORDERS, todays, day, path)
    load_day(ORDERS, todays, day, path)
    load_day(ORDERS, todays.limit(0), day, path)
    return read_bronze(spark, ORDERS, path)


def delete_partition(spark: SparkSession, source_dir: str, day: dt.date = RELOAD_DAY) -> DataFrame:
    """The raw order table after removing load day ``day``."""
    path = work_location(spark, "bronze_orders_delete")
    load_days(ORDERS, delivered(spark, source_dir, ORDERS.file), path)
    drop_day(ORDERS, path, day, spark)
    return read_bronze(spark, ORDERS, path)


def partitioned_write(spark: SparkSession, source_dir: str, partition: str = "month_id") -> DataFrame:
    """Write the raw order rows partitioned by ``partition`` to a fresh location and read them back."""
    rows = bronze_rows(ORDERS, delivered(spark, source_dir, ORDERS.file))
    path = work_location(spark, "orders_by_" + partition)
    write_table(rows, path, partition=partition)
    return read_table(spark, path, ORDERS.bronze_schema())


def clustered_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the raw product rows by load day with each file sorted by category; read them back."""
    rows = bronze_rows(PRODUCTS, delivered(spark, source_dir, PRODUCTS.file))
    path = work_location(spark, "products_clustered")
    write_table(rows, path, partition=PARTITION, cluster_by=("categoria",))
    return read_table(spark, path, PRODUCTS.bronze_schema())



#: Reference SQL (DuckDB): the raw order table without the reloaded or deleted day.
ORDERS_WITHOUT_RELOAD_DAY_SQL = (
    "SELECT id, data AS data_pedido_dt, strftime(data, '%Y-%-m') AS month_id, sgl_uf_entrega, vlr_total, "
    "delivery_dt AS aud_partition_dt, 'pedido.csv' AS aud_source FROM pedido WHERE delivery_dt <> DATE '2024-06-03'")
