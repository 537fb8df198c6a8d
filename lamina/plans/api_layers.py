"""From raw API replies to current customers and orders, and one analysis row per order with its buyer.

A record's current version is the one whose reply was fetched last. The records are stored once,
which also shows whether every request has a reply. The three tables are then replaced
together, so one failed request leaves all of them as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lamina.functions import parse_timestamp
from lamina.operators.records import RECORD, first_success, json_text, unwrap
from lamina.plans.api import numeric_amount, read_replies
from lamina.plans.medallion import Warehouse
from lamina.session import checkpoint_root, work_location
from lamina.sources.tables import write_tables

CUSTOMERS_TABLE = "silver_api_customers"
ORDERS_TABLE = "silver_api_orders"
ORDER_BUYERS_TABLE = "gold_api_orders"


def current_records(replies: DataFrame) -> DataFrame:
    """Per endpoint and id, the record of the reply fetched last: ``endpoint, id, fetched_at, record``.

    Equal times go to the highest request, then to the last place in the body. Records without
    an id are left out.
    """
    counted = first_success(replies, extra=["fetched_at"]).select("request_id", "endpoint", "body", "fetched_at")
    return (unwrap(counted).withColumn("id", json_text(RECORD, "id")).where("id IS NOT NULL")
            .groupBy("endpoint", "id").agg(F.max(F.struct("fetched_at", "request_id", "pos", RECORD)).alias("_last"))
            .select("endpoint", "id", "_last.fetched_at", f"_last.{RECORD}"))


def customers(records: DataFrame) -> DataFrame:
    return records.where(F.col("endpoint") == "customers").select(
        F.col("id").alias("customer_id"), json_text(RECORD, "name").alias("customer_name"),
        json_text(RECORD, "active").try_cast("boolean").alias("customer_active"), "fetched_at")


def orders(records: DataFrame) -> DataFrame:
    return records.where(F.col("endpoint") == "orders").withColumn("total", json_text(RECORD, "total")).select(
        F.col("id").alias("order_id"), parse_timestamp(json_text(RECORD, "order_time")).alias("order_time"),
        F.lower(F.trim(json_text(RECORD, "status"))).alias("status"), numeric_amount("total").alias("amount"),
        json_text(RECORD, "shipping.uf").alias("uf"), json_text(RECORD, "customer_id").alias("customer_id"), "fetched_at")


def with_buyers(order_rows: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """One row per order; orders of unknown customers or without one stay."""
    return order_rows.drop("fetched_at").join(customer_rows.drop("fetched_at"), "customer_id", "left").select(
        "order_id", "order_time", "status", "amount", "uf", "customer_id", "customer_name", "customer_active")


def load_replies(spark: SparkSession, replies: DataFrame, root: str) -> DataFrame:
    """Replace the customer, order and analysis tables under ``root`` from ``replies``; return the last."""
    checkpoint_root(spark)
    records = current_records(replies).checkpoint()
    wh = Warehouse(root)
    customer_rows, order_rows = customers(records), orders(records)
    analysis = with_buyers(order_rows, customer_rows)
    write_tables({wh.path(CUSTOMERS_TABLE): customer_rows, wh.path(ORDERS_TABLE): order_rows,
                  wh.path(ORDER_BUYERS_TABLE): analysis})
    return spark.read.schema(analysis.schema).parquet(wh.path(ORDER_BUYERS_TABLE))


def api_medallion(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every current order of the reply log with its current buyer."""
    return load_replies(spark, read_replies(spark, source_dir), root or work_location(spark, "warehouse_api"))
