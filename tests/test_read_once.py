"""Rows move and are sorted no more often than a job needs."""

from __future__ import annotations

import datetime as dt

from lamina.operators import records
from lamina.operators.records import first_success
from lamina.plans import gold
from lamina.plans.api import clean_endpoints
from lamina.schemas import BRANDS, ORDER_ITEMS, ORDERS, PRODUCTS
from lamina.streaming.bronze_stream import start_bronze_stream

DAY = dt.date(2024, 1, 2)


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_analysis_rows_read_every_table_once(spark, capsys):
    state = {e.name: spark.createDataFrame([], e.silver_schema()) for e in (ORDERS, ORDER_ITEMS)}
    versions = [gold.versions(e, spark.createDataFrame([], e.bronze_schema())) for e in (PRODUCTS, BRANDS)]
    touched = spark.createDataFrame([("o1", DAY)], "_t_id string, _t_day date")
    rows = gold.incremental_rows(state["orders"], state["order_items"], *versions, touched)
    assert plan_of(rows, capsys).count("Scan ExistingRDD") == 5


def test_replies_are_not_sorted_where_they_are_read(spark, capsys):
    replies = spark.createDataFrame([(1, "orders", 1, 1, 200, "[]")],
                                    "request_id long, endpoint string, page int, attempt int, status_code int, body string")
    found = first_success(replies)
    below = plan_of(found, capsys).partition("Exchange")[2]
    assert below and "Sort" not in below
    assert [r.body for r in found.collect()] == ["[]"]


def test_reply_texts_get_as_many_tasks_as_they_fill(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(records, "TASK_TEXT", 100)
    # Customers made up for the test; each stands in two replies.
    replies = spark.createDataFrame([(i, "customers", i, 1, 200, f'[{{"id": {1000 + i // 2}, "name": "Customer"}}]') for i in range(60)],
                                    "request_id long, endpoint string, page int, attempt int, status_code int, body string")
    endpoints = clean_endpoints(spark, replies, f"{tmp_path}/records")
    assert first_success(replies).rdd.getNumPartitions() == endpoints.distinct("customers").rdd.getNumPartitions() == 21
    assert endpoints.distinct("customers").count() == 30


def test_streamed_batch_adds_one_file_to_a_day(spark, tmp_path):
    files = spark.createDataFrame([(f"o{i}", "p1", 1.0, 1, "N", DAY) for i in range(40)],
                                  "id_pedido string, id_produto string, vlr_unitario double, qtd_produto long, "
                                  "flg_cancelado string, delivery_dt date")
    files.repartition(4).write.parquet(f"{tmp_path}/files")
    start_bronze_stream(spark, f"{tmp_path}/files", ORDER_ITEMS, f"{tmp_path}/table", f"{tmp_path}/log").awaitTermination()
    assert len(list((tmp_path / "table").glob("*/*.parquet"))) == 1
    assert spark.read.parquet(f"{tmp_path}/table").count() == 40
