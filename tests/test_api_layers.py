"""Current customers and orders from replies made up for the tests, and their common replacement."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from helpers import sf_dir
from lamina.plans import api_layers
from lamina.session import work_location

REPLY = "request_id long, endpoint string, page int, attempt int, status_code int, fetched_at timestamp, body string"
TABLES = (api_layers.CUSTOMERS_TABLE, api_layers.ORDERS_TABLE, api_layers.ORDER_BUYERS_TABLE)


def reply(request, endpoint, hour, body, attempt=1, status=200):
    return request, endpoint, 1, attempt, status, dt.datetime(2024, 5, 1, hour), json.dumps(body)


OLD = [reply(1, "customers", 1, {"data": [{"id": 1, "name": "Ana", "active": True}, {"id": None, "name": "nobody"}]}),
       reply(2, "orders", 1, [{"id": 7, "customer_id": 1, "total": "10.50", "status": " Paid ", "order_time": "2024-05-01T10:00:00Z",
                               "shipping": {"uf": "sp"}},
                              {"id": 8, "customer_id": 99, "total": "n/a", "status": None, "order_time": "soon"}])]
NEW = [reply(3, "customers", 2, {"id": 1, "name": " Ana B", "active": None}),
       reply(4, "orders", 2, [{"id": 7, "customer_id": 1, "total": 1}, {"id": 7, "customer_id": 1, "total": 12, "status": "SENT"}]),
       reply(5, "orders", 0, [{"id": 8, "total": 5}])]


def test_latest_record_counts_with_all_its_values(spark):
    root = work_location(spark, "api")
    first = {tuple(r) for r in api_layers.load_replies(spark, spark.createDataFrame(OLD, REPLY), root).collect()}
    assert {r[0]: r[2:] for r in first} == {"7": ("paid", 10.5, "sp", "1", "Ana", True), "8": (None, None, None, "99", None, None)}
    rows = spark.createDataFrame((OLD + NEW)[::-1], REPLY)
    second = {r.order_id: tuple(r)[1:] for r in api_layers.load_replies(spark, rows, root).collect()}
    assert second == {"7": (None, "sent", 12.0, None, "1", " Ana B", None), "8": (None, None, None, None, "99", None, None)}


def test_delivered_replies(spark):
    rows = api_layers.api_medallion(spark, sf_dir("sf0.001"))
    assert rows.count() == rows.select("order_id").distinct().count() > 0
