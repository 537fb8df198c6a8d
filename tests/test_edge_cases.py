"""Edge cases on small hand-built rows (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from lamina.operators.records import first_success, unwrap
from lamina.operators.upsert import merge_upsert, replay_state
from lamina.plans import bronze, silver
from lamina.plans.api import clean_endpoints, stack
from lamina.plans.gold import gold_rows
from lamina.plans.merges import replace_by_key
from lamina.schemas import BRANDS, FILE_SCHEMAS, ORDER_ITEMS, ORDERS, PRODUCTS
from lamina.session import work_location
from lamina.sources.files import read_csv_by_header
from lamina.sources.rest import Backoff, fetch
from lamina.sources.tables import existing_partitions

D1, D2 = dt.date(2024, 4, 1), dt.date(2024, 4, 2)


def files(spark, name, rows):
    return spark.createDataFrame(rows, FILE_SCHEMAS[name])


def state(spark, entity, name, rows):
    return silver.silver_state(entity, bronze.bronze_rows(entity, files(spark, name, rows)))


# -- analysis table: lookup misses, cancelled lines, orders without lines ----

def test_gold_lookup_misses(spark):
    brands = state(spark, BRANDS, "marca", [("1", "Acme", D1)])
    products = state(spark, PRODUCTS, "produto", [("10", "1", "Ball", "Sport", D1), ("11", "9", "Cap", "Wear", D1)])
    orders = state(spark, ORDERS, "pedido", [
        ("100", dt.date(2024, 3, 5), "SP", 70.0, D1), ("101", dt.date(2024, 10, 1), "RJ", 5.0, D1),
        ("102", dt.date(2024, 10, 2), "MG", 0.0, D1)])
    lines = state(spark, ORDER_ITEMS, "pedido_item", [
        ("100", "10", 20.0, 2, "N", D1), ("100", "11", 30.0, 1, "S", D1), ("101", "99", 5.0, 1, "N", D1),
        ("999", "10", 1.0, 1, "N", D1)])
    got = {tuple(r) for r in gold_rows(orders, lines, products, brands, D1)
           .select("id_pedido", "month_id", "vlr_total", "qtd_produto", "id_produto", "id_marca").collect()}
    assert got == {("100", "2024-3", 70.0, 2, "10", "1"), ("100", "2024-3", 70.0, 1, "11", None),
                   ("101", "2024-10", 5.0, 1, None, None), ("102", "2024-10", 0.0, None, None, None)}


# -- upserts ------------------------------------------------------------------

def brand_table(spark, rows_by_day):
    rows = [(i, n, d) for d, day_rows in rows_by_day for i, n in day_rows]
    return silver.silver_state(BRANDS, bronze.bronze_rows(BRANDS, files(spark, "marca", rows)))


@pytest.mark.parametrize("day1, day2, expected", [
    ([("1", "a")], [("1", "b")], {("1", "b", D1, D2)}),
    ([("1", "a")], [("1", "a")], {("1", "a", D1, D2)}),
    ([("1", "a")], [("1", None)], {("1", None, D1, D2)}),
    ([("1", "a")], [("2", "b")], {("1", "a", D1, D1), ("2", "b", D2, D2)}),
    ([(None, "a")], [(None, "b")], {(None, "a", D1, D1), (None, "b", D2, D2)}),
])
def test_daily_upsert_cases(spark, day1, day2, expected):
    got = {tuple(r) for r in brand_table(spark, [(D1, day1), (D2, day2)]).collect()}
    assert got == expected


def test_apply_days_on_stored_table_matches_replay_and_reruns_are_noops(spark):
    path = work_location(spark, "test_brands")
    rows = files(spark, "marca", [("1", "a", D1), (None, "x", D1), ("1", "b", D2), ("2", " c", D2), (None, "x", D2)])
    b = bronze.bronze_rows(BRANDS, rows)
    silver.apply_days(spark, BRANDS, b, path, [D1])
    silver.apply_days(spark, BRANDS, b, path, [D2])
    first = Counter(tuple(r) for r in silver.read_silver(spark, BRANDS, path).collect())
    silver.apply_days(spark, BRANDS, b, path, [D2])
    again = Counter(tuple(r) for r in silver.read_silver(spark, BRANDS, path).collect())
    want = Counter(tuple(r) for r in silver.silver_state(BRANDS, b).collect())
    assert first == want == again


def test_order_date_change_moves_partition(spark):
    path = work_location(spark, "test_orders")
    rows = files(spark, "pedido", [("7", dt.date(2024, 5, 1), "SP", 1.0, D1),
                                   ("7", dt.date(2024, 5, 3), "SP", 1.0, D2)])
    b = bronze.bronze_rows(ORDERS, rows)
    silver.apply_days(spark, ORDERS, b, path, [D1])
    silver.apply_days(spark, ORDERS, b, path, [D2])
    got = silver.read_silver(spark, ORDERS, path).collect()
    assert [(r["id"], r["data_pedido_dt"], r["aud_insert_dt"], r["aud_update_dt"]) for r in got] == [
        ("7", dt.date(2024, 5, 3), D1, D2)]
    assert dt.date(2024, 5, 1) not in existing_partitions(spark, path, "data_pedido_dt") or \
        spark.read.parquet(f"{path}/data_pedido_dt=2024-05-01").count() == 0


def test_merge_upsert_duplicates(spark):
    schema = "id string, nome string"
    empty = spark.createDataFrame([], schema)
    both = merge_upsert(empty, spark.createDataFrame([("3", "a"), ("3", "b")], schema), ["id"])
    assert sorted(tuple(r) for r in both.collect()) == [("3", "a"), ("3", "b")]
    target = spark.createDataFrame([("3", "a")], schema)
    ambiguous = merge_upsert(target, spark.createDataFrame([("3", "b"), ("3", "c")], schema), ["id"])
    with pytest.raises(Exception, match="two source rows match one target row"):
        ambiguous.collect()


def test_null_keys_match_only_when_null_safe(spark):
    schema = "id string, nome string"
    target = spark.createDataFrame([(None, "a")], schema)
    source = spark.createDataFrame([(None, "b")], schema)
    assert len(merge_upsert(target, source, ["id"]).collect()) == 2
    assert [tuple(r) for r in merge_upsert(target, source, ["id"], null_safe=True).collect()] == [(None, "b")]
    assert [tuple(r) for r in replace_by_key(target, source, ["id"]).collect()] == [(None, "b")]


def test_stale_snapshot_rows_do_not_apply(spark):
    path = work_location(spark, "test_stale")
    b = bronze.bronze_rows(BRANDS, files(spark, "marca", [("1", "a", D1), ("1", "z", D1)]))
    silver.apply_days(spark, BRANDS, b, path, [D1])
    silver.apply_days(spark, BRANDS, b, path, [D2])
    assert [tuple(r) for r in silver.read_silver(spark, BRANDS, path).collect()] == [("1", "a", D1, D1)]


def test_replay_state_reduces_repeats_within_a_day(spark):
    df = spark.createDataFrame([("1", None, D1), ("1", "b", D1), ("1", "a", D2), ("1", "c", D2)],
                               "id string, nome string, aud_partition_dt date")
    assert [tuple(r) for r in replay_state(df, ["id"], ["nome"]).collect()] == [("1", "a", D1, D2)]


# -- bronze reloads -----------------------------------------------------------

def test_empty_reload_clears_only_that_day(spark):
    path = work_location(spark, "test_reload")
    rows = files(spark, "pedido", [("1", D1, "SP", 1.0, D1), ("2", D2, "RJ", 2.0, D2)])
    bronze.load_days(ORDERS, rows, path)
    day2 = rows.filter(F.col("delivery_dt") == D2).drop("delivery_dt")
    bronze.load_day(ORDERS, day2, D2, path)
    assert bronze.read_bronze(spark, ORDERS, path).count() == 2
    bronze.load_day(ORDERS, day2.limit(0), D2, path)
    assert [r["id"] for r in bronze.read_bronze(spark, ORDERS, path).collect()] == ["1"]


def test_csv_by_header_keeps_text_and_fails_on_bad_values(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text('delivery_dt,vlr_total,id,sgl_uf_entrega,data\n'
                    '2024-04-01,1.5,007,"a ""q"" , b",2024-03-05\n'
                    '2024-04-01,,008, SP ,\n', encoding="utf-8")
    rows = read_csv_by_header(spark, str(good), FILE_SCHEMAS["pedido"]).collect()
    assert [tuple(r) for r in rows] == [("007", dt.date(2024, 3, 5), 'a "q" , b', 1.5, D1),
                                        ("008", None, " SP ", None, D1)]
    bad = tmp_path / "bad.csv"
    bad.write_text("id,data,sgl_uf_entrega,vlr_total,delivery_dt\n1,2024-13-45,SP,x,2024-04-01\n")
    with pytest.raises(Exception):
        read_csv_by_header(spark, str(bad), FILE_SCHEMAS["pedido"]).collect()


# -- API replies (bodies are invented for the tests) ---------------------------

def replies(spark, rows):
    return spark.createDataFrame(
        [(rid, ep, 1, att, code, dt.datetime(2024, 1, 1), body) for rid, ep, att, code, body in rows],
        "request_id bigint, endpoint string, page int, attempt int, status_code int, fetched_at timestamp, "
        "body string")


def test_envelopes(spark):
    df = replies(spark, [
        (1, "customers", 1, 200, '[{"id": 1}, {"id": 2}]'),
        (2, "customers", 1, 200, '{"data": [{"id": 3}], "next": 2}'),
        (3, "customers", 1, 200, '{"id": 4}'),
        (4, "customers", 1, 200, '[]')])
    recs = unwrap(first_success(df).select("request_id", "endpoint", "page", "body"))
    got = sorted((r["request_id"], r["pos"], r["record"]) for r in recs.collect())
    assert [(a, b) for a, b, _ in got] == [(1, 1), (1, 2), (2, 1), (3, 1)]
    assert all("next" not in rec for _, _, rec in got)


def test_retries_and_failures(spark):
    ok = replies(spark, [(1, "orders", 1, 500, "x"), (1, "orders", 2, 500, "y"), (1, "orders", 3, 200, "[]")])
    assert [tuple(r) for r in first_success(ok).select("request_id", "attempts").collect()] == [(1, 3)]
    bad = replies(spark, [(1, "orders", a, 500, "x") for a in (1, 2, 3)])
    with pytest.raises(Exception, match="no successful reply"):
        first_success(bad).collect()


def test_cleaning_drops_null_fields_and_keeps_parsed_junk(spark):
    df = replies(spark, [
        (1, "customers", 1, 200, '[{"id": 1, "note": null}, {"id": 1, "note": null}]'),
        (2, "customers", 1, 200, '[{"id": 2, "signup_date": "junk"}, {"id": 3, "signup_date": "2024-02-03"}]')])
    eps = clean_endpoints(spark, df, work_location(spark, "test_api"))
    assert eps.dropped["customers"] == ["note"]
    out = stack(eps)
    assert out.columns == ["id", "signup_date", "_source_table"]
    got = sorted((r["id"], r["signup_date"]) for r in out.collect())
    assert got == [("1", None), ("2", None), ("3", dt.datetime(2024, 2, 3))]  # ids are text


def test_fetch_retries_with_backoff(spark):
    class FlakyTransport:
        """Made-up transport: fails a set number of times, then returns a body."""

        def __init__(self, failures):
            self.failures = failures

        def send(self, request, attempt):
            return (500, "err") if attempt <= self.failures else (200, f'[{{"id": {request["request_id"]}}}]')

    reqs = spark.createDataFrame([(1, "orders", 1)], "request_id bigint, endpoint string, page int")
    got = fetch(reqs, FlakyTransport(2), backoff=Backoff(0.0, 0.0), sleep=lambda s: None).collect()
    assert [(r["request_id"], r["attempts"]) for r in got] == [(1, 3)]
    with pytest.raises(Exception):
        fetch(reqs, FlakyTransport(3), backoff=Backoff(0.0, 0.0), sleep=lambda s: None).collect()
    assert Backoff().delay(1) == 2.0 and Backoff().delay(5) == 10.0


def test_fetch_waits_for_failed_requests_together(spark):
    class BusyTransport:
        """Made-up transport: each request's first attempt fails; the body of the second has its times."""

        def __init__(self):
            self.failed = {}

        def send(self, request, attempt):
            now = time.monotonic()
            if attempt == 1:
                self.failed[request["request_id"]] = now
                return 503, "busy"
            return 200, f"{self.failed[request['request_id']]} {now}"

    reqs = spark.range(30).selectExpr("id AS request_id", "'orders' AS endpoint", "1 AS page").coalesce(1)
    rows = fetch(reqs, BusyTransport(), backoff=Backoff(0.3, 0.3)).collect()
    times = [tuple(map(float, r["body"].split())) for r in rows]
    assert sorted(r["request_id"] for r in rows) == list(range(30)) and {r["attempts"] for r in rows} == {2}
    assert all(again - failed >= 0.3 for failed, again in times)
    assert max(again for _, again in times) - min(again for _, again in times) < 4  # one by one: 8.7 s


# -- quality rules --------------------------------------------------------------


def test_data_root_is_configured():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
