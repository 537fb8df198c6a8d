"""Writes that stop half way, runs that are split, and failures that no query may skip."""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lamina.operators.records import first_success
from lamina.operators.upsert import merge_upsert
from lamina.plans import api, silver
from lamina.schemas import FILE_SCHEMAS, ORDERS
from lamina.session import checkpoint_root, work_location
from lamina.sources import tables
from lamina.sources.files import delivered, read_csv_by_header
from lamina.streaming.silver_stream import start_silver_stream
from helpers import rows_of_spark, sf_dir

ROWS = "id long, day date"
D = [dt.date(2024, 1, d) for d in range(1, 10)]


@pytest.mark.parametrize("stop_after", [0, 1, 2])
def test_stopped_partition_swap_is_completed(spark, monkeypatch, stop_after):
    path = work_location(spark, "stopped")
    tables.replace_partitions(spark.createDataFrame([(1, D[0]), (2, D[1]), (3, D[2])], ROWS), path, "day", None)
    moved = spark.createDataFrame([(1, D[2]), (3, D[2])], ROWS)  # row 1 moves to another day, its old day empties
    with monkeypatch.context() as m:
        done, real = [], tables.partition_dir

        def stop(*args):
            raise KeyboardInterrupt
        if stop_after == 0:
            m.setattr(tables, "_swap", stop)
        elif stop_after == 1:
            m.setattr(tables, "partition_dir", stop)
        else:
            m.setattr(tables, "partition_dir", lambda *a: done.append(a) or real(*a))
            m.setattr(tables, "_file_system", lambda s, p, f=tables._file_system: stop() if done else f(s, p))
        with pytest.raises(KeyboardInterrupt):
            tables.replace_partitions(moved, path, "day", {D[0], D[2]})
    tables.finish_pending(spark, path)
    tables.finish_pending(spark, path)
    assert sorted(map(tuple, tables.read_table(spark, path, moved.schema).collect())) == [(1, D[2]), (2, D[1]), (3, D[2])]


def test_replaced_partitions_leave_no_copy(spark):
    path = work_location(spark, "replaced")
    tables.replace_partitions(spark.createDataFrame([(1, D[0]), (2, D[1]), (3, None)], ROWS), path, "day", None)
    copies = set(Path(urlparse(checkpoint_root(spark)).path).glob("rdd-*"))
    tables.replace_partitions(spark.createDataFrame([(4, None), (5, D[2])], ROWS), path, "day", {D[0], D[2], None})
    assert sorted(map(tuple, tables.read_table(spark, path, spark.createDataFrame([], ROWS).schema).collect())) == [
        (2, D[1]), (4, None), (5, D[2])]
    assert set(Path(urlparse(checkpoint_root(spark)).path).glob("rdd-*")) == copies


def test_day_split_over_two_stream_runs(spark):
    files, root = work_location(spark, "feed"), work_location(spark, "stream")
    rows = delivered(spark, sf_dir("sf0.001"), "pedido").where("delivery_dt < '2024-01-20'")
    last = rows.agg(F.max("delivery_dt")).first()[0]
    late = (F.col("delivery_dt") == F.lit(last)) & (F.xxhash64("id") % 2 == 0)
    for part in (rows.where(~late), rows.where(late)):
        assert part.count()
        part.coalesce(1).write.mode("append").parquet(files)
        query, upsert = start_silver_stream(spark, files, ORDERS, root)
        query.awaitTermination()
        upsert.apply_complete(final=True)
    from lamina.plans.bronze import bronze_rows
    want = silver.silver_state(ORDERS, bronze_rows(ORDERS, rows))
    assert rows_of_spark(silver.read_silver(spark, ORDERS, upsert.table)) == rows_of_spark(want)


def test_failures_survive_column_pruning(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    twice = merge_upsert(target, spark.createDataFrame([(1, "b"), (1, "c")], "id long, v string"), ["id"])
    replies = spark.createDataFrame([(1, "orders", 1, 1, 500, "x")], "request_id long, endpoint string, page int, attempt int, status_code int, body string")
    for frame, column in ((twice, "v"), (first_success(replies), "page")):
        for action in (frame.count, frame.select(column).collect):
            with pytest.raises(Exception, match="two source rows|no successful reply"):
                action()


def test_api_types_do_not_depend_on_the_rows(spark):
    for sf in ("sf0.001", "odd"):
        types = dict(api.api_ingest(spark, sf_dir(sf)).dtypes)
        assert (types["id"], types["total"], types["customer_id"], types["active"]) == ("string", "string", "bigint", "boolean")
        assert types["shipping"] == "struct<uf:string,zip:string>"
        mapped = api.column_mapping(spark, sf_dir(sf))
        assert (dict(mapped.dtypes)["customer_id"], dict(mapped.dtypes)["order_id"]) == ("string", "bigint")
        sent = api.api_ingest(spark, sf_dir(sf)).where("_source_table = 'orders'").select(F.col("id").cast("bigint"))
        assert rows_of_spark(mapped.where("_source_table = 'orders'").select("order_id")) == rows_of_spark(sent)


def test_indented_reply(spark):
    body = '{\n  "id": 7,\n  "name": "Ana",\n  "active": true\n}'
    replies = spark.createDataFrame([(1, "customers", 1, 1, 200, body)], "request_id long, endpoint string, page int, attempt int, status_code int, body string")
    row = api.ingest(spark, replies).first()
    assert (row.id, row.name, row.active) == ("7", "Ana", True)


def test_files_with_different_header_orders(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,data,sgl_uf_entrega,vlr_total,delivery_dt\n001,2024-01-01,"S\nP",1.5,2024-01-02\n')
    (tmp_path / "b.csv").write_text("delivery_dt,vlr_total,sgl_uf_entrega,data,id\n2024-01-03,,RJ,2024-01-03,002\n")
    (tmp_path / "c.csv").write_text("vlr_total,delivery_dt,sgl_uf_entrega,data,id\n")
    rows = read_csv_by_header(spark, str(tmp_path), FILE_SCHEMAS["pedido"]).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("001", D[0], "S\nP", 1.5, D[1]), ("002", D[2], "RJ", None, D[2])]
    (tmp_path / "d.csv").write_text("id,data,sgl_uf_entrega,vlr_total,delivery_dt\n003,2024-01-01,SP,abc,2024-01-02\n")
    with pytest.raises(Exception):
        read_csv_by_header(spark, str(tmp_path), FILE_SCHEMAS["pedido"]).collect()
