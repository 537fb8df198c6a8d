"""Daily CSV files into raw tables. All file contents are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lamina.plans.bronze import load_days, read_bronze
from lamina.plans.csv_load import load_csv_days, load_csv_snapshots
from lamina.schemas import BRANDS, ENTITIES, FILE_SCHEMAS, ORDERS
from lamina.session import work_location

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]


def put(root, kind, day, text, name="a.csv"):
    folder = root / kind / f"delivery_dt={day}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, encoding="utf-8")


def brands(spark, path):
    return sorted((r.aud_partition_dt.day, r.id, r.nome) for r in read_bronze(spark, BRANDS, path).collect())


def test_header_orders_reloads_and_empty_days(spark, tmp_path):
    path = work_location(spark, "csv_brands")
    put(tmp_path, "marca", DAYS[0], 'id,nome\n001," A, ""b"" "\n001," A, ""b"" "\n')
    put(tmp_path, "marca", DAYS[0], 'nome,id\n"two\nlines",2\n', "b.csv")
    put(tmp_path, "marca", DAYS[1], 'nome,id\n"",003\n,004\n')
    want = [(1, "001", ' A, "b" '), (1, "001", ' A, "b" '), (1, "2", "two\nlines"), (2, "003", ""), (2, "004", None)]
    for days in (None, None, [DAYS[1]]):
        load_csv_days(spark, BRANDS, str(tmp_path), path, days)
        assert sorted(brands(spark, path), key=str) == sorted(want, key=str)
    put(tmp_path, "marca", DAYS[1], "id,nome\n")
    assert load_csv_days(spark, BRANDS, str(tmp_path), path, [DAYS[1]]) == {DAYS[1]}
    assert brands(spark, path) == want[:3]
    with pytest.raises(ValueError, match="no marca files"):
        load_csv_days(spark, BRANDS, str(tmp_path), path, [DAYS[2]])


def test_delivered_rows_are_read_once(spark):
    path = work_location(spark, "read_once")
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        read.add(1)
        return True

    rows = spark.createDataFrame([("1", "A", DAYS[0]), ("2", "B", DAYS[1])], "id string, nome string, delivery_dt date")
    for times in (1, 2):
        load_days(BRANDS, rows.where(counted("id")), path, DAYS)
        assert read.value == 2 * times
        assert brands(spark, path) == [(1, "1", "A"), (2, "2", "B")]


def test_failed_load_keeps_the_day(spark, tmp_path):
    path = work_location(spark, "csv_orders")
    put(tmp_path, "pedido", DAYS[0], "id,data,sgl_uf_entrega,vlr_total\n1,2024-01-01,SP,2.5\n")
    load_csv_days(spark, ORDERS, str(tmp_path), path)
    put(tmp_path, "pedido", DAYS[0], "id,data,sgl_uf_entrega,vlr_total\n1,2024-01-01,SP,many\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        load_csv_days(spark, ORDERS, str(tmp_path), path)
    assert [r.vlr_total for r in read_bronze(spark, ORDERS, path).collect()] == [2.5]


def test_all_kinds_stacked(spark, tmp_path):
    for e in ENTITIES:
        names = [c for c in FILE_SCHEMAS[e.file].fieldNames() if c != "delivery_dt"]
        put(tmp_path, e.file, DAYS[0], ",".join(names) + "\n" + ",".join("2024-01-01" if c == "data" else "1" for c in names) + "\n")
    rows = {r.table_name: r for r in load_csv_snapshots(spark, str(tmp_path), work_location(spark, "csv_all")).collect()}
    assert set(rows) == {e.file for e in ENTITIES}
    assert (rows["meta"].month_id, rows["pedido"].month_id, rows["marca"].vlr_total) == ("1-1", "2024-1", None)
