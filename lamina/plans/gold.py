"""Gold layer: the wide analysis table of order lines.

One row per pair of an order and one of its lines, or one row per order
without lines, with the line's product and the product's brand attached
through two chained left lookups. Product and brand ids come from the matched
lookup rows, so an unknown id becomes null, and a product miss nulls the brand
as well. Cancelled lines stay (their flag is not carried) and the order total
repeats on every line, so summing ``vlr_total`` over this table overcounts.

Incremental maintenance replaces all rows of each order touched on a run day
(an order or line row with its id was delivered that day) with the order's
rows as of that day, and keeps for each (order, product, brand) key the first
touched day on which the order's rows held it. Because an order's own rows
never change after its last touched day, the rows "as of day L" only need the
product and brand versions valid on L, which :mod:`lamina.operators.asof`
provides as an equi-join plus a range condition. That makes a catch-up over
any number of days a single set-based job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lamina.operators.asof import asof_join, version_intervals
from lamina.operators.upsert import reduce_repeated_keys
from lamina.plans.bronze import PARTITION, bronze_rows
from lamina.plans.silver import silver_state
from lamina.schemas import (
    BRANDS,
    GOLD_CLUSTER,
    GOLD_PARTITION,
    GOLD_SCHEMA,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
)
from lamina.sources.files import delivered, latest_delivery
from lamina.sources.tables import conform, read_table, replace_partitions

ORDER_COLS = ("id_pedido", "data_pedido_dt", "month_id", "sgl_uf_entrega", "vlr_total")


def _orders(orders: DataFrame, *more: Column) -> DataFrame:
    return orders.select(F.col("id").alias("id_pedido"), "data_pedido_dt", "month_id",
                         "sgl_uf_entrega", "vlr_total", *more)


def _lines(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("id_pedido").alias("_l_pedido"), F.col("id_produto").alias("_l_produto"),
                        "vlr_unitario", "qtd_produto", F.col("aud_insert_dt").alias("_l_ins"))


def _products(products: DataFrame) -> DataFrame:
    return products.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("_p_id"), F.col("id_marca").alias("_p_marca"),
        F.col("nome").alias("nome_produto"), F.col("categoria").alias("categoria_produto"))


def _brands(brands: DataFrame) -> DataFrame:
    return brands.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("_b_id"), F.col("nome").alias("nome_marca"))


def _gold_select(df: DataFrame, insert_dt, update_dt) -> DataFrame:
    return df.select(
        *ORDER_COLS, "vlr_unitario", "qtd_produto",
        F.col("_p_id").alias("id_produto"), "nome_produto", "categoria_produto",
        F.col("_b_id").alias("id_marca"), "nome_marca",
        insert_dt.alias("aud_insert_dt"), update_dt.alias("aud_update_dt"))


def gold_rows(orders: DataFrame, lines: DataFrame, products: DataFrame, brands: DataFrame,
              run_date: dt.date) -> DataFrame:
    """The analysis rows from four current-state tables, both audit dates ``run_date``.

    Three left joins: orders to lines (one-to-many), lines to products, products
    to brands. The product and brand tables are lookups whose size does not
    grow with order volume; Catalyst broadcasts them when their estimated size
    is under the broadcast threshold and otherwise shuffles, with AQE splitting
    a skewed product key.
    """
    o, l, p, b = _orders(orders), _lines(lines), _products(products), _brands(brands)
    joined = (o.join(l, o["id_pedido"] == l["_l_pedido"], "left")
               .join(p, F.col("_l_produto") == p["_p_id"], "left")
               .join(b, F.col("_p_marca") == b["_b_id"], "left"))
    day = F.lit(run_date).cast("date")
    return conform(_gold_select(joined, day, day), GOLD_SCHEMA)


def analysis_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Analysis rows from the final current-state tables, computed without writing.

    Audit dates are left null; reports over the analysis table use only its
    business columns.
    """
    st = {e.name: silver_state(e, _bronze(spark, source_dir, e)) for e in (ORDERS, ORDER_ITEMS, PRODUCTS, BRANDS)}
    return gold_rows(st["orders"], st["order_items"], st["products"], st["brands"], None)


def versions(entity: Entity, bronze: DataFrame, through: dt.date | None = None) -> DataFrame:
    """Per non-null key and load day, the reduced row of that day with its validity interval."""
    rows = bronze.filter(F.col(entity.keys[0]).isNotNull())
    if through is not None:
        rows = rows.filter(F.col(PARTITION) <= F.lit(through))
    reduced = reduce_repeated_keys(rows, entity.keys, entity.values, PARTITION)
    return version_intervals(reduced, entity.keys, PARTITION)


def touched_days(bronze_orders: DataFrame, bronze_items: DataFrame) -> DataFrame:
    """(order id, day) for every day an order or line row with a non-null order id was loaded.

    The pairs are dealt by order id, so what groups or joins them by order needs no further shuffle.
    """
    a = bronze_orders.filter(F.col("id").isNotNull()).select(F.col("id").alias("_t_id"),
                                                             F.col(PARTITION).alias("_t_day"))
    b = bronze_items.filter(F.col("id_pedido").isNotNull()).select(F.col("id_pedido").alias("_t_id"),
                                                                   F.col(PARTITION).alias("_t_day"))
    return a.unionByName(b).repartition("_t_id").distinct()


def _attach_asof(lines: DataFrame, day_col: str, product_v: DataFrame, brand_v: DataFrame) -> DataFrame:
    pv = product_v.select(F.col("id").alias("_p_id"), F.col("id_marca").alias("_p_marca"),
                          F.col("nome").alias("nome_produto"), F.col("categoria").alias("categoria_produto"),
                          "valid_from", "valid_to")
    bv = brand_v.select(F.col("id").alias("_b_id"), F.col("nome").alias("nome_marca"),
                        "valid_from", "valid_to")
    with_p = asof_join(lines, pv, "_l_produto", day_col, "_p_id").drop("valid_from", "valid_to")
    return asof_join(with_p, bv, "_p_marca", day_col, "_b_id").drop("valid_from", "valid_to")


def incremental_rows(order_state: DataFrame, line_state: DataFrame, product_v: DataFrame,
                     brand_v: DataFrame, touched: DataFrame) -> DataFrame:
    """Gold rows of every order in ``touched`` as of its last touched day.

    ``order_state`` and ``line_state`` are the current-state orders and lines
    after the last day; ``product_v`` and ``brand_v`` are version tables (see
    :func:`versions`); ``touched`` holds every touched day of each order to
    rebuild (``_t_id``, ``_t_day``). Orders with a null id are left out.

    A row's first-load date is the earliest touched day on which the order's
    rows held its (order, product, brand) key. So the rows are built for every
    touched day of the order (the lines first loaded by then, looked up as of then),
    the earliest day of each key is noted, and only the last day's rows are kept.
    A day with the order but no line holds the key (order, null, null).
    """
    days = touched.withColumn("_L", F.max("_t_day").over(Window.partitionBy("_t_id")))
    is_last = F.col("_t_day") == F.col("_L")
    order_days = (_orders(order_state, F.col("aud_insert_dt").alias("_o_ins"))
                  .join(days, F.col("id_pedido") == days["_t_id"], "inner")
                  .filter((F.col("_o_ins") <= F.col("_t_day")) | is_last).drop("_t_id", "_o_ins"))
    l = _lines(line_state.filter(F.col("id_pedido").isNotNull()))
    rows = order_days.join(l, (F.col("id_pedido") == l["_l_pedido"]) & ((l["_l_ins"] <= F.col("_t_day")) | is_last), "left")
    rows = _attach_asof(rows.drop("_l_pedido", "_l_ins"), "_t_day", product_v, brand_v)
    first = F.min("_t_day").over(Window.partitionBy("id_pedido", "_p_id", "_b_id"))
    return conform(_gold_select(rows.withColumn("_first", first).filter(is_last), F.col("_first"), F.col("_L")), GOLD_SCHEMA)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, GOLD_SCHEMA)


def write_gold(rows: DataFrame, path: str, touched=None, present=None) -> None:
    replace_partitions(rows, path, GOLD_PARTITION, touched, cluster_by=GOLD_CLUSTER, present=present)


def _bronze(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    return bronze_rows(entity, delivered(spark, source_dir, entity.file))


def gold_orders(spark: SparkSession, source_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Analysis table from the final current-state tables, written partitioned by order date."""
    from lamina.session import work_location
    orders_files = delivered(spark, source_dir, ORDERS.file)
    run_date = run_date or latest_delivery(orders_files)
    states = {e.name: silver_state(e, _bronze(spark, source_dir, e))
              for e in (ORDERS, ORDER_ITEMS, PRODUCTS, BRANDS)}
    rows = gold_rows(states["orders"], states["order_items"], states["products"], states["brands"], run_date)
    path = work_location(spark, "gold_orders")
    write_gold(rows, path)
    return read_gold(spark, path)


def gold_orders_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Analysis table maintained day by day over every delivery day, computed as one catch-up."""
    from lamina.session import work_location
    b = {e.name: _bronze(spark, source_dir, e) for e in (ORDERS, ORDER_ITEMS, PRODUCTS, BRANDS)}
    # Dealt by order id once, the raw rows are reduced to their current state and joined where they are.
    rows = incremental_rows(
        silver_state(ORDERS, b["orders"].filter(F.col("id").isNotNull()).repartition("id")),
        silver_state(ORDER_ITEMS, b["order_items"].filter(F.col("id_pedido").isNotNull()).repartition("id_pedido")),
        versions(PRODUCTS, b["products"]), versions(BRANDS, b["brands"]),
        touched_days(b["orders"], b["order_items"]))
    path = work_location(spark, "gold_orders_incremental")
    write_gold(rows, path)
    return read_gold(spark, path)


def gold_at(spark: SparkSession, source_dir: str, through: dt.date) -> DataFrame:
    """Analysis rows from the current-state tables as they stood after ``through`` (not written)."""
    b = {e.name: _bronze(spark, source_dir, e) for e in (ORDERS, ORDER_ITEMS, PRODUCTS, BRANDS)}
    st = {k: silver_state(e, b[k], through=through)
          for k, e in (("orders", ORDERS), ("order_items", ORDER_ITEMS), ("products", PRODUCTS),
                       ("brands", BRANDS))}
    return gold_rows(st["orders"], st["order_items"], st["products"], st["brands"], through)


#: Reference SQL (DuckDB) for the analysis table from the final current-state
#: tables, given as views silver_orders, silver_order_items, silver_products
#: and silver_brands; the run date is the latest order delivery day.
GOLD_ORDERS_FROM_SILVER_SQL = """
SELECT o.id AS id_pedido, o.data_pedido_dt, o.month_id, o.sgl_uf_entrega, o.vlr_total,
       l.vlr_unitario, l.qtd_produto, p.id AS id_produto, p.nome AS nome_produto,
       p.categoria AS categoria_produto, b.id AS id_marca, b.nome AS nome_marca,
       (SELECT max(delivery_dt) FROM pedido) AS aud_insert_dt,
       (SELECT max(delivery_dt) FROM pedido) AS aud_update_dt
FROM silver_orders o
LEFT JOIN silver_order_items l ON o.id = l.id_pedido
LEFT JOIN silver_products p ON l.id_produto = p.id
LEFT JOIN silver_brands b ON p.id_marca = b.id
"""
