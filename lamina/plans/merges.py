"""Row-level operations on the raw files: keys, de-duplication, joins and keyed merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from lamina.functions import month_key_from_date, month_key_from_parts
from lamina.operators.dedupe import dedupe_by_key as latest_per_key
from lamina.operators.upsert import merge_upsert as keyed_merge
from lamina.plans.bronze import PARTITION, bronze_rows
from lamina.plans.gold import gold_rows
from lamina.plans.silver import silver_state
from lamina.schemas import BRANDS, GOLD_COLUMNS, ORDER_ITEMS, ORDERS, PRODUCTS
from lamina.session import work_location
from lamina.sources.files import DELIVERY_DT, delivered
from lamina.sources.tables import write_table

#: The cut-off day splitting deliveries into a stored state and later changes.
MERGE_CUTOFF = dt.date(2024, 6, 30)

ORDER_FILE_COLUMNS = ("id", "data", "sgl_uf_entrega", "vlr_total", DELIVERY_DT)


def month_key_from_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct order date with its unpadded year-month key."""
    dates = delivered(spark, source_dir, "pedido").select("data").distinct()
    return dates.select("data", month_key_from_date("data").alias("month_id"))


def month_key_from_parts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct (year, month) pair of the target file with its year-month key."""
    parts = delivered(spark, source_dir, "meta").select("ano", "mes").distinct()
    return parts.select("ano", "mes", month_key_from_parts("ano", "mes").alias("month_id"))


def latest_orders(rows: DataFrame) -> DataFrame:
    """One order row per id (nulls one group): the latest delivery, ties to the smallest values."""
    return latest_per_key(rows.select(*ORDER_FILE_COLUMNS), ["id"], DELIVERY_DT,
                          ["data", "sgl_uf_entrega", "vlr_total"])


def dedupe_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently delivered version of every order id."""
    return latest_orders(delivered(spark, source_dir, "pedido"))


def left_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order row joined to every raw line of its order; orders without lines kept."""
    orders = delivered(spark, source_dir, "pedido").withColumnRenamed(DELIVERY_DT, "order_delivery_dt")
    lines = delivered(spark, source_dir, "pedido_item").select(
        F.col("id_pedido").alias("_l_pedido"), "id_produto", "vlr_unitario", "qtd_produto", "flg_cancelado",
        F.col(DELIVERY_DT).alias("line_delivery_dt"))
    joined = orders.join(lines, orders["id"] == lines["_l_pedido"], "left")
    return joined.select("id", "data", "sgl_uf_entrega", "vlr_total", "order_delivery_dt", "id_produto",
                         "vlr_unitario", "qtd_produto", "flg_cancelado", "line_delivery_dt")


def lookup_join_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product and brand attributes on every raw line through two chained lookups.

    The lookups are the latest delivered version of each product and brand.
    They are sized by the catalogue, not by order volume, so Catalyst
    broadcasts them below the threshold, which also spreads the lines of a
    very popular product over every task instead of one.
    """
    products = silver_state(PRODUCTS, bronze_rows(PRODUCTS, delivered(spark, source_dir, "produto"))) \
        .filter(F.col("id").isNotNull()).select(
            F.col("id").alias("_p_id"), "id_marca", F.col("nome").alias("nome_produto"),
            F.col("categoria").alias("categoria_produto"))
    brands = silver_state(BRANDS, bronze_rows(BRANDS, delivered(spark, source_dir, "marca"))) \
        .filter(F.col("id").isNotNull()).select(F.col("id").alias("_b_id"), F.col("nome").alias("nome_marca"))
    lines = delivered(spark, source_dir, "pedido_item")
    joined = (lines.join(products, lines["id_produto"] == products["_p_id"], "left")
                   .join(brands, F.col("id_marca") == brands["_b_id"], "left"))
    return joined.select("id_pedido", "id_produto", "qtd_produto", "nome_produto", "categoria_produto",
                         "id_marca", "nome_marca")


def merge_upsert(spark: SparkSession, source_dir: str, cutoff: dt.date = MERGE_CUTOFF) -> DataFrame:
    """Upsert the latest order versions delivered after ``cutoff`` onto those delivered up to it."""
    rows = delivered(spark, source_dir, "pedido").filter(F.col("id").isNotNull())
    target = latest_orders(rows.filter(F.col(DELIVERY_DT) <= F.lit(cutoff)))
    source = latest_orders(rows.filter(F.col(DELIVERY_DT) > F.lit(cutoff)))
    return keyed_merge(target, source, ["id"])


def merge_composite(spark: SparkSession, source_dir: str, cutoff: dt.date = MERGE_CUTOFF) -> DataFrame:
    """Replace analysis rows of orders changed after ``cutoff``, keyed by (order, product, brand).

    Target: analysis rows from the current state at the cut-off. Source: the
    final analysis rows of orders with a delivery after it. Keys match null to
    null, so an order whose product is still unknown is replaced, not doubled.
    """
    ents = {e.name: e for e in (ORDERS, ORDER_ITEMS, PRODUCTS, BRANDS)}
    bronze = {k: bronze_rows(e, delivered(spark, source_dir, e.file)) for k, e in ents.items()}

    def gold(through):
        st = {k: silver_state(ents[k], bronze[k], through=through) for k in ents}
        g = gold_rows(st["orders"], st["order_items"], st["products"], st["brands"], None)
        return g.filter(F.col("id_pedido").isNotNull()).select(*[c for c, _ in GOLD_COLUMNS])

    later = (bronze["orders"].filter(F.col(PARTITION) > F.lit(cutoff)).select(F.col("id").alias("_c_id"))
             .unionByName(bronze["order_items"].filter(F.col(PARTITION) > F.lit(cutoff))
                          .select(F.col("id_pedido").alias("_c_id")))
             .filter(F.col("_c_id").isNotNull()).distinct())
    final = gold(None)
    source = final.join(later, final["id_pedido"] == later["_c_id"], "left_semi")
    return replace_by_key(gold(cutoff), source, ["id_pedido", "id_produto", "id_marca"])


def replace_by_key(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Target rows whose key (null equal to null) is not in the source, plus every source row.

    Unlike a strict upsert, several source rows may share a key: they replace
    every target row with that key together, so re-applying the source is a no-op.
    """
    from lamina.operators.upsert import null_safe_equal
    src_keys = source.select(*[F.col(k).alias(f"_s_{k}") for k in keys]).distinct()
    kept = target.join(src_keys, null_safe_equal(target, src_keys, keys, [f"_s_{k}" for k in keys]), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def load_frame(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the latest order versions to a target with mode replace, then append; read it back."""
    rows = latest_orders(delivered(spark, source_dir, "pedido"))
    path = target or work_location(spark, "load_frame")
    load(rows, path, "replace")
    load(rows, path, "append")
    return spark.read.schema(rows.schema).parquet(path)


WRITE_MODES = {"replace": "overwrite", "append": "append"}


def load(df: DataFrame, path: str, mode: str = "replace") -> None:
    """Load a frame into a target table with the frame's own schema; ``replace`` or ``append``."""
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {sorted(WRITE_MODES)}")
    write_table(df, path, mode=WRITE_MODES[mode])


#: Reference SQL (DuckDB) for the row-level operations over the delivered files.
LATEST_ORDERS_SQL = """
SELECT id, data, sgl_uf_entrega, vlr_total, delivery_dt FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY delivery_dt DESC, data ASC NULLS FIRST,
                               sgl_uf_entrega ASC NULLS FIRST, vlr_total ASC NULLS FIRST) AS rn
  FROM pedido) WHERE rn = 1
"""
MONTH_KEY_FROM_DATE_SQL = "SELECT DISTINCT data, strftime(data, '%Y-%-m') AS month_id FROM pedido"
MONTH_KEY_FROM_PARTS_SQL = ("SELECT DISTINCT ano, mes, CAST(ano AS VARCHAR) || '-' || CAST(mes AS VARCHAR) "
                            "AS month_id FROM meta")
LEFT_JOIN_FANOUT_SQL = """
SELECT o.id, o.data, o.sgl_uf_entrega, o.vlr_total, o.delivery_dt AS order_delivery_dt, l.id_produto,
       l.vlr_unitario, l.qtd_produto, l.flg_cancelado, l.delivery_dt AS line_delivery_dt
FROM pedido o LEFT JOIN pedido_item l ON o.id = l.id_pedido
"""
LOOKUP_JOIN_CHAIN_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY delivery_dt DESC,
             id_marca ASC NULLS FIRST, nome ASC NULLS FIRST, categoria ASC NULLS FIRST) AS rn
           FROM produto WHERE id IS NOT NULL) WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY delivery_dt DESC,
             nome ASC NULLS FIRST) AS rn FROM marca WHERE id IS NOT NULL) WHERE rn = 1)
SELECT l.id_pedido, l.id_produto, l.qtd_produto, p.nome AS nome_produto, p.categoria AS categoria_produto,
       p.id_marca, b.nome AS nome_marca
FROM pedido_item l LEFT JOIN p ON l.id_produto = p.id LEFT JOIN b ON p.id_marca = b.id
"""
MERGE_UPSERT_SQL = f"""
WITH t AS ({LATEST_ORDERS_SQL.replace("FROM pedido)", "FROM pedido WHERE id IS NOT NULL AND delivery_dt <= DATE '2024-06-30')")}),
s AS ({LATEST_ORDERS_SQL.replace("FROM pedido)", "FROM pedido WHERE id IS NOT NULL AND delivery_dt > DATE '2024-06-30')")})
SELECT * FROM t WHERE id NOT IN (SELECT id FROM s) UNION ALL SELECT * FROM s
"""
LOAD_FRAME_SQL = f"SELECT * FROM ({LATEST_ORDERS_SQL}) UNION ALL SELECT * FROM ({LATEST_ORDERS_SQL})"


def _as_of(sql: str, file: str, cutoff: str) -> str:
    return sql.replace(f"FROM {file})", f"FROM {file} WHERE delivery_dt <= DATE '{cutoff}')")


def merge_composite_sql(silver_sql: dict[str, str], gold_sql: str, cutoff: str = "2024-06-30") -> str:
    """Reference SQL (DuckDB) for :func:`merge_composite`, built from the current-state and analysis SQL.

    ``silver_sql`` maps the view names silver_orders, silver_order_items,
    silver_products and silver_brands to their SQL over the delivered files.
    """
    files = {"silver_orders": "pedido", "silver_order_items": "pedido_item", "silver_products": "produto",
             "silver_brands": "marca"}
    cols = ", ".join(c for c, _ in GOLD_COLUMNS)

    def gold_from(views: dict[str, str]) -> str:
        body = gold_sql
        for name, sql in views.items():
            body = body.replace(f"FROM {name} ", f"FROM ({sql}) AS ").replace(f"JOIN {name} ", f"JOIN ({sql}) AS ")
        return f"SELECT {cols} FROM ({body}) WHERE id_pedido IS NOT NULL"

    old = gold_from({n: _as_of(sql, files[n], cutoff) for n, sql in silver_sql.items()})
    new = gold_from(dict(silver_sql))
    later = (f"SELECT id FROM pedido WHERE delivery_dt > DATE '{cutoff}' AND id IS NOT NULL UNION "
             f"SELECT id_pedido FROM pedido_item WHERE delivery_dt > DATE '{cutoff}' AND id_pedido IS NOT NULL")
    return f"""
WITH t AS ({old}), s AS (SELECT * FROM ({new}) WHERE id_pedido IN ({later}))
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.id_pedido IS NOT DISTINCT FROM t.id_pedido
    AND s.id_produto IS NOT DISTINCT FROM t.id_produto AND s.id_marca IS NOT DISTINCT FROM t.id_marca)
UNION ALL SELECT * FROM s
"""
