"""Operational reports over the delivered files and the current-state tables.

They answer the questions a data team asks of a daily batch: which orders lack
lines, which lines lack orders or products, whether totals add up, what
arrived late, what changed, what was delivered twice and how fresh each feed is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lamina.functions import is_cancelled, line_value
from lamina.operators.upsert import reduce_repeated_keys
from lamina.plans.bronze import PARTITION, bronze_rows
from lamina.plans.silver import silver_state
from lamina.schemas import ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS, Entity
from lamina.sources.files import DELIVERY_DT, delivered

FILES = ("marca", "produto", "meta", "pedido", "pedido_item")


def final_state(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    """The current-state table after every delivered day (computed, not stored)."""
    return silver_state(entity, bronze_rows(entity, delivered(spark, source_dir, entity.file)))


def final_states(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {e.name: final_state(spark, source_dir, e) for e in ENTITIES}


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders (non-null id) that no current line refers to."""
    orders = final_state(spark, source_dir, ORDERS).filter(F.col("id").isNotNull())
    lines = final_state(spark, source_dir, ORDER_ITEMS).select("id_pedido")
    return (orders.join(lines, orders["id"] == lines["id_pedido"], "left_anti")
                  .select("id", "data_pedido_dt", "vlr_total"))


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids that have current lines but no current order."""
    lines = final_state(spark, source_dir, ORDER_ITEMS).filter(F.col("id_pedido").isNotNull())
    orders = final_state(spark, source_dir, ORDERS).select("id")
    return (lines.join(orders, lines["id_pedido"] == orders["id"], "left_anti")
                 .groupBy("id_pedido")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("qtd_produto").alias("qty"),
                      F.min("aud_insert_dt").alias("first_insert_dt")))


def unknown_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current lines whose product id is null or unknown, per product id."""
    lines = final_state(spark, source_dir, ORDER_ITEMS)
    products = final_state(spark, source_dir, PRODUCTS).filter(F.col("id").isNotNull()).select("id")
    return (lines.join(products, lines["id_produto"] == products["id"], "left_anti")
                 .groupBy("id_produto")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.coalesce(F.sum("qtd_produto"), F.lit(0)).cast("bigint").alias("qty")))


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's stated total against the value of its non-cancelled lines."""
    orders = final_state(spark, source_dir, ORDERS).filter(F.col("id").isNotNull())
    lines = final_state(spark, source_dir, ORDER_ITEMS).filter(F.col("id_pedido").isNotNull())
    goods = lines.groupBy("id_pedido").agg(
        F.coalesce(F.sum(F.when(~is_cancelled("flg_cancelado"), line_value())), F.lit(0.0)).alias("goods"))
    return (orders.join(goods, orders["id"] == goods["id_pedido"], "inner")
                  .select("id", "vlr_total", "goods", (F.col("vlr_total") - F.col("goods")).alias("diff")))


def late_delivery_report(spark: SparkSession, source_dir: str, max_lag_days: int = 2) -> DataFrame:
    """Orders whose first file arrived more than ``max_lag_days`` after the order date."""
    rows = delivered(spark, source_dir, "pedido").filter(F.col("id").isNotNull())
    first = rows.groupBy("id").agg(F.min(F.struct(DELIVERY_DT, F.col("data").isNull(), "data")).alias("_f"))
    out = first.select("id", F.col("_f.data").alias("data"), F.col(f"_f.{DELIVERY_DT}").alias("first_delivery_dt"))
    out = out.withColumn("lag_days", F.datediff("first_delivery_dt", "data").cast("int"))
    return out.filter(F.col("lag_days") > max_lag_days)


def product_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each later day's delivered products classified against the state before that day."""
    bronze = bronze_rows(PRODUCTS, delivered(spark, source_dir, PRODUCTS.file))
    first_day = bronze.agg(F.min(PARTITION)).first()[0]
    reduced = reduce_repeated_keys(bronze.filter(F.col("id").isNotNull()), PRODUCTS.keys, PRODUCTS.values,
                                   PARTITION)
    w = Window.partitionBy("id").orderBy(PARTITION)
    prev = F.lag(F.struct(*PRODUCTS.values)).over(w)
    now = F.struct(*PRODUCTS.values)
    changes = reduced.select(
        "id", F.col(PARTITION).alias("delivery_dt"),
        F.when(prev.isNull(), "insert").when(~prev.eqNullSafe(now), "update").otherwise("same").alias("change"))
    return changes.filter(F.col("delivery_dt") > F.lit(first_day))


def duplicate_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicate rows per delivered file and day."""
    out = None
    for name in FILES:
        df = delivered(spark, source_dir, name)
        copies = df.groupBy(*df.columns).count()
        part = (copies.groupBy(DELIVERY_DT)
                      .agg(F.sum("count").alias("rows"), F.sum(F.col("count") - 1).alias("duplicate_rows"))
                      .select(F.lit(name).alias("table_name"), DELIVERY_DT, "rows", "duplicate_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def data_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival summary per delivered file: first and last day, days, rows, rows of the last day."""
    out = None
    for name in FILES:
        per_day = delivered(spark, source_dir, name).groupBy(DELIVERY_DT).agg(F.count(F.lit(1)).alias("n"))
        part = per_day.agg(
            F.min(DELIVERY_DT).alias("first_delivery_dt"), F.max(DELIVERY_DT).alias("last_delivery_dt"),
            F.count(F.lit(1)).alias("delivery_days"), F.sum("n").alias("rows"),
            F.max_by("n", DELIVERY_DT).alias("rows_last_day"))
        part = part.select(F.lit(name).alias("table_name"), *part.columns)
        out = part if out is None else out.unionByName(part)
    return out


#: Reference SQL (DuckDB) for the reports; silver_* views hold the final
#: current-state tables (see the SQL in :mod:`lamina.plans.silver`).
ORDERS_WITHOUT_LINES_SQL = """
SELECT id, data_pedido_dt, vlr_total FROM silver_orders o
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_order_items l WHERE l.id_pedido = o.id)
"""
ORPHAN_ORDER_LINES_SQL = """
SELECT id_pedido, count(*) AS lines, sum(qtd_produto) AS qty, min(aud_insert_dt) AS first_insert_dt
FROM silver_order_items l
WHERE id_pedido IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.id = l.id_pedido)
GROUP BY id_pedido
"""
UNKNOWN_PRODUCT_LINES_SQL = """
SELECT id_produto, count(*) AS lines, coalesce(sum(qtd_produto), 0) AS qty
FROM silver_order_items l
WHERE id_produto IS NULL OR NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.id = l.id_produto)
GROUP BY id_produto
"""
ORDER_TOTAL_RECONCILIATION_SQL = """
SELECT o.id, o.vlr_total, g.goods, o.vlr_total - g.goods AS diff
FROM silver_orders o JOIN (
  SELECT id_pedido, coalesce(sum(CASE WHEN coalesce(upper(trim(flg_cancelado)) = 'S', false) THEN NULL
                                      ELSE vlr_unitario * qtd_produto END), 0) AS goods
  FROM silver_order_items GROUP BY id_pedido) g ON g.id_pedido = o.id
WHERE o.id IS NOT NULL
"""
LATE_DELIVERY_REPORT_SQL = """
WITH f AS (SELECT id, min(delivery_dt) AS first_delivery_dt FROM pedido WHERE id IS NOT NULL GROUP BY id),
d AS (SELECT f.id, f.first_delivery_dt, min(p.data) AS data FROM f JOIN pedido p
        ON p.id = f.id AND p.delivery_dt = f.first_delivery_dt GROUP BY f.id, f.first_delivery_dt)
SELECT id, data, first_delivery_dt, CAST(first_delivery_dt - data AS INTEGER) AS lag_days
FROM d WHERE first_delivery_dt - data > 2
"""
DUPLICATE_DELIVERY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, delivery_dt, sum(n) AS rows, sum(n - 1) AS duplicate_rows "
    f"FROM (SELECT *, count(*) AS n FROM (SELECT * FROM {t}) GROUP BY ALL) GROUP BY delivery_dt"
    for t in FILES)
DATA_FRESHNESS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, min(delivery_dt) AS first_delivery_dt, max(delivery_dt) AS last_delivery_dt, "
    f"count(DISTINCT delivery_dt) AS delivery_days, count(*) AS rows, "
    f"count(*) FILTER (WHERE delivery_dt = (SELECT max(delivery_dt) FROM {t})) AS rows_last_day FROM {t}"
    for t in FILES)
PRODUCT_CHANGE_LOG_SQL = """
WITH s AS (SELECT *, row_number() OVER (PARTITION BY id, delivery_dt ORDER BY id_marca ASC NULLS FIRST,
                                        nome ASC NULLS FIRST, categoria ASC NULLS FIRST) AS rn
           FROM produto WHERE id IS NOT NULL),
v AS (SELECT id, delivery_dt, id_marca, nome, categoria,
             lag(delivery_dt) OVER w AS prev_dt, lag(id_marca) OVER w AS p_marca,
             lag(nome) OVER w AS p_nome, lag(categoria) OVER w AS p_categoria
      FROM s WHERE rn = 1 WINDOW w AS (PARTITION BY id ORDER BY delivery_dt))
SELECT id, delivery_dt,
       CASE WHEN prev_dt IS NULL THEN 'insert'
            WHEN id_marca IS DISTINCT FROM p_marca OR nome IS DISTINCT FROM p_nome
                 OR categoria IS DISTINCT FROM p_categoria THEN 'update'
            ELSE 'same' END AS change
FROM v WHERE delivery_dt > (SELECT min(delivery_dt) FROM produto)
"""
