"""Sales analytics over the analysis table and the current-state targets.

A line's value is unit price times quantity when both are present; cancelled
lines count, as the analysis table keeps them. Month keys are text
('2024-3'), compared only for equality; calendar order comes from
:func:`lamina.functions.month_key_order`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lamina.functions import line_value, month_key_order, state_code
from lamina.plans.gold import analysis_rows
from lamina.plans.reports import final_state
from lamina.schemas import ORDER_ITEMS, ORDERS, PRODUCTS, TARGETS

#: Rank errors allowed by the approximate statistics (1% for quantiles, 1% RSD for distinct counts).
QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.01


def _revenue():
    return F.sum(line_value())


def sales_vs_target(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = analysis_rows(spark, source_dir).filter(F.col("month_id").isNotNull() & F.col("id_marca").isNotNull())
    revenue = gold.groupBy("month_id", "id_marca").agg(F.coalesce(_revenue(), F.lit(0.0)).alias("revenue"))
    targets = (final_state(spark, source_dir, TARGETS)
               .filter(F.col("month_id").isNotNull() & F.col("id_marca").isNotNull())
               .select("month_id", "id_marca", F.col("vlr_meta").alias("target")))
    joined = revenue.join(targets, ["month_id", "id_marca"], "full_outer")
    return joined.select(
        "month_id", "id_marca", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "target",
        F.when(F.col("target") > 0, F.coalesce("revenue", F.lit(0.0)) / F.col("target")).alias("attainment"))


def sales_vs_target_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per brand against the brand's monthly target."""
    return sales_vs_target(spark, source_dir)


def revenue_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, quantity and orders per delivery state and month."""
    gold = analysis_rows(spark, source_dir)
    return gold.groupBy("month_id", state_code("sgl_uf_entrega").alias("state")).agg(
        F.count_distinct("id_pedido").alias("orders"), F.sum("qtd_produto").alias("qty"),
        F.coalesce(_revenue(), F.lit(0.0)).alias("revenue"))


def revenue_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and quantity per product category (as stored) and month."""
    gold = analysis_rows(spark, source_dir)
    return gold.groupBy("month_id", "categoria_produto").agg(
        F.sum("qtd_produto").alias("qty"), F.coalesce(_revenue(), F.lit(0.0)).alias("revenue"))


def brand_share_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each brand's share of its month's revenue."""
    gold = analysis_rows(spark, source_dir).filter(F.col("month_id").isNotNull())
    per = gold.groupBy("month_id", "id_marca").agg(_revenue().alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("month_id"))
    return per.select("month_id", "id_marca", "revenue",
                      F.when(total != 0, F.col("revenue") / total).alias("share"))


def cancellation_rate_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of current order lines cancelled, per brand of the line's product."""
    from lamina.functions import is_cancelled
    lines = final_state(spark, source_dir, ORDER_ITEMS)
    products = final_state(spark, source_dir, PRODUCTS).filter(F.col("id").isNotNull()).select(
        F.col("id").alias("_p_id"), "id_marca")
    joined = lines.join(products, lines["id_produto"] == products["_p_id"], "left")
    return joined.groupBy("id_marca").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_cancelled("flg_cancelado")).alias("cancelled")
    ).withColumn("rate", F.col("cancelled") / F.col("lines"))


def top_products_month(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` products by quantity in each month; ties share a rank."""
    gold = analysis_rows(spark, source_dir).filter(F.col("month_id").isNotNull() & F.col("id_produto").isNotNull())
    per = gold.groupBy("month_id", "id_produto").agg(
        F.min("nome_produto").alias("nome_produto"),
        F.coalesce(F.sum("qtd_produto"), F.lit(0)).cast("bigint").alias("qty"))
    rnk = F.rank().over(Window.partitionBy("month_id").orderBy(F.col("qty").desc()))
    return per.withColumn("rnk", rnk.cast("int")).filter(F.col("rnk") <= top)


def target_attainment_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Brands ranked within each month by target attainment; ties share a rank."""
    att = sales_vs_target(spark, source_dir).filter(F.col("attainment").isNotNull())
    rnk = F.rank().over(Window.partitionBy("month_id").orderBy(F.col("attainment").desc()))
    return att.select("month_id", "id_marca", "attainment", rnk.cast("int").alias("rnk"))


def revenue_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative revenue per brand through the months in calendar order."""
    gold = analysis_rows(spark, source_dir).filter(F.col("month_id").isNotNull())
    per = gold.groupBy("id_marca", "month_id").agg(_revenue().alias("revenue"))
    w = (Window.partitionBy("id_marca").orderBy(month_key_order("month_id"))
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.withColumn("cumulative_revenue", F.sum("revenue").over(w))


def order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of order value per month (rank error under 1%)."""
    orders = final_state(spark, source_dir, ORDERS).filter(
        F.col("month_id").isNotNull() & F.col("vlr_total").isNotNull())
    q = F.percentile_approx("vlr_total", [0.5, 0.9], QUANTILE_ACCURACY)
    return orders.groupBy("month_id").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q")).select(
        "month_id", "n_orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def distinct_products_by_state_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct products sold per delivery state (HyperLogLog++)."""
    gold = analysis_rows(spark, source_dir)
    return gold.groupBy(state_code("sgl_uf_entrega").alias("state")).agg(
        F.approx_count_distinct("id_produto", DISTINCT_RSD).cast("double").alias("distinct_products"))


#: Reference SQL (DuckDB) over views gold_orders (analysis rows) and silver_targets.
LINE_VALUE_SQL = "vlr_unitario * qtd_produto"
SALES_VS_TARGET_MONTHLY_SQL = f"""
WITH r AS (SELECT month_id, id_marca, coalesce(sum({LINE_VALUE_SQL}), 0) AS revenue FROM gold_orders
           WHERE month_id IS NOT NULL AND id_marca IS NOT NULL GROUP BY ALL),
t AS (SELECT month_id, id_marca, vlr_meta AS target FROM silver_targets
      WHERE month_id IS NOT NULL AND id_marca IS NOT NULL)
SELECT coalesce(r.month_id, t.month_id) AS month_id, coalesce(r.id_marca, t.id_marca) AS id_marca,
       coalesce(r.revenue, 0) AS revenue, t.target,
       CASE WHEN t.target > 0 THEN coalesce(r.revenue, 0) / t.target END AS attainment
FROM r FULL OUTER JOIN t ON r.month_id = t.month_id AND r.id_marca = t.id_marca
"""
REVENUE_BY_STATE_MONTH_SQL = f"""
SELECT month_id, upper(trim(sgl_uf_entrega)) AS state, count(DISTINCT id_pedido) AS orders,
       sum(qtd_produto) AS qty, coalesce(sum({LINE_VALUE_SQL}), 0) AS revenue
FROM gold_orders GROUP BY ALL
"""
REVENUE_BY_CATEGORY_MONTH_SQL = f"""
SELECT month_id, categoria_produto, sum(qtd_produto) AS qty, coalesce(sum({LINE_VALUE_SQL}), 0) AS revenue
FROM gold_orders GROUP BY ALL
"""
BRAND_SHARE_MONTH_SQL = f"""
WITH r AS (SELECT month_id, id_marca, sum({LINE_VALUE_SQL}) AS revenue FROM gold_orders
           WHERE month_id IS NOT NULL GROUP BY ALL)
SELECT month_id, id_marca, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY month_id) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY month_id) END AS share
FROM r
"""
CANCELLATION_RATE_BY_BRAND_SQL = """
SELECT p.id_marca, count(*) AS lines,
       count(*) FILTER (WHERE upper(trim(l.flg_cancelado)) = 'S') AS cancelled,
       count(*) FILTER (WHERE upper(trim(l.flg_cancelado)) = 'S') / count(*) AS rate
FROM silver_order_items l LEFT JOIN (SELECT * FROM silver_products WHERE id IS NOT NULL) p
  ON l.id_produto = p.id
GROUP BY p.id_marca
"""
TOP_PRODUCTS_MONTH_SQL = """
WITH q AS (SELECT month_id, id_produto, min(nome_produto) AS nome_produto,
                  coalesce(sum(qtd_produto), 0) AS qty
           FROM gold_orders WHERE month_id IS NOT NULL AND id_produto IS NOT NULL GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY month_id ORDER BY qty DESC) AS rnk FROM q)
SELECT month_id, id_produto, nome_produto, qty, rnk FROM r WHERE rnk <= 10
"""
TARGET_ATTAINMENT_RANK_SQL = f"""
WITH s AS ({SALES_VS_TARGET_MONTHLY_SQL})
SELECT month_id, id_marca, attainment,
       rank() OVER (PARTITION BY month_id ORDER BY attainment DESC) AS rnk
FROM s WHERE attainment IS NOT NULL
"""
REVENUE_RUNNING_TOTAL_SQL = f"""
WITH r AS (SELECT id_marca, month_id, sum({LINE_VALUE_SQL}) AS revenue FROM gold_orders
           WHERE month_id IS NOT NULL GROUP BY ALL)
SELECT id_marca, month_id, revenue,
       sum(revenue) OVER (PARTITION BY id_marca
                          ORDER BY CAST(split_part(month_id, '-', 1) AS INT), CAST(split_part(month_id, '-', 2) AS INT)
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM r
"""
