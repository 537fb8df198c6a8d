"""Products that are bought together more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lamina.plans.gold import analysis_rows

#: Orders that must hold both products of a pair.
MIN_ORDERS = 5
#: Products of one order that one task pairs with the others.
SLICE = 200
#: Order lines that one task pairs up. Pairs outnumber lines, so the number of tasks follows the lines.
TASK_LINES = 200_000


def product_pairs(lines: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Pairs of products that at least ``min_orders`` orders hold, with their lift.

    ``lines`` has id_pedido and id_produto; rows with a null in either take no part, and a product counts once
    per order. Products in too few orders are left out before pairs are built, since no pair of theirs can
    qualify. A large order is cut into slices: each is paired with the whole order in a task
    of its own. Pairs are counted within every task before they are shuffled, so popular products don't
    gather in one. Numbers stand for the products meanwhile, so that these counts take little memory.
    """
    held = lines.where("id_pedido IS NOT NULL AND id_produto IS NOT NULL").select("id_pedido", "id_produto").distinct().checkpoint()
    n, size = held.agg(F.count_distinct("id_pedido"), F.count("*")).first()
    tasks = -(-size // TASK_LINES) or 1
    common = (held.groupBy("id_produto").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
              .withColumn("code", F.monotonically_increasing_id()).checkpoint())
    kept = held.join(common, "id_produto").select(
        "id_pedido", "code", F.ceil(F.count("*").over(Window.partitionBy("id_pedido")) / SLICE).alias("slices"))
    a = kept.select("id_pedido", F.col("code").alias("code_a"), F.pmod(F.xxhash64("code"), "slices").alias("slice"))
    b = kept.select("id_pedido", F.col("code").alias("code_b"),
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    together = ["id_pedido", "slice"]
    pairs = (a.repartition(tasks, *together).join(b.repartition(tasks, *together).hint("merge"), together).where("code_a < code_b")
              .groupBy("code_a", "code_b").agg(F.count("*").alias("orders_both"))
              .where(F.col("orders_both") >= min_orders))
    for side in "ab":
        pairs = pairs.join(common.select(F.col("code").alias(f"code_{side}"), F.struct("id_produto", "orders").alias(side)), f"code_{side}")
    pairs = pairs.select("orders_both", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).select(
        "orders_both", *[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in ("id_produto", "orders")])
    lift = F.col("orders_both") * F.lit(float(n)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("id_produto_a", "id_produto_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def bought_together(spark: SparkSession, source_dir: str, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Product pairs of the analysis table, for recommendations and shelf planning."""
    return product_pairs(analysis_rows(spark, source_dir), min_orders)


#: The same pairs for DuckDB, over the analysis table as view gold_orders.
BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT id_pedido, id_produto FROM gold_orders WHERE id_produto IS NOT NULL),
c AS (SELECT id_produto, count(*) AS orders FROM h GROUP BY id_produto),
p AS (SELECT a.id_produto AS pa, b.id_produto AS pb, count(*) AS both_n
      FROM h a JOIN h b ON a.id_pedido = b.id_pedido AND a.id_produto < b.id_produto GROUP BY ALL HAVING count(*) >= 5)
SELECT pa AS id_produto_a, pb AS id_produto_b, both_n AS orders_both, x.orders AS orders_a, y.orders AS orders_b,
       both_n * (SELECT count(DISTINCT id_pedido) FROM h)::DOUBLE / (x.orders::DOUBLE * y.orders) AS lift
FROM p JOIN c x ON pa = x.id_produto JOIN c y ON pb = y.id_produto
"""
