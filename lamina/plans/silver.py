"""Silver layer: raw snapshots -> current-state tables with audit dates.

Each run day applies only that day's bronze partition to the current state
(see :mod:`lamina.operators.upsert` for the rules). The stored table is
partitioned (by first load day, or by order date for orders) and an
application rewrites only the partitions it touches: those holding a replaced
row and those receiving a new one. An order whose date changed therefore
leaves its old partition and enters the new one.

A run over several days applies them as one batch: the batch is reduced to
one row per key with a single aggregation, which equals applying the days one
by one.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from lamina.operators.upsert import (
    INSERT_DT,
    any_null,
    merge_state,
    null_safe_equal,
    replaced_rows,
    replay_state,
)
from lamina.plans.bronze import PARTITION, bronze_rows
from lamina.session import checkpoint_root
from lamina.schemas import BRANDS, ORDER_ITEMS, ORDERS, PRODUCTS, TARGETS, Entity
from lamina.sources.files import delivered
from lamina.sources.tables import conform, existing_partitions, finish_pending, partition_values, read_table, replace_partitions


def silver_state(entity: Entity, bronze: DataFrame, through: dt.date | None = None,
                 days: Iterable[dt.date] | None = None) -> DataFrame:
    """State after applying bronze days in order from an empty table.

    ``through`` keeps load days up to and including it; ``days`` keeps only
    the listed load days. Both are partition filters on the bronze table.
    """
    rows = bronze
    if through is not None:
        rows = rows.filter(F.col(PARTITION) <= F.lit(through))
    if days is not None:
        rows = rows.filter(F.col(PARTITION).isin(sorted(set(days))))
    state = replay_state(rows, entity.keys, entity.values, day=PARTITION)
    return conform(state, entity.silver_schema())


def read_silver(spark: SparkSession, entity: Entity, path: str) -> DataFrame:
    return read_table(spark, path, entity.silver_schema())


def apply_days(spark: SparkSession, entity: Entity, bronze: DataFrame, path: str,
               days: Iterable[dt.date]) -> None:
    """Apply the bronze partitions of ``days`` to the silver table at ``path``.

    Only the rows the batch replaces are joined with it; the rest of each
    touched partition is copied through unchanged. Re-applying days already
    applied changes nothing.
    """
    days = sorted(set(days))
    if not days:
        return
    keys, part = entity.keys, entity.partition
    checkpoint_root(spark)
    finish_pending(spark, path)
    if not existing_partitions(spark, path, part):
        # Nothing stored yet: the batch's state is the table.
        replace_partitions(silver_state(entity, bronze, days=days), path, part, None, cluster_by=entity.cluster)
        return
    batch = silver_state(entity, bronze, days=days).checkpoint()
    target = read_silver(spark, entity, path)
    replaced = replaced_rows(target, batch, keys).checkpoint()
    merged = conform(merge_state(replaced, batch, keys, entity.values), entity.silver_schema())
    touched = partition_values(merged.select(part).unionByName(replaced.select(part)), part)
    in_touched = target.filter(_in_values(part, touched))
    kept = _without(in_touched, replaced, keys)
    replace_partitions(kept.unionByName(merged), path, part, touched,
                       cluster_by=entity.cluster)


def rebuild_keys(spark: SparkSession, entity: Entity, bronze: DataFrame, path: str, changed: DataFrame,
                 day: dt.date) -> None:
    """Give the keys in ``changed`` the state that the bronze days now lead to; other keys stay.

    Keys that no day delivers any more disappear. Rows with a null key belong to
    their load day alone, so those of ``day`` are rebuilt.
    """
    keys, part = entity.keys, entity.partition
    finish_pending(spark, path)

    def chosen(rows: DataFrame, day_column: str) -> DataFrame:
        keyed = rows.filter(~any_null(keys)).join(changed.select(*keys), list(keys), "left_semi")
        return keyed.unionByName(rows.filter(any_null(keys) & (F.col(day_column) == F.lit(day))))

    target = read_silver(spark, entity, path)
    old = chosen(target, INSERT_DT).checkpoint()
    new = silver_state(entity, chosen(bronze, PARTITION)).checkpoint()
    touched = partition_values(old.select(part).unionByName(new.select(part)), part)
    kept = _without(target.filter(_in_values(part, touched)), old, keys)
    replace_partitions(kept.unionByName(new), path, part, touched, cluster_by=entity.cluster)


def _in_values(col: str, values: set):
    plain = sorted(v for v in values if v is not None)
    cond = F.col(col).isin(plain) if plain else F.lit(False)
    return cond | F.col(col).isNull() if None in values else cond


def _without(rows: DataFrame, replaced: DataFrame, keys) -> DataFrame:
    """``rows`` minus the replaced ones, by identity (key, or null key and first day)."""
    keyed = rows.filter(~any_null(keys)).join(
        replaced.filter(~any_null(keys)).select(*keys), on=list(keys), how="left_anti")
    identity = [*keys, INSERT_DT]
    r_null = replaced.filter(any_null(keys)).select(*identity)
    unkeyed = rows.filter(any_null(keys))
    unkeyed = unkeyed.join(r_null, null_safe_equal(unkeyed, r_null, identity), "left_anti")
    return keyed.unionByName(unkeyed)


def build_table(spark: SparkSession, entity: Entity, bronze: DataFrame, path: str,
                through: dt.date | None = None) -> DataFrame:
    """Write the state of all bronze days (up to ``through``) as a fresh table and read it back."""
    state = silver_state(entity, bronze, through=through)
    replace_partitions(state, path, entity.partition, None, cluster_by=entity.cluster)
    return read_silver(spark, entity, path)


def _final_state(spark: SparkSession, source_dir: str, entity: Entity,
                 through: dt.date | None = None) -> DataFrame:
    bronze = bronze_rows(entity, delivered(spark, source_dir, entity.file))
    return silver_state(entity, bronze, through=through)


def _built(spark: SparkSession, source_dir: str, entity: Entity) -> DataFrame:
    from lamina.session import work_location
    bronze = bronze_rows(entity, delivered(spark, source_dir, entity.file))
    return build_table(spark, entity, bronze, work_location(spark, entity.silver_table))


def silver_brands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state brands keyed by brand id."""
    return _built(spark, source_dir, BRANDS)


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state products keyed by product id, files clustered by category."""
    return _built(spark, source_dir, PRODUCTS)


def silver_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state monthly targets keyed by (month, brand), clustered by month."""
    return _built(spark, source_dir, TARGETS)


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state orders keyed by order id, partitioned by order date."""
    return _built(spark, source_dir, ORDERS)


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-state order lines keyed by (order, product)."""
    return _built(spark, source_dir, ORDER_ITEMS)


def silver_as_of(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 9, 30)) -> DataFrame:
    """The current-state order table as it stood after load day ``as_of``."""
    return _final_state(spark, source_dir, ORDERS, through=as_of)


def merge_audit_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last load day of every brand id, as the brand upsert keeps them."""
    state = _final_state(spark, source_dir, BRANDS)
    return state.filter(F.col("id").isNotNull()).select("id", "aud_insert_dt", "aud_update_dt")


def merge_snapshot(spark: SparkSession, source_dir: str, run_date: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Apply only the run date's rows of the whole raw order snapshot to the order table.

    The stored table is the state after the days before ``run_date``; the
    source is every bronze day, filtered to ``run_date`` before matching, so
    older snapshot rows neither update nor insert.
    """
    from lamina.session import work_location
    bronze = bronze_rows(ORDERS, delivered(spark, source_dir, ORDERS.file))
    path = work_location(spark, "merge_snapshot")
    build_table(spark, ORDERS, bronze, path, through=run_date - dt.timedelta(days=1))
    apply_days(spark, ORDERS, bronze, path, [run_date])
    return read_silver(spark, ORDERS, path)


def product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of products: one row per product id and delivery day that carried it.

    Each row holds that day's reduced values (as the current-state upsert
    reduces them), ``valid_from`` (the day) and ``valid_to`` (the next day the
    product was delivered, null for the current version). Looking a product up
    as of any day is an equi-join on the id plus a range condition.
    """
    from lamina.operators.asof import version_intervals
    from lamina.operators.upsert import reduce_repeated_keys
    rows = bronze_rows(PRODUCTS, delivered(spark, source_dir, PRODUCTS.file)).filter(F.col("id").isNotNull())
    reduced = reduce_repeated_keys(rows, PRODUCTS.keys, PRODUCTS.values, PARTITION)
    return version_intervals(reduced, PRODUCTS.keys, PARTITION).select(
        "id", *PRODUCTS.values, "valid_from", "valid_to")


def order_item_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each order line with the interval in which it was current.

    One row per order, product and delivery day, also if the values stayed the same. Lines
    without an order or product id are never replaced, so their interval stays open.
    """
    from lamina.operators.asof import version_intervals
    from lamina.operators.upsert import reduce_repeated_keys
    keys = ORDER_ITEMS.keys
    rows = bronze_rows(ORDER_ITEMS, delivered(spark, source_dir, ORDER_ITEMS.file))
    reduced = reduce_repeated_keys(rows, keys, ORDER_ITEMS.values, PARTITION)
    columns = [*ORDER_ITEMS.columns, "valid_from", "valid_to"]
    replaced = version_intervals(reduced.filter(~any_null(keys)), keys, PARTITION)
    kept = reduced.filter(any_null(keys)).withColumns({"valid_from": F.col(PARTITION), "valid_to": F.lit(None).cast("date")})
    return replaced.select(*columns).unionByName(kept.select(*columns))


def _replay_sql(file: str, shaped: str, keys: tuple[str, ...], values: tuple[str, ...]) -> str:
    """Reference SQL for a replayed current-state table, over the delivered file ``file``."""
    cols = ", ".join(keys + values)
    order = ", ".join(f"{v} ASC NULLS FIRST" for v in values)
    part = ", ".join(keys)
    keyed = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""
WITH b AS (SELECT {shaped}, delivery_dt AS d FROM {file}),
s AS (SELECT *, row_number() OVER (PARTITION BY {part}, d ORDER BY {order}) AS rn FROM b),
k AS (SELECT *, min(d) OVER (PARTITION BY {part}) AS ins, max(d) OVER (PARTITION BY {part}) AS upd
      FROM s WHERE rn = 1 AND {keyed})
SELECT {cols}, ins AS aud_insert_dt, upd AS aud_update_dt FROM k WHERE d = upd
UNION ALL
SELECT {cols}, d AS aud_insert_dt, d AS aud_update_dt FROM s WHERE rn = 1 AND NOT ({keyed})
"""


#: Reference SQL (DuckDB) for the final current-state tables, over the delivered files.
SILVER_BRANDS_SQL = _replay_sql("marca", "id, nome", BRANDS.keys, BRANDS.values)
SILVER_PRODUCTS_SQL = _replay_sql("produto", "id, id_marca, nome, categoria", PRODUCTS.keys, PRODUCTS.values)
SILVER_TARGETS_SQL = _replay_sql(
    "meta", "CAST(ano AS VARCHAR) || '-' || CAST(mes AS VARCHAR) AS month_id, id_marca, vlr_meta",
    TARGETS.keys, TARGETS.values)
SILVER_ORDERS_SQL = _replay_sql(
    "pedido", "id, data AS data_pedido_dt, strftime(data, '%Y-%-m') AS month_id, sgl_uf_entrega, vlr_total",
    ORDERS.keys, ORDERS.values)
SILVER_ORDER_ITEMS_SQL = _replay_sql(
    "pedido_item", "id_pedido, id_produto, vlr_unitario, qtd_produto, flg_cancelado",
    ORDER_ITEMS.keys, ORDER_ITEMS.values)
PRODUCT_VERSIONS_SQL = """
WITH s AS (SELECT *, row_number() OVER (PARTITION BY id, delivery_dt ORDER BY id_marca ASC NULLS FIRST,
                                        nome ASC NULLS FIRST, categoria ASC NULLS FIRST) AS rn
           FROM produto WHERE id IS NOT NULL)
SELECT id, id_marca, nome, categoria, delivery_dt AS valid_from,
       lead(delivery_dt) OVER (PARTITION BY id ORDER BY delivery_dt) AS valid_to
FROM s WHERE rn = 1
"""
ORDER_ITEM_VERSIONS_SQL = """
WITH s AS (SELECT *, row_number() OVER (PARTITION BY id_pedido, id_produto, delivery_dt ORDER BY vlr_unitario ASC NULLS FIRST,
                                        qtd_produto ASC NULLS FIRST, flg_cancelado ASC NULLS FIRST) AS rn FROM pedido_item)
SELECT id_pedido, id_produto, vlr_unitario, qtd_produto, flg_cancelado, delivery_dt AS valid_from,
       CASE WHEN id_pedido IS NOT NULL AND id_produto IS NOT NULL
            THEN lead(delivery_dt) OVER (PARTITION BY id_pedido, id_produto ORDER BY delivery_dt) END AS valid_to
FROM s WHERE rn = 1
"""
