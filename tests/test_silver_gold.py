"""Current-state tables and the analysis table against reference SQL."""

from __future__ import annotations

import pytest

from lamina.plans import gold, silver
from helpers import assert_same_rows, duck, sf_dir

SILVER = {
    "silver_brands": (silver.silver_brands, silver.SILVER_BRANDS_SQL),
    "silver_products": (silver.silver_products, silver.SILVER_PRODUCTS_SQL),
    "silver_targets": (silver.silver_targets, silver.SILVER_TARGETS_SQL),
    "silver_orders": (silver.silver_orders, silver.SILVER_ORDERS_SQL),
    "silver_order_items": (silver.silver_order_items, silver.SILVER_ORDER_ITEMS_SQL),
    "product_versions": (silver.product_versions, silver.PRODUCT_VERSIONS_SQL),
    "order_item_versions": (silver.order_item_versions, silver.ORDER_ITEM_VERSIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(SILVER))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_silver_tables(spark, name, sf):
    job, sql = SILVER[name]
    assert_same_rows(job(spark, sf_dir(sf)), duck(sf_dir(sf)), sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_gold_orders(spark, sf):
    con = duck(sf_dir(sf), {
        "silver_orders": silver.SILVER_ORDERS_SQL,
        "silver_order_items": silver.SILVER_ORDER_ITEMS_SQL,
        "silver_products": silver.SILVER_PRODUCTS_SQL,
        "silver_brands": silver.SILVER_BRANDS_SQL,
    })
    assert_same_rows(gold.gold_orders(spark, sf_dir(sf)), con, gold.GOLD_ORDERS_FROM_SILVER_SQL)
