"""Operational reports and sales analytics against reference SQL."""

from __future__ import annotations

import pytest

from lamina.plans import analytics, gold, reports, silver
from helpers import assert_same_rows, duck, sf_dir


def oracle(sf: str):
    return duck(sf_dir(sf), {
        "silver_orders": silver.SILVER_ORDERS_SQL,
        "silver_order_items": silver.SILVER_ORDER_ITEMS_SQL,
        "silver_products": silver.SILVER_PRODUCTS_SQL,
        "silver_brands": silver.SILVER_BRANDS_SQL,
        "silver_targets": silver.SILVER_TARGETS_SQL,
        "gold_orders": gold.GOLD_ORDERS_FROM_SILVER_SQL,
    })


CASES = {
    "orders_without_lines": (reports.orders_without_lines, reports.ORDERS_WITHOUT_LINES_SQL),
    "orphan_order_lines": (reports.orphan_order_lines, reports.ORPHAN_ORDER_LINES_SQL),
    "unknown_product_lines": (reports.unknown_product_lines, reports.UNKNOWN_PRODUCT_LINES_SQL),
    "order_total_reconciliation": (reports.order_total_reconciliation, reports.ORDER_TOTAL_RECONCILIATION_SQL),
    "late_delivery_report": (reports.late_delivery_report, reports.LATE_DELIVERY_REPORT_SQL),
    "duplicate_delivery_report": (reports.duplicate_delivery_report, reports.DUPLICATE_DELIVERY_REPORT_SQL),
    "data_freshness": (reports.data_freshness, reports.DATA_FRESHNESS_SQL),
    "sales_vs_target_monthly": (analytics.sales_vs_target_monthly, analytics.SALES_VS_TARGET_MONTHLY_SQL),
    "revenue_by_state_month": (analytics.revenue_by_state_month, analytics.REVENUE_BY_STATE_MONTH_SQL),
    "revenue_by_category_month": (analytics.revenue_by_category_month, analytics.REVENUE_BY_CATEGORY_MONTH_SQL),
    "brand_share_month": (analytics.brand_share_month, analytics.BRAND_SHARE_MONTH_SQL),
    "cancellation_rate_by_brand": (analytics.cancellation_rate_by_brand, analytics.CANCELLATION_RATE_BY_BRAND_SQL),
    "top_products_month": (analytics.top_products_month, analytics.TOP_PRODUCTS_MONTH_SQL),
    "target_attainment_rank": (analytics.target_attainment_rank, analytics.TARGET_ATTAINMENT_RANK_SQL),
    "revenue_running_total": (analytics.revenue_running_total, analytics.REVENUE_RUNNING_TOTAL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, sf):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_dir(sf)), oracle(sf), sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_order_value_quantiles_within_rank_error(spark, sf):
    con = oracle(sf)
    got = {r["month_id"]: r for r in analytics.order_value_quantiles(spark, sf_dir(sf)).collect()}
    values = {}
    for month, v in con.execute("SELECT month_id, vlr_total FROM silver_orders WHERE month_id IS NOT NULL "
                                "AND vlr_total IS NOT NULL ORDER BY vlr_total").fetchall():
        values.setdefault(month, []).append(v)
    assert set(got) == set(values)
    for month, vs in values.items():
        n = len(vs)
        assert got[month]["n_orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact_rank = next(i for i in range(n) if (i + 1) >= q * n)
            ranks = [i for i, v in enumerate(vs) if v == got[month][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_products_within_five_percent(spark, sf):
    exact = dict(oracle(sf).execute(
        "SELECT upper(trim(sgl_uf_entrega)), count(DISTINCT id_produto) FROM gold_orders GROUP BY 1").fetchall())
    got = {r["state"]: r["distinct_products"]
           for r in analytics.distinct_products_by_state_approx(spark, sf_dir(sf)).collect()}
    assert set(got) == set(exact)
    for state, n in exact.items():
        assert abs(got[state] - n) <= 0.05 * n
