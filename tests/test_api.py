"""API ingestion against reference SQL and the stated schema of the stacked table."""

from __future__ import annotations

import pytest

from lamina.plans import api
from helpers import assert_same_rows, duck, sf_dir

CASES = {
    "json_envelope": (api.json_envelope, api.JSON_ENVELOPE_SQL),
    "drop_null_columns": (api.drop_null_columns_report, api.DROP_NULL_COLUMNS_SQL),
    "coerce_temporal": (api.coerce_temporal_report, api.COERCE_TEMPORAL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_api_step_matches_sql(spark, name, sf):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_dir(sf)), duck(sf_dir(sf)), sql)


def test_stacked_schema(spark):
    rows = [(r["column_name"], r["data_type"])
            for r in api.union_by_name_schema(spark, sf_dir("sf0.01")).orderBy("ordinal").collect()]
    assert rows == [("id", "string"), ("name", "string"), ("active", "boolean"), ("signup_date", "timestamp"),
                    ("created_at", "string"), ("updated_by", "timestamp"), ("_source_table", "string"),
                    ("customer_id", "bigint"), ("total", "string"), ("status", "string"),
                    ("order_time", "timestamp"), ("shipping", "struct<uf:string,zip:string>")]


def test_counts_add_up(spark):
    counts = {r["endpoint"]: r["row_count"] for r in api.row_counts(spark, sf_dir("sf0.01")).collect()}
    assert counts[None] == counts["customers"] + counts["orders"]
    distinct = {r["endpoint"]: (r["rows_in"], r["rows_out"]) for r in api.distinct_rows(spark, sf_dir("sf0.01")).collect()}
    assert distinct["customers"][1] == counts["customers"] and distinct["orders"][1] == counts["orders"]
    envelope = api.json_envelope(spark, sf_dir("sf0.01")).count()
    assert sum(v[0] for v in distinct.values()) == envelope
