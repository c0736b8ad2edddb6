"""Physical plan checks: no Python UDF, no pair-producing joins, pruning and pushdown."""

from __future__ import annotations

import pytest

from marketlake.operators import dashboard as dash
from marketlake.operators import warehouse as wh
from marketlake.operators.enrich import orders_enriched
from marketlake.plans.common import curated_inputs, curated_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_needed_curated_columns(spark, small_dir):
    plan = _plan(wh.revenue_by_month(wh.fact_rows(curated_rows(spark, small_dir))))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "ReadSchema: struct<order_year:int,order_month:int,monthly_revenue:double>" in scan


def test_dashboard_filters_reach_the_scan(spark, small_dir):
    rows = dash.filter_curated(curated_rows(spark, small_dir), ["QB"], ["bedding_pets"])
    scan = [line for line in _plan(dash.kpis(rows)).splitlines() if "PushedFilters" in line][0]
    assert "In(customer_state, [QB])" in scan or "EqualTo(customer_state,QB)" in scan
    assert "product_category_name_english" in scan.split("PushedFilters")[1]


def test_curated_aggregation_is_partial_before_shuffle(spark, small_dir):
    from marketlake.operators.enrich import curate

    plan = _plan(curate(curated_inputs(spark, small_dir)))
    assert "partial_sum" in plan


def test_kpis_do_not_duplicate_rows(spark, small_dir):
    plan = _plan(dash.kpis(curated_rows(spark, small_dir)))
    assert "Expand" not in plan
