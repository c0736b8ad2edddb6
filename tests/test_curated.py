"""The curated build: a hand-computed case, the literal fan-out aggregate, and the SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.operators.enrich import curate, curate_enriched, orders_enriched
from marketlake.operators.warehouse import fact_orders
from marketlake.plans.common import curated_inputs
from marketlake.plans.curated import CURATED_ROWS_SQL, ORDERS_ENRICHED_SQL
from marketlake.schemas import CURATED_COLUMNS, CURATED_KEYS
from support import assert_same_rows, duck_rows, duck_rows_from_frames
from tables import hand_tables


def test_hand_case(spark):
    tables = hand_tables(spark)
    enriched = orders_enriched(tables)
    assert enriched.count() == 12
    fact = fact_orders(curate(tables)).orderBy("order_id").collect()
    got = [
        (r["order_id"], r["order_year"], r["order_month"], r["customer_id"], r["product_id"],
         r["monthly_revenue"], r["delivery_days"], r["review_score_avg"])
        for r in fact
    ]
    assert got == [
        ("order_0", 0, 0, "c3", None, 0.0, 0.0, 5.0),
        ("order_1", 2018, 1, "c1", "p1", 440.0, 2.5, 2.0),
        ("order_2", 2018, 1, "c1", "p2", 220.0, 2.5, 2.0),
        ("order_3", 2018, 2, "c2", "p1", 7.0, 0.0, 0.0),
        ("order_4", 2018, 2, "c4", "p1", 40.0, -1.0, 9.0),
    ]
    untranslated = [r for r in fact if r["product_id"] == "p2"][0]
    assert untranslated["product_category_name_english"] is None


def test_weighted_equals_literal_fan_out(spark, small_dir):
    tables = curated_inputs(spark, small_dir)
    assert_same_rows(curate(tables), curate_enriched(orders_enriched(tables)).select(*CURATED_COLUMNS).toPandas())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, scale):
    source = f"{data_root}/{scale}"
    tables = curated_inputs(spark, source)
    assert_same_rows(curate(tables), duck_rows(CURATED_ROWS_SQL, source))
    assert_same_rows(orders_enriched(tables), duck_rows(ORDERS_ENRICHED_SQL, source))


def test_keys_unique_and_result_stable_under_repartitioning(spark, small_dir):
    tables = curated_inputs(spark, small_dir)
    cur = curate(tables)
    assert cur.count() == cur.select(*CURATED_KEYS).distinct().count()
    shuffled = {k: v.repartition(5) for k, v in tables.items()}
    assert_same_rows(curate(shuffled), cur.toPandas())


def test_no_python_udf_in_plan(spark, small_dir):
    plan = curate(curated_inputs(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = curate(curated_inputs(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    # Reviews are read for the order id and score only: the free-text comments never move.
    assert "review_comment_message" not in plan
    assert "payment_value" not in plan


def test_null_state_groups_kept(spark, small_dir):
    cur = curate(curated_inputs(spark, small_dir))
    total = cur.agg(F.sum("monthly_revenue")).first()[0]
    parts = cur.groupBy("customer_state").agg(F.sum("monthly_revenue").alias("r")).agg(F.sum("r")).first()[0]
    assert abs(total - parts) < 1e-6


def test_repeated_seller_ids_still_multiply_lines(spark):
    tables = hand_tables(spark)
    # Two rows for seller s1 (invented): every line of s1 now joins twice.
    tables["sellers"] = tables["sellers"].unionByName(tables["sellers"])
    expected = duck_rows_from_frames(CURATED_ROWS_SQL, tables)
    assert_same_rows(curate(tables), expected)
    assert_same_rows(orders_enriched(tables), duck_rows_from_frames(ORDERS_ENRICHED_SQL, tables))
    revenue = {r["product_id"]: r["monthly_revenue"] for r in curate(tables).where("customer_id = 'c1'").collect()}
    assert revenue == {"p1": 880.0, "p2": 440.0}


def test_aggregate_reuses_the_dealing_by_customer(spark, small_dir):
    tables = curated_inputs(spark, small_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        plan = curate(tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning(customer_id" in plan
    assert "Exchange hashpartitioning(order_year" not in plan
