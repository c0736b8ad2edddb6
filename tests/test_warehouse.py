"""Star schema, key audit, reports and their invariants."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from marketlake.operators import warehouse as wh
from marketlake.plans.common import curated_rows
from marketlake.plans.warehouse import (
    load_warehouse,
    CHECK_PRIMARY_KEYS_SQL,
    REPEAT_CUSTOMERS_SQL,
    TOP_SELLERS_BY_REVENUE_SQL,
    check_primary_keys,
    load_star_schema,
)
from marketlake.schemas import FACT_COLUMNS
from support import assert_same_rows, duck_rows


def test_fact_ids_dense_stable_and_in_key_order(spark, small_dir):
    cur = curated_rows(spark, small_dir)
    fact = wh.fact_orders(cur)
    assert fact.columns == list(FACT_COLUMNS)
    ids = [r["order_id"] for r in fact.collect()]
    n = cur.count()
    assert sorted(ids, key=lambda s: int(s.split("_")[1])) == [f"order_{i}" for i in range(n)]
    again = {r["order_id"]: r["customer_id"] for r in wh.fact_orders(cur.repartition(7)).collect()}
    assert again == {r["order_id"]: r["customer_id"] for r in fact.collect()}
    ordered = fact.orderBy(F.expr("int(substr(order_id, 7))")).collect()
    first = cur.orderBy(*wh.key_order()).limit(3).collect()
    assert [r["customer_id"] for r in ordered[:3]] == [r["customer_id"] for r in first]


def test_reports_share_one_total(spark, small_dir):
    fact = wh.fact_rows(curated_rows(spark, small_dir))
    total = fact.agg(F.sum("monthly_revenue")).first()[0]
    by_month = wh.revenue_by_month(fact).agg(F.sum("revenue")).first()[0]
    by_seller = wh.seller_performance(fact).agg(F.sum("revenue")).first()[0]
    assert abs(total - by_month) < 1e-6 and abs(total - by_seller) < 1e-6
    assert wh.top_categories(fact).agg(F.sum("orders")).first()[0] == fact.count()


def test_top_sellers_and_repeat_customers_match_sql(spark, small_dir):
    fact = wh.fact_rows(curated_rows(spark, small_dir))
    assert_same_rows(wh.top_sellers_by_revenue(fact), duck_rows(TOP_SELLERS_BY_REVENUE_SQL, small_dir), ordered=True)
    assert_same_rows(wh.repeat_customers(fact), duck_rows(REPEAT_CUSTOMERS_SQL, small_dir))


def test_key_audit_counts_nulls_and_repeats(spark):
    # Invented keys: one null, one key three times, one key once.
    df = spark.createDataFrame([(None,), ("a",), ("a",), ("a",), ("b",)], "seller_id string")
    row = wh.key_audit(df, ["seller_id"], "dim_sellers").collect()[0]
    assert (row["rows"], row["null_key_rows"], row["repeated_key_rows"], row["valid"]) == (5, 1, 2, False)
    empty = wh.key_audit(df.limit(0), ["seller_id"], "dim_sellers").collect()[0]
    assert (empty["rows"], empty["null_key_rows"], empty["repeated_key_rows"], empty["valid"]) == (0, 0, 0, True)


def test_warehouse_load_is_idempotent_and_audited(spark, small_dir):
    first = {r["table_name"]: r["rows"] for r in load_star_schema(spark, small_dir).collect()}
    second = {r["table_name"]: r["rows"] for r in load_star_schema(spark, small_dir).collect()}
    assert first == second
    assert first["fact_orders"] == curated_rows(spark, small_dir).count()
    assert_same_rows(check_primary_keys(spark, small_dir), duck_rows(CHECK_PRIMARY_KEYS_SQL, small_dir))


def test_seller_delivery_ranking_matches_sql(spark, small_dir):
    from marketlake.plans.warehouse import SELLER_DELIVERY_RANKING_SQL

    ranked = wh.seller_delivery_ranking(wh.fact_rows(curated_rows(spark, small_dir)))
    assert_same_rows(ranked, duck_rows(SELLER_DELIVERY_RANKING_SQL, small_dir))
    ranks = sorted(r["rank"] for r in ranked.collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_load_finds_the_tables_of_an_earlier_application(spark, small_dir, scratch_dir):
    rows = curated_rows(spark, small_dir)
    first = sorted(map(tuple, load_warehouse(spark, rows, "kept_warehouse", scratch_dir).collect()))
    # A new application starts with an empty catalog over the same files.
    for table in spark.catalog.listTables("kept_warehouse"):
        spark.sql(f"DROP TABLE kept_warehouse.{table.name}")
    assert sorted(map(tuple, load_warehouse(spark, rows, "kept_warehouse", scratch_dir).collect())) == first


def test_absent_fact_columns_fall_back_by_column(spark):
    rows = spark.createDataFrame(
        [("s1", None, 7.0, 3.0), ("s2", 5.0, 8.0, None)],
        "seller_id string, total_order_value double, monthly_revenue double, avg_delivery_days double",
    )
    found = {r.seller_id: r for r in wh.conform_fact_columns(rows).collect()}
    # A null in a column that is there is 0; only an absent column falls back to the next.
    assert [found[s].total_order_value for s in ("s1", "s2")] == [0.0, 5.0]
    assert [found[s].customer_lifetime_value for s in ("s1", "s2")] == [7.0, 8.0]
    assert [found[s].delivery_days for s in ("s1", "s2")] == [3.0, 0.0]
    assert all(r.customer_id is None and r.review_score_avg == 0.0 for r in found.values())
    assert all((r.order_year, r.order_month) == (0, 0) for r in found.values())
    assert "order_id" not in wh.conform_fact_columns(rows).columns
    kept = wh.conform_fact_columns(rows.withColumn("order_id", F.lit("kept")))
    assert {r.order_id for r in kept.collect()} == {"kept"}


def test_warehouse_files_are_compressed_well(spark, small_dir, scratch_dir):
    load_warehouse(spark, curated_rows(spark, small_dir), "compressed_warehouse", scratch_dir)
    files = glob.glob(f"{scratch_dir}/fact_orders/*.parquet")
    assert files and all(f.endswith(".zstd.parquet") for f in files)
