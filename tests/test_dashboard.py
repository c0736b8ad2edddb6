"""Dashboard filters and figures, including the empty selection and the box-plot example."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlake.operators import dashboard as dash
from marketlake.plans.common import curated_rows
from marketlake.plans.dashboard import DELIVERY_BOX_BY_STATE_SQL, FILTER_OPTIONS_SQL, dashboard_refresh
from marketlake.schemas import CURATED_SCHEMA
from support import assert_same_rows, duck_rows


def test_empty_lists_mean_no_filter(spark, small_dir):
    cur = curated_rows(spark, small_dir)
    assert dash.filter_curated(cur).count() == cur.count()


def test_filter_is_exact_and_drops_nulls(spark):
    rows = [(2018, 1, "c", "u", "x", s, "s1", "p", cat, 1.0, 1.0, 1.0, 1.0)
            for s, cat in [("QB", "a"), ("qb", "a"), (None, "a"), ("QB ", "a"), ("QB", None), ("QC", "b")]]
    df = spark.createDataFrame(rows, CURATED_SCHEMA)
    kept = dash.filter_curated(df, ["QB", "QC"], ["a"]).collect()
    assert [(r["customer_state"], r["product_category_name_english"]) for r in kept] == [("QB", "a")]


def test_filter_matching_nothing(spark, small_dir):
    cur = curated_rows(spark, small_dir)
    row = dash.kpis(dash.filter_curated(cur, ["no-such-state"], [])).collect()[0]
    assert (row["revenue"], row["avg_delivery_days"], row["customers"]) == (0.0, None, 0)


def test_box_plot_example(spark):
    df = spark.createDataFrame(
        [(2018, 1, str(i), "u", "x", "QA", "s", "p", "c", 0.0, float(x), 0.0, 0.0) for i, x in enumerate([1, 2, 3, 4, 5, 100])],
        CURATED_SCHEMA,
    )
    r = dash.delivery_box_by_state(df).collect()[0]
    assert (r["n"], r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (
        6, 2.0, 3.5, 5.0, 1.0, 5.0, 1
    )


def test_box_plot_and_options_match_sql(spark, small_dir):
    cur = curated_rows(spark, small_dir)
    assert_same_rows(dash.delivery_box_by_state(cur), duck_rows(DELIVERY_BOX_BY_STATE_SQL, small_dir))
    assert_same_rows(dash.filter_options(cur), duck_rows(FILTER_OPTIONS_SQL, small_dir), ordered=True)


def test_sketches_within_tolerance(spark, small_dir):
    cur = curated_rows(spark, small_dir)
    exact = {r["customer_state"]: r["n"] for r in cur.where(F.col("customer_state").isNotNull())
             .groupBy("customer_state").agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r["customer_state"]: r["customers"] for r in dash.approx_customers_by_state(cur).collect()}
    assert set(exact) == set(approx)
    for s, n in exact.items():
        assert abs(approx[s] - n) <= max(1, round(0.05 * n))
    quart = dash.approx_delivery_quantiles_by_state(cur).collect()
    for r in quart:
        assert r["q1"] <= r["median"] <= r["q3"]


def test_dashboard_refresh_has_every_panel(spark, small_dir):
    panels = {r["panel"] for r in dashboard_refresh(spark, small_dir).select("panel").distinct().collect()}
    assert panels == {"filter_options", "kpis", "revenue_trend", "orders_by_state", "revenue_by_state",
                      "delivery_box_by_state"}
