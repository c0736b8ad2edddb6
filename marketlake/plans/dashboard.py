"""Jobs behind the analytics page: filter options, headline figures and chart tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import dashboard as dash
from marketlake.plans.common import curated_rows
from marketlake.plans.curated import CURATED_SQL_CTES

# Sample filter selection used by the filtered jobs when no selection is passed.
SAMPLE_STATES: tuple[str, ...] = ("QB", "QC")
SAMPLE_CATEGORIES: tuple[str, ...] = ("bedding_pets", "tools_food")


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-null states and English categories offered as filters."""
    return dash.filter_options(curated_rows(spark, source_dir))


def kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, mean delivery days and customer accounts over all curated rows."""
    return dash.kpis(curated_rows(spark, source_dir))


def kpis_filtered(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = SAMPLE_STATES,
    categories: Sequence[str] = SAMPLE_CATEGORIES,
) -> DataFrame:
    """The headline figures after the state and category filters."""
    return dash.kpis(dash.filter_curated(curated_rows(spark, source_dir), states, categories))


def filtered_curated(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = SAMPLE_STATES,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Curated rows kept by the state and category filters (empty list: no filter)."""
    return dash.filter_curated(curated_rows(spark, source_dir), states, categories)


def revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per purchase month for the trend chart."""
    return dash.revenue_trend(curated_rows(spark, source_dir))


def orders_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated rows per state for the geographic chart."""
    return dash.orders_by_state(curated_rows(spark, source_dir))


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per state for the distribution chart."""
    return dash.revenue_by_state(curated_rows(spark, source_dir))


def delivery_box_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact box-plot statistics of average delivery days per state."""
    return dash.delivery_box_by_state(curated_rows(spark, source_dir))


def approx_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched distinct customer accounts per state."""
    return dash.approx_customers_by_state(curated_rows(spark, source_dir))


def approx_delivery_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketched quartiles of average delivery days per state."""
    return dash.approx_delivery_quantiles_by_state(curated_rows(spark, source_dir))


# Reference SQL (DuckDB dialect); ``curated`` is the literal-join curated table.

FILTER_OPTIONS_SQL = (
    CURATED_SQL_CTES
    + """SELECT * FROM (
  SELECT 'customer_state' AS field, customer_state AS value FROM curated WHERE customer_state IS NOT NULL
  UNION
  SELECT 'product_category_name_english', product_category_name_english FROM curated
  WHERE product_category_name_english IS NOT NULL
) ORDER BY field, value"""
)
KPIS_SQL = (
    CURATED_SQL_CTES
    + "SELECT coalesce(sum(monthly_revenue), 0.0) AS revenue, avg(avg_delivery_days) AS avg_delivery_days, "
    + "count(DISTINCT customer_id) AS customers FROM curated"
)
KPIS_FILTERED_SQL = (
    CURATED_SQL_CTES
    + "SELECT coalesce(sum(monthly_revenue), 0.0) AS revenue, avg(avg_delivery_days) AS avg_delivery_days, "
    + "count(DISTINCT customer_id) AS customers FROM curated "
    + "WHERE customer_state IN ('QB', 'QC') AND product_category_name_english IN ('bedding_pets', 'tools_food')"
)
FILTERED_CURATED_SQL = CURATED_SQL_CTES + "SELECT * FROM curated WHERE customer_state IN ('QB', 'QC')"
REVENUE_TREND_SQL = (
    CURATED_SQL_CTES
    + "SELECT order_year, order_month, sum(monthly_revenue) AS monthly_revenue FROM curated "
    + "GROUP BY order_year, order_month ORDER BY order_year, order_month"
)
ORDERS_BY_STATE_SQL = (
    CURATED_SQL_CTES
    + "SELECT customer_state, count(*) AS orders FROM curated WHERE customer_state IS NOT NULL "
    + "GROUP BY customer_state"
)
REVENUE_BY_STATE_SQL = (
    CURATED_SQL_CTES
    + "SELECT customer_state, sum(monthly_revenue) AS revenue FROM curated WHERE customer_state IS NOT NULL "
    + "GROUP BY customer_state"
)
DELIVERY_BOX_BY_STATE_SQL = (
    CURATED_SQL_CTES
    + """, ranked AS (
  SELECT customer_state, avg_delivery_days AS x,
    row_number() OVER (PARTITION BY customer_state ORDER BY avg_delivery_days) AS r,
    count(*) OVER (PARTITION BY customer_state) AS n
  FROM curated WHERE customer_state IS NOT NULL
),
q AS (
  SELECT customer_state, max(n) AS n,
    sum(x * greatest(0.0, 1.0 - abs(r - least(greatest(n * 0.25 + 0.5, 1.0), n)))) AS q1,
    sum(x * greatest(0.0, 1.0 - abs(r - least(greatest(n * 0.5 + 0.5, 1.0), n)))) AS median,
    sum(x * greatest(0.0, 1.0 - abs(r - least(greatest(n * 0.75 + 0.5, 1.0), n)))) AS q3
  FROM ranked GROUP BY customer_state
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.customer_state, f.n, f.q1, f.median, f.q3,
  min(r.x) FILTER (WHERE r.x >= f.lo) AS lower_whisker,
  max(r.x) FILTER (WHERE r.x <= f.hi) AS upper_whisker,
  count(*) FILTER (WHERE r.x < f.lo OR r.x > f.hi) AS outliers
FROM f JOIN ranked r ON f.customer_state = r.customer_state
GROUP BY f.customer_state, f.n, f.q1, f.median, f.q3"""
)


def dashboard_panels(
    curated: DataFrame, states: Sequence[str] = (), categories: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Every table the analytics page shows, for one choice of filters.

    Filter options come from all rows; everything else from the filtered rows.
    """
    rows = dash.filter_curated(curated, states, categories)
    return {
        "filter_options": dash.filter_options(curated),
        "kpis": dash.kpis(rows),
        "revenue_trend": dash.revenue_trend(rows),
        "orders_by_state": dash.orders_by_state(rows),
        "delivery_box_by_state": dash.delivery_box_by_state(rows),
        "revenue_by_state": dash.revenue_by_state(rows),
    }


def dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    states: Sequence[str] = SAMPLE_STATES,
    categories: Sequence[str] = SAMPLE_CATEGORIES,
) -> DataFrame:
    """All page figures in one long table: (panel, label, metric, value, text).

    The curated rows are the application's saved copy, read once per panel.
    """
    cur = curated_rows(spark, source_dir)
    panels = dashboard_panels(cur, states, categories)
    null_text = F.lit(None).cast("string")
    null_num = F.lit(None).cast("double")
    parts = [
        panels["filter_options"].select(
            F.lit("filter_options").alias("panel"), F.col("field").alias("label"),
            F.lit("option").alias("metric"), null_num.alias("value"), F.col("value").alias("text"),
        ),
        panels["kpis"].select(
            F.explode(
                F.array(
                    F.struct(F.lit("revenue").alias("m"), F.col("revenue").alias("v")),
                    F.struct(F.lit("avg_delivery_days").alias("m"), F.col("avg_delivery_days").alias("v")),
                    F.struct(F.lit("customers").alias("m"), F.col("customers").cast("double").alias("v")),
                )
            ).alias("k")
        ).select(F.lit("kpis").alias("panel"), null_text.alias("label"), F.col("k.m").alias("metric"),
                 F.col("k.v").alias("value"), null_text.alias("text")),
        panels["revenue_trend"].select(
            F.lit("revenue_trend").alias("panel"),
            F.format_string("%04d-%02d", "order_year", "order_month").alias("label"),
            F.lit("monthly_revenue").alias("metric"), F.col("monthly_revenue").alias("value"), null_text.alias("text"),
        ),
        panels["orders_by_state"].select(
            F.lit("orders_by_state").alias("panel"), F.col("customer_state").alias("label"),
            F.lit("orders").alias("metric"), F.col("orders").cast("double").alias("value"), null_text.alias("text"),
        ),
        panels["revenue_by_state"].select(
            F.lit("revenue_by_state").alias("panel"), F.col("customer_state").alias("label"),
            F.lit("revenue").alias("metric"), F.col("revenue").alias("value"), null_text.alias("text"),
        ),
    ]
    box_metrics = ("n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")
    parts.append(
        panels["delivery_box_by_state"].select(
            "customer_state",
            F.explode(F.array(*[F.struct(F.lit(b).alias("m"), F.col(b).cast("double").alias("v")) for b in box_metrics])).alias("k"),
        ).select(F.lit("delivery_box_by_state").alias("panel"), F.col("customer_state").alias("label"),
                 F.col("k.m").alias("metric"), F.col("k.v").alias("value"), null_text.alias("text"))
    )
    return reduce(DataFrame.unionByName, parts)
