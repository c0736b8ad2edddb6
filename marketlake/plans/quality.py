"""Job of the data-quality suite on the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.quality import evaluate_rules, log_summary
from marketlake.plans.common import curated_rows
from marketlake.plans.curated import CURATED_SQL_CTES


def quality_results(curated: DataFrame) -> DataFrame:
    """Evaluate the three rules, log the JSON summary, and return the result rows.

    The result is three rows; it is gathered once for the log and served from that copy.
    """
    result = evaluate_rules(curated)
    rows = result.collect()
    log_summary([r.asDict() for r in rows])
    return curated.sparkSession.createDataFrame(rows, result.schema)


def run_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curated-table expectations with per-rule counts and overall success."""
    return quality_results(curated_rows(spark, source_dir))


# Reference SQL (DuckDB dialect); ``curated`` is the literal-join curated table.

RUN_QUALITY_SUITE_SQL = (
    CURATED_SQL_CTES
    + """, c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE monthly_revenue IS NULL OR isnan(monthly_revenue)) AS m1,
    count(*) FILTER (WHERE review_score_avg IS NULL OR isnan(review_score_avg)) AS m2,
    count(*) FILTER (WHERE NOT (review_score_avg IS NULL OR isnan(review_score_avg))
      AND NOT (review_score_avg BETWEEN 0 AND 5)) AS b2,
    count(*) FILTER (WHERE customer_id IS NULL) AS m3
  FROM curated
),
r AS (
  SELECT 'not_null' AS rule, 'monthly_revenue' AS column_name, n AS element_count, m1 AS missing_count,
    m1 AS unexpected_count, CASE WHEN n > 0 THEN 100.0 * m1 / n ELSE 0.0 END AS unexpected_percent,
    m1 = 0 AS success FROM c
  UNION ALL
  SELECT 'between', 'review_score_avg', n, m2, b2,
    CASE WHEN n - m2 > 0 THEN 100.0 * b2 / (n - m2) ELSE 0.0 END, b2 = 0 FROM c
  UNION ALL
  SELECT 'not_null', 'customer_id', n, m3, m3, CASE WHEN n > 0 THEN 100.0 * m3 / n ELSE 0.0 END,
    m3 = 0 FROM c
)
SELECT *, bool_and(success) OVER () AS suite_success FROM r"""
)
