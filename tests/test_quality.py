"""The three curated-table expectations."""

from __future__ import annotations

from marketlake.operators.quality import evaluate_rules
from marketlake.plans.common import curated_rows
from marketlake.plans.quality import RUN_QUALITY_SUITE_SQL, quality_results
from marketlake.schemas import CURATED_SCHEMA
from support import assert_same_rows, duck_rows


def _row(cid, revenue, score):
    return (2018, 1, cid, "u", "x", "QA", "s", "p", "c", revenue, 1.0, score, revenue)


def test_rule_counts(spark):
    df = spark.createDataFrame(
        [_row("c1", 1.0, 4.0), _row(None, None, 9.0), _row("c3", float("nan"), None), _row("c4", 2.0, -1.0)],
        CURATED_SCHEMA,
    )
    got = {(r["rule"], r["column_name"]): r for r in evaluate_rules(df).collect()}
    rev = got[("not_null", "monthly_revenue")]
    assert (rev["element_count"], rev["missing_count"], rev["unexpected_count"], rev["unexpected_percent"]) == (4, 2, 2, 50.0)
    score = got[("between", "review_score_avg")]
    assert (score["missing_count"], score["unexpected_count"]) == (1, 2)
    assert abs(score["unexpected_percent"] - 200.0 / 3) < 1e-9
    cid = got[("not_null", "customer_id")]
    assert (cid["unexpected_count"], cid["success"]) == (1, False)
    assert {r["suite_success"] for r in got.values()} == {False}


def test_empty_table_passes(spark):
    rows = evaluate_rules(spark.createDataFrame([], CURATED_SCHEMA)).collect()
    assert all(r["success"] and r["suite_success"] and r["unexpected_percent"] == 0.0 for r in rows)


def test_suite_matches_sql(spark, small_dir):
    assert_same_rows(quality_results(curated_rows(spark, small_dir)), duck_rows(RUN_QUALITY_SUITE_SQL, small_dir))
