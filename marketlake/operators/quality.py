"""Data-quality expectations on the curated table, evaluated in one aggregate pass.

Three rules: ``monthly_revenue`` is never missing, ``review_score_avg`` lies in [0, 5]
(inclusive, missing values ignored) and ``customer_id`` is never missing. A failed rule is
reported, never raised.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

# (rule, column, kind, lower bound, upper bound) of each expectation, in report order.
CURATED_RULES: tuple[tuple[str, str, str, float | None, float | None], ...] = (
    ("not_null", "monthly_revenue", "double", None, None),
    ("between", "review_score_avg", "double", 0.0, 5.0),
    ("not_null", "customer_id", "string", None, None),
)


def _missing(col: str, kind: str):
    c = F.col(col)
    return (c.isNull() | F.isnan(c)) if kind == "double" else c.isNull()


def evaluate_rules(df: DataFrame, rules=CURATED_RULES) -> DataFrame:
    """One row per rule with element, missing and unexpected counts, percent and success.

    For ``not_null`` the unexpected values are the missing ones and the percent is over all
    rows; for ``between`` missing values are ignored and the percent is over present values
    (0 when there are none). ``suite_success`` is true only when every rule succeeds.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, (rule, col, kind, lo, hi) in enumerate(rules):
        missing = _missing(col, kind)
        aggs.append(F.count_if(missing).alias(f"__miss{i}"))
        if rule == "between":
            outside = ~missing & ~F.col(col).between(F.lit(lo), F.lit(hi))
            aggs.append(F.count_if(outside).alias(f"__bad{i}"))
    counts = df.agg(*aggs)
    n = F.col("__n")
    entries = []
    for i, (rule, col, _, _, _) in enumerate(rules):
        miss = F.col(f"__miss{i}")
        if rule == "between":
            bad = F.col(f"__bad{i}")
            base = n - miss
        else:
            bad = miss
            base = n
        pct = F.when(base > 0, F.lit(100.0) * bad / base).otherwise(F.lit(0.0))
        entries.append(
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(col).alias("column_name"),
                n.cast("long").alias("element_count"),
                miss.cast("long").alias("missing_count"),
                bad.cast("long").alias("unexpected_count"),
                pct.alias("unexpected_percent"),
                (bad == 0).alias("success"),
            )
        )
    rows = counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")
    # Three rows only: a window over all of them is trivially small.
    all_ok = F.bool_and("success").over(Window.partitionBy())
    return rows.withColumn("suite_success", all_ok)


def log_summary(rows: list[dict]) -> str:
    """Log the evaluated rules as one JSON document and return it."""
    summary = json.dumps(
        {"success": all(r["success"] for r in rows), "results": rows}, default=str, sort_keys=True
    )
    logger.info("curated quality suite: %s", summary)
    return summary
