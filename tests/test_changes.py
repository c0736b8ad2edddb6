"""Differences between two builds of the curated table."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlake.operators.changes import curated_changes
from marketlake.operators.enrich import curate
from marketlake.schemas import CURATED_KEYS, CURATED_SCHEMA
from tables import hand_tables


def build(spark, rows: dict):
    """A build with one row per product id, all other keys null."""
    at = CURATED_KEYS.index("product_id")
    keys = {p: tuple(p if i == at else None for i in range(len(CURATED_KEYS))) for p in rows}
    return spark.createDataFrame([keys[p] + measures for p, measures in rows.items()], CURATED_SCHEMA)


def found(changes) -> dict:
    return {r.product_id: (r.change, r.revenue_before, r.revenue_after) for r in changes.collect()}


def test_kinds_of_change(spark):
    earlier = {
        "same": (1.0, None, 3.0, 4.0),
        "rounded": (1e9, 2.0, 3.0, 4.0),
        "gone": (5.0, 2.0, 3.0, 4.0),
        "revenue": (1.0, 2.0, 3.0, 4.0),
        "days": (1.0, None, 3.0, 4.0),
        None: (0.0, 2.0, 3.0, 4.0),
    }
    later = {
        "same": (1.0, None, 3.0, 4.0),
        "rounded": (1e9 + 0.5, 2.0, 3.0, 4.0),
        "new": (None, 2.0, 3.0, 4.0),
        "revenue": (1.1, 2.0, 3.0, 4.0),
        "days": (1.0, 2.0, 3.0, 4.0),
        None: (0.0, 2.0, 3.0, 5.0),
    }
    assert found(curated_changes(build(spark, earlier), build(spark, later))) == {
        "gone": ("removed", 5.0, None),
        "new": ("added", None, None),
        "revenue": ("changed", 1.0, 1.1),
        "days": ("changed", 1.0, 1.0),
        None: ("changed", 0.0, 0.0),
    }


def test_revenues_add_up_to_the_months_change(spark):
    tables = hand_tables(spark)
    later = curate(tables)
    earlier = curate({**tables, "shop_orders": tables["shop_orders"].where("order_id <> 'o1'")})
    assert curated_changes(later, later).count() == 0
    changes = curated_changes(earlier, later)

    def by_month(df, amount):
        return {tuple(r)[:2]: r[2] for r in df.groupBy("order_year", "order_month").agg(F.sum(amount)).collect()}

    moved = by_month(changes, F.coalesce("revenue_after", F.lit(0.0)) - F.coalesce("revenue_before", F.lit(0.0)))
    before, after = by_month(earlier, F.col("monthly_revenue")), by_month(later, F.col("monthly_revenue"))
    for month in before.keys() | after.keys():
        assert abs((after.get(month) or 0) - (before.get(month) or 0) - (moved.get(month) or 0)) < 1e-6
