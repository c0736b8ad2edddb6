"""What differs between two builds of the curated table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.schemas import CURATED_KEYS, CURATED_MEASURES


def differs(measure: str, tolerance: float) -> Column:
    """Whether a measure changed by more than rounding; null differs from any number."""
    before, after = F.col(f"before.{measure}"), F.col(f"after.{measure}")
    apart = F.abs(before - after) > tolerance * F.greatest(F.abs(before), F.abs(after))
    return F.coalesce(apart, before.isNull() != after.isNull())


def curated_changes(earlier: DataFrame, later: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rows that are ``added``, ``removed`` or ``changed`` in the later build, with both revenues.

    Rows belong together if all nine keys are equal, null equal to null. Both builds go through
    one aggregation by these keys, which matches nulls and needs no join. A measure that differs by
    no more than ``tolerance`` of its size is unchanged.
    """
    measures = F.struct(*CURATED_MEASURES)
    both = earlier.select(*CURATED_KEYS, measures.alias("before")).unionByName(
        later.select(*CURATED_KEYS, measures.alias("after")), allowMissingColumns=True
    )
    matched = both.groupBy(*CURATED_KEYS).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    any_differs = reduce(Column.__or__, [differs(m, tolerance) for m in CURATED_MEASURES])
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .when(any_differs, "changed")
    )
    return matched.select(
        *CURATED_KEYS,
        change.alias("change"),
        F.col("before.monthly_revenue").alias("revenue_before"),
        F.col("after.monthly_revenue").alias("revenue_after"),
    ).where("change is not null")
