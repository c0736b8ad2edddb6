"""Join helpers: null-safe left joins and a check that lets a join be skipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_null_safe(left: DataFrame, right: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Left outer join on same-named key columns where a null key matches a null key.

    The left key columns are kept; unmatched left rows stay once with nulls on the right.
    Repeated keys on either side multiply rows, as in any relational join.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__right_{k}")
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__right_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, "left")
    return joined.drop(*[f"__right_{k}" for k in keys])


def left_join(
    left: DataFrame, right: DataFrame, key: str, right_key_nullable: bool = True
) -> DataFrame:
    """Left outer join on one same-named key where a null key matches only a null key.

    When the right-hand key can never be null (declared so by its table), a null left key
    has no partner under either rule, so plain equality gives the same rows; it is used
    then, which lets the join reuse a hash partitioning on the key (for instance the one
    an aggregation by that key already produced) instead of shuffling again.
    """
    if right_key_nullable:
        return left_join_null_safe(left, right, key)
    return left.join(right, key, "left")


def key_is_unique(df: DataFrame, key: str) -> bool:
    """True when ``key`` is never null and never repeated in ``df`` (one aggregate job).

    A left join to such a table, using none of its other columns, can neither drop nor
    repeat a left row, so callers may skip it.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    bad = per_key.where(F.col(key).isNull() | (F.col("__n") > 1))
    return bad.limit(1).count() == 0
