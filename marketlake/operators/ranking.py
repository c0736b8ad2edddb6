"""Exact positions and quantiles over sorted data without single-task windows.

A window ``row_number() OVER (PARTITION BY g ORDER BY v)`` sorts each group inside one
task, so a group holding a third of the rows (one busy region, say) becomes one huge
task, and an unpartitioned window sends everything to a single task. Instead:

1. ``orderBy`` range-partitions and sorts the rows across all tasks, splitting a large
   group over many partitions (a tie-break column keeps equal values splittable).
2. The sorted result is checkpointed to the shared checkpoint folder, which fixes
   partition boundaries: range bounds come from sampling, and a recomputation could
   otherwise place rows differently.
3. Each partition's run of each group is summarised (row count and first row id), giving
   a table bounded by ``partitions + groups`` rows; running sums over it are the offsets.
4. Running sums over the summary are the offsets. They are saved as a short table, which the
   planner joins back by its real size; a row's position is its run offset plus its index
   inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.joins import left_join_null_safe
from marketlake.session import materialize, reliable_checkpoint

_PART = "__part"
_ROW = "__row_id"


def ordered_positions(
    df: DataFrame,
    order_by: Sequence[Column],
    group_cols: Sequence[str] = (),
    position_col: str = "position",
    group_rows_col: str | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group in the given order.

    ``order_by`` should make the order total (or ties be irrelevant) for positions to be
    reproducible. With no ``group_cols`` the position is global. If ``group_rows_col`` is
    given, the group's row count is added under that name.
    """
    groups = list(group_cols)
    sort_exprs = [F.asc_nulls_last(g) for g in groups] + list(order_by)
    ordered = reliable_checkpoint(df.orderBy(*sort_exprs))
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_ROW),
    )
    runs = tagged.groupBy(_PART, *groups).agg(
        F.count(F.lit(1)).alias("__run_rows"), F.min(_ROW).alias("__first_row")
    )
    by_part = Window.partitionBy(*groups).orderBy(_PART)
    offsets = runs.select(
        _PART,
        *groups,
        "__first_row",
        F.coalesce(
            F.sum("__run_rows").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
        F.sum("__run_rows").over(Window.partitionBy(*groups)).alias("__group_rows"),
    )
    offsets = materialize(offsets, "run-offsets")
    joined = left_join_null_safe(tagged, offsets, [_PART, *groups])
    result = joined.withColumn(
        position_col, (F.col("__offset") + F.col(_ROW) - F.col("__first_row")).cast("long")
    )
    if group_rows_col:
        result = result.withColumnRenamed("__group_rows", group_rows_col)
    return result.drop(_PART, _ROW, "__first_row", "__offset", "__group_rows")


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: dict[str, float],
    group_cols: Sequence[str] = (),
    count_col: str | None = None,
) -> DataFrame:
    """Exact quantiles of the non-null values per group, interpolated at ``n*p + 0.5``.

    For each name and probability in ``probs`` the result has a column: with the values
    sorted as x1..xn, the position ``h = n*p + 0.5`` is clamped to ``[1, n]`` and the
    quantile is interpolated linearly between x at floor(h) and x at ceil(h). For p = 0.5
    that is the usual median (the mean of the two middle values for even n). The result
    also has ``n``, the group's number of non-null values.

    Only each group's distinct values are sorted, with the number of their rows. If the caller
    has counted them already, ``count_col`` names that number.
    """
    groups = list(group_cols)
    rows = F.sum(count_col) if count_col else F.count(F.lit(1))
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*groups, value_col).agg(rows.alias("__rows"))
    ordered = reliable_checkpoint(counts.orderBy(*[F.asc_nulls_last(g) for g in groups], F.asc(value_col)))
    tagged = ordered.withColumn(_PART, F.spark_partition_id())
    parts = tagged.groupBy(_PART, *groups).agg(F.sum("__rows").alias("__part_rows"))
    by_part = Window.partitionBy(*groups).orderBy(_PART)
    offsets = parts.select(
        _PART,
        *groups,
        F.coalesce(
            F.sum("__part_rows").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__before"),
        F.sum("__part_rows").over(Window.partitionBy(*groups)).alias("__n"),
    )
    joined = left_join_null_safe(tagged, materialize(offsets, "part-offsets"), [_PART, *groups])
    # A value fills the positions from ``last - rows + 1`` to ``last``.
    last = F.col("__before") + F.sum("__rows").over(Window.partitionBy(_PART, *groups).orderBy(value_col))
    placed = joined.withColumn("__last", last)
    n = F.col("__n")
    aggs = [F.max(n).alias("n")]
    for name, p in probs.items():
        h = F.least(F.greatest(n * F.lit(p) + F.lit(0.5), F.lit(1.0)), n.cast("double"))
        low, share = F.floor(h), h - F.floor(h)
        here = [(F.col("__last") >= at) & (F.col("__last") - F.col("__rows") < at) for at in (low, low + 1)]
        weight = F.when(here[0], 1 - share).otherwise(0.0) + F.when(here[1], share).otherwise(0.0)
        aggs.append(F.sum(F.when(weight > 0, F.col(value_col) * weight)).alias(name))
    return placed.groupBy(*groups).agg(*aggs)
