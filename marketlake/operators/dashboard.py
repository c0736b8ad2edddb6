"""The analytics page's data: filters, headline figures and the tables behind its charts.

Everything here reads curated rows. Filters are IN-lists applied only when non-empty, so
they reach the Parquet scan as pushed predicates when the input is a lake read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.ranking import exact_quantiles
from marketlake.session import materialize



def filter_curated(
    curated: DataFrame, states: Sequence[str] = (), categories: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose state and English category are in the given lists.

    An empty list means no filter on that column; a non-empty list keeps exact matches
    only (case and spaces count, a null never matches). Both filters apply together.
    """
    out = curated
    if states:
        out = out.where(F.col("customer_state").isin(list(states)))
    if categories:
        out = out.where(F.col("product_category_name_english").isin(list(categories)))
    return out


def filter_options(curated: DataFrame) -> DataFrame:
    """Sorted distinct non-null states and English categories, as (field, value) rows."""
    fields = ("customer_state", "product_category_name_english")
    pairs = curated.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
        ).alias("opt")
    ).select("opt.field", "opt.value")
    return pairs.where(F.col("value").isNotNull()).distinct().orderBy("field", "value")


def kpis(curated: DataFrame) -> DataFrame:
    """One row: total revenue (0 when empty), mean of curated delivery means, accounts.

    ``customers`` counts distinct non-null customer ids (accounts, not persons). The
    figures are rolled up per customer id first (combined map-side, one compact shuffle),
    then once more overall; a distinct count mixed with sums would instead duplicate every
    row before shuffling.
    """
    per_customer = curated.groupBy("customer_id").agg(
        F.sum("monthly_revenue").alias("__revenue"),
        F.sum("avg_delivery_days").alias("__delivery"),
        F.count("avg_delivery_days").alias("__rows"),
    )
    return per_customer.agg(
        F.coalesce(F.sum("__revenue"), F.lit(0.0)).alias("revenue"),
        F.try_divide(F.sum("__delivery"), F.sum("__rows")).alias("avg_delivery_days"),
        F.count("customer_id").cast("long").alias("customers"),
    )


def revenue_trend(curated: DataFrame) -> DataFrame:
    """Revenue per (year, month), ordered, one series per year for the trend chart."""
    return (
        curated.groupBy("order_year", "order_month")
        .agg(F.sum("monthly_revenue").alias("monthly_revenue"))
        .orderBy(F.asc_nulls_last("order_year"), F.asc_nulls_last("order_month"))
    )


def orders_by_state(curated: DataFrame) -> DataFrame:
    """Curated rows per non-null customer state."""
    return (
        curated.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def revenue_by_state(curated: DataFrame) -> DataFrame:
    """Revenue summed per non-null customer state."""
    return (
        curated.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.sum("monthly_revenue").alias("revenue"))
    )


def delivery_box_by_state(curated: DataFrame) -> DataFrame:
    """Box-plot statistics of average delivery days per non-null state.

    Quartiles interpolate at position ``n*p + 0.5`` (clamped to ``[1, n]``); whiskers reach
    the furthest values within 1.5 IQR of the box; outliers are the values beyond them.
    All figures are exact and come from the number of rows per state and distinct value.
    """
    rows = curated.where(F.col("customer_state").isNotNull())
    counts = rows.groupBy("customer_state", "avg_delivery_days").agg(F.count(F.lit(1)).alias("rows"))
    counts = materialize(counts, "delivery-day-counts")
    quart = exact_quantiles(
        counts,
        "avg_delivery_days",
        {"q1": 0.25, "median": 0.5, "q3": 0.75},
        group_cols=["customer_state"],
        count_col="rows",
    )
    fences = quart.select(
        "customer_state",
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("__lo"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("__hi"),
    )
    # Saved, so the planner joins by the real size of this short table.
    fences = materialize(fences, "box-fences")
    x = F.col("avg_delivery_days")
    joined = counts.join(fences, "customer_state")
    # The lower whisker is the smallest value at or above the low fence, so a value lies
    # below the whisker exactly when it lies below the fence (likewise above): one pass.
    counted = joined.groupBy("customer_state").agg(
        F.min(F.when(x >= F.col("__lo"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("__hi"), x)).alias("upper_whisker"),
        F.sum(F.when((x < F.col("__lo")) | (x > F.col("__hi")), F.col("rows")).otherwise(0)).alias("outliers"),
    )
    stats = fences.join(counted, "customer_state")
    return stats.select(
        "customer_state",
        F.col("n").cast("long").alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("long").alias("outliers"),
    )


def revenue_cube(curated: DataFrame) -> DataFrame:
    """Revenue and distinct customers for every mix of month, state and category, with subtotals.

    A flag tells a part that is taken together from one whose value is null.
    """
    month = F.struct("order_year", "order_month").alias("month")
    rows = curated.select(
        month, "customer_state", "product_category_name_english", "monthly_revenue", "customer_id"
    )
    parts = {"months": "month", "states": "customer_state", "categories": "product_category_name_english"}
    return (
        rows.cube(*parts.values())
        .agg(
            *[(F.grouping(column) == 1).alias(f"all_{part}") for part, column in parts.items()],
            F.sum("monthly_revenue").alias("revenue"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select(
            *[f"all_{part}" for part in parts],
            "month.order_year",
            "month.order_month",
            "customer_state",
            "product_category_name_english",
            "revenue",
            "customers",
        )
    )


def approx_customers_by_state(curated: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct customer accounts per non-null state (HyperLogLog++ sketches).

    Sketches merge map-side, so memory per task is fixed whatever the table size.
    """
    return (
        curated.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.approx_count_distinct("customer_id", relative_error).cast("long").alias("customers"))
    )


def approx_delivery_quantiles_by_state(curated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of average delivery days per non-null state.

    Uses mergeable quantile sketches (rank error about ``n / accuracy``); ``n`` is exact.
    """
    qs = F.percentile_approx("avg_delivery_days", [0.25, 0.5, 0.75], accuracy)
    agg = (
        curated.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("__q"))
    )
    return agg.select(
        "customer_state",
        F.col("n").cast("long").alias("n"),
        F.col("__q")[0].alias("q1"),
        F.col("__q")[1].alias("median"),
        F.col("__q")[2].alias("q3"),
    )
