"""Star schema over the curated table, its key audit and the warehouse reports.

The fact table has one row per curated row. Its ``order_id`` is a synthetic, positional id
(``order_<n>`` with ``n`` the row's 0-based position in nine-key order, nulls last), not
the shop's order id: curated rows are (month, customer, seller, product) groups, so the
reports' "orders" are curated groups. Declared keys are audited, never enforced: an order
without item lines gives a null product and seller, and those rows are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.operators.ranking import ordered_positions
from marketlake.schemas import CURATED_KEYS, FACT_COLUMNS, WAREHOUSE_KEYS

_DESCRIPTIVE = (
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "seller_id",
    "product_id",
    "product_category_name_english",
)

# Each fact measure and the columns it may be taken from, first present one wins; when
# none is present the measure is 0. A null in a present column becomes 0 and never falls
# through to the next column (the fallback is by column, not by value).
_MEASURE_SOURCES: dict[str, tuple[str, ...]] = {
    "total_order_value": ("total_order_value", "monthly_revenue"),
    "delivery_days": ("delivery_days", "avg_delivery_days"),
    "review_score_avg": ("review_score_avg",),
    "monthly_revenue": ("monthly_revenue",),
    "customer_lifetime_value": ("customer_lifetime_value", "monthly_revenue"),
}


def key_order(keys: Sequence[str] = CURATED_KEYS):
    """Ascending sort expressions with nulls last (text compares by code point)."""
    return [F.asc_nulls_last(k) for k in keys]


def conform_fact_columns(curated: DataFrame) -> DataFrame:
    """The fact columns, conformed from whatever the input carries.

    ``order_id`` is kept only if present. Absent descriptive columns become null text;
    measures come from the first present source column, coerced to double with null as 0.
    """
    present = set(curated.columns)
    cols = [F.col("order_id")] if "order_id" in present else []
    for c in _DESCRIPTIVE:
        cols.append(F.col(c) if c in present else F.lit(None).cast("string").alias(c))
    for measure, sources in _MEASURE_SOURCES.items():
        src = next((s for s in sources if s in present), None)
        value = F.lit(0.0) if src is None else F.coalesce(F.col(src).try_cast("double"), F.lit(0.0))
        cols.append(value.alias(measure))
    for c in ("order_year", "order_month"):
        cols.append(F.col(c).cast("int").alias(c) if c in present else F.lit(0).alias(c))
    return curated.select(*cols)


def fact_rows(curated: DataFrame) -> DataFrame:
    """Fact rows without the surrogate id: what every report reads.

    Reports never look at the positional id, so they skip the sort that numbering needs.
    """
    return conform_fact_columns(curated.drop("order_id"))


def fact_orders(curated: DataFrame) -> DataFrame:
    """The fifteen-column fact table with the positional surrogate ``order_id``.

    Positions come from a range-partitioned sort on the nine keys (see
    :mod:`marketlake.operators.ranking`), so numbering is exact and stable without a
    single-task window. An input that already carries ``order_id`` keeps it.
    """
    if "order_id" in curated.columns:
        return conform_fact_columns(curated).select(*FACT_COLUMNS)
    keyed = curated.select(*CURATED_KEYS, *[c for c in curated.columns if c not in CURATED_KEYS])
    numbered = ordered_positions(keyed, key_order(), position_col="__position")
    ids = numbered.withColumn(
        "order_id", F.concat(F.lit("order_"), F.col("__position").cast("string"))
    )
    return conform_fact_columns(ids).select(*FACT_COLUMNS)


def dim_customers(curated: DataFrame) -> DataFrame:
    """Distinct (customer id, person, city, state) combinations; nulls are values."""
    return curated.select("customer_id", "customer_unique_id", "customer_city", "customer_state").distinct()


def dim_products(curated: DataFrame) -> DataFrame:
    """Distinct (product, English category) pairs; nulls are values."""
    return curated.select("product_id", "product_category_name_english").distinct()


def dim_sellers(curated: DataFrame) -> DataFrame:
    """Distinct seller ids, null included."""
    return curated.select("seller_id").distinct()


def dim_dates(curated: DataFrame) -> DataFrame:
    """Distinct observed (year, month) pairs, (0, 0) included; gaps are not filled."""
    return curated.select(
        F.col("order_year").cast("int").alias("order_year"),
        F.col("order_month").cast("int").alias("order_month"),
    ).distinct()


def star_schema(curated: DataFrame) -> dict[str, DataFrame]:
    """The fact table and four dimensions, by warehouse table name."""
    return {
        "fact_orders": fact_orders(curated),
        "dim_customers": dim_customers(curated),
        "dim_products": dim_products(curated),
        "dim_sellers": dim_sellers(curated),
        "dim_dates": dim_dates(curated),
    }


def key_audit(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """One row: row count, rows with a null key column, and repeated non-null keys.

    ``repeated_key_rows`` is the number of rows without null keys minus the number of
    distinct keys among them. Counting per key first keeps a hot key to one partial
    aggregate per task.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    summary = per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("__rows"))), F.lit(0)).alias("null_key_rows"),
        F.coalesce(F.sum(F.when(~any_null, F.col("__rows") - 1)), F.lit(0)).alias("repeated_key_rows"),
    )
    return summary.select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast("long"),
        F.col("null_key_rows").cast("long"),
        F.col("repeated_key_rows").cast("long"),
        ((F.col("null_key_rows") == 0) & (F.col("repeated_key_rows") == 0)).alias("valid"),
    )


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Audit the declared key of each warehouse table given, one row per table."""
    parts = [key_audit(df, WAREHOUSE_KEYS[name], name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# Reports over fact rows.


def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Total revenue per purchase (year, month), oldest first; (0, 0) holds unknown times."""
    return (
        fact.groupBy("order_year", "order_month")
        .agg(F.sum("monthly_revenue").alias("revenue"))
        .orderBy(*key_order(("order_year", "order_month")))
    )


def top_categories(fact: DataFrame) -> DataFrame:
    """Fact rows per English category (null included), largest first, no limit."""
    return (
        fact.groupBy("product_category_name_english")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), F.asc_nulls_last("product_category_name_english"))
    )


def repeat_customers(fact: DataFrame) -> DataFrame:
    """Persons (null included) with more than one fact row, largest first."""
    return (
        fact.groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") > 1)
        .orderBy(F.desc("orders"), F.asc_nulls_last("customer_unique_id"))
    )


def seller_performance(fact: DataFrame) -> DataFrame:
    """Total revenue per seller (null included), largest first."""
    return (
        fact.groupBy("seller_id")
        .agg(F.sum("monthly_revenue").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc_nulls_last("seller_id"))
    )


def delivery_by_month(fact: DataFrame) -> DataFrame:
    """Plain mean of fact delivery days per (year, month), oldest first."""
    return (
        fact.groupBy("order_year", "order_month")
        .agg(F.avg("delivery_days").alias("avg_delivery_days"))
        .orderBy(*key_order(("order_year", "order_month")))
    )


def top_sellers_by_revenue(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest revenue, ranked 1..k (ties by seller id, null last).

    The per-seller totals are partially aggregated; the top ``k`` is a distributed
    take-ordered, so only ``k`` rows per task ever move.
    """
    order = [F.desc("revenue"), F.asc_nulls_last("seller_id")]
    top = (
        fact.groupBy("seller_id")
        .agg(F.sum("monthly_revenue").alias("revenue"))
        .orderBy(*order)
        .limit(k)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "seller_id", "revenue")


def seller_delivery_ranking(fact: DataFrame) -> DataFrame:
    """Per seller: fact rows, revenue and mean delivery days, ranked fastest first.

    Rows without a seller (orders without item lines) are left out. Rank 1 has the lowest
    mean delivery days; ties go to the smaller seller id. Sellers grow with the data, so
    the ranking uses distributed positions instead of a single-task window.
    """
    per_seller = (
        fact.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("monthly_revenue").alias("revenue"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
    )
    ranked = ordered_positions(
        per_seller, [F.asc("avg_delivery_days"), F.asc("seller_id")], position_col="__position"
    )
    return ranked.select(
        (F.col("__position") + 1).cast("int").alias("rank"), "seller_id", "orders", "revenue", "avg_delivery_days"
    )
