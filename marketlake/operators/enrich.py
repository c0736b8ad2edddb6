"""Joining the cleaned tables into order rows, and the curated aggregate over them.

The enriched row set starts from every order row and left-joins, in turn, its customer,
its item lines, its payments and its reviews, then each line's product, seller and English
category. Keys match exactly and a null key matches only a null key. Because items,
payments and reviews all join on the order id, an order yields
``max(1, lines) * max(1, payments) * max(1, reviews)`` rows, and the curated sums and means
are weighted by that fan-out on purpose: that is the defined meaning of the measures.

Layout for scale:

* The product, seller and category lookups are joined to the item lines before the lines
  meet their orders. The lookup keys are declared non-null, so an order without lines
  (null product and seller) can match no lookup row either way, and the item-less orders
  never enter those joins (no pile of null keys in one shuffle partition).
* :func:`curate` never materialises the fan-out. Payments collapse to a count per order
  and reviews to a count and a score sum per order (partial aggregation before the
  shuffle), and each line carries the weight ``payments * reviews``. Sums and means are
  linear, so the weighted aggregate equals the aggregate of the fanned-out rows while the
  shuffled volume stays proportional to the item lines.
* :func:`curate` joins the customers last. The joined rows are then dealt out by customer,
  which is one of the aggregate's keys, so the aggregate needs no shuffle of its own and the
  customers' names and places are never shuffled once per line.
* The seller lookup contributes no column, only multiplicity: when one aggregate over the
  (much smaller) sellers table shows its ids are unique and non-null, the join is an
  identity and is skipped, which saves a shuffle of every item line and takes the seller
  holding a tenth of all lines out of the join plan.
* Join strategies are left to the planner: a side whose size statistics fall under the
  broadcast threshold (the fixed category translation, and at small scale the other
  lookups) is broadcast, larger ones are shuffled, and adaptive execution re-plans from
  measured sizes and splits skewed partitions (such as a seller holding a tenth of all
  lines).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.coerce import number_or_zero, timestamp_or_null
from marketlake.functions.measures import delivery_days, order_month, order_year, total_order_value
from marketlake.operators.joins import key_is_unique, left_join, left_join_null_safe
from marketlake.schemas import CURATED_COLUMNS, CURATED_KEYS, NON_NULL_COLUMNS


def _lookup(left: DataFrame, right: DataFrame, key: str, right_table: str) -> DataFrame:
    """Left join to a table's key, with plain equality when that key is declared non-null."""
    return left_join(left, right, key, right_key_nullable=key not in NON_NULL_COLUMNS[right_table])

ENRICHED_COLUMNS: tuple[str, ...] = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "seller_id",
    "product_id",
    "product_category_name",
    "product_category_name_english",
    "price",
    "freight_value",
    "review_score",
    "total_order_value",
    "delivery_days",
    "order_year",
    "order_month",
)


def order_measures(orders: DataFrame) -> DataFrame:
    """One row per order row with its time measures.

    Reads only the columns it needs: the id, customer and two timestamps of each order.
    """
    o = orders.select(
        "order_id",
        "customer_id",
        timestamp_or_null("order_purchase_timestamp").alias("order_purchase_timestamp"),
        timestamp_or_null("order_delivered_customer_date").alias("order_delivered_customer_date"),
    )
    return o.select(
        "order_id",
        "customer_id",
        delivery_days().alias("delivery_days"),
        order_year().alias("order_year"),
        order_month().alias("order_month"),
    )


def with_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the identity and location of each row's customer."""
    c = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    return _lookup(rows, c, "customer_id", "customers")


def item_lines(
    items: DataFrame, products: DataFrame, sellers: DataFrame, translation: DataFrame
) -> DataFrame:
    """Item lines with cleaned money, the product's category and its English name."""
    lines = items.select(
        "order_id",
        "product_id",
        "seller_id",
        number_or_zero("price").alias("price"),
        number_or_zero("freight_value").alias("freight_value"),
    )
    p = products.select("product_id", "product_category_name")
    t = translation.select("product_category_name", "product_category_name_english")
    lines = _lookup(lines, p, "product_id", "products")
    if not key_is_unique(sellers, "seller_id"):
        # The seller join adds no column; it only matters when seller ids repeat (or are
        # null), in which case it multiplies the lines exactly as a relational join does.
        lines = left_join_null_safe(lines, sellers.select("seller_id"), "seller_id")
    return _lookup(lines, t, "product_category_name", "category_translation")


def orders_enriched(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The wide row set: one row per order x line x payment x review join result."""
    base = with_customers(order_measures(tables["shop_orders"]), tables["customers"])
    lines = item_lines(
        tables["order_items"], tables["products"], tables["sellers"], tables["category_translation"]
    )
    payments = tables["order_payments"].select("order_id")
    reviews = tables["order_reviews"].select(
        "order_id", number_or_zero("review_score").alias("review_score")
    )
    rows = _lookup(base, lines, "order_id", "order_items")
    rows = _lookup(rows, payments, "order_id", "order_payments")
    rows = _lookup(rows, reviews, "order_id", "order_reviews")
    rows = rows.withColumn("total_order_value", total_order_value())
    return rows.select(*ENRICHED_COLUMNS)


def payment_counts(payments: DataFrame) -> DataFrame:
    """Number of payment rows per order id (repeated rows count every time)."""
    return payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payment_rows"))


def review_totals(reviews: DataFrame) -> DataFrame:
    """Number of review rows and the sum of their cleaned scores per order id."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.sum(number_or_zero("review_score")).alias("review_score_sum"),
    )


def weighted_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per order x line with the fan-out weights of its payments and reviews.

    ``weight`` is how many enriched rows the line stands for; ``score_sum`` and
    ``score_count`` are the line's total and count of non-null review scores over them.
    """
    base = order_measures(tables["shop_orders"])
    base = _lookup(base, payment_counts(tables["order_payments"]), "order_id", "order_payments")
    base = _lookup(base, review_totals(tables["order_reviews"]), "order_id", "order_reviews")
    pays = F.coalesce(F.col("payment_rows"), F.lit(1)).cast("double")
    base = base.select(
        "order_id",
        "customer_id",
        "delivery_days",
        "order_year",
        "order_month",
        (pays * F.coalesce(F.col("review_rows"), F.lit(1)).cast("double")).alias("weight"),
        (pays * F.coalesce(F.col("review_score_sum"), F.lit(0.0))).alias("score_sum"),
        (pays * F.coalesce(F.col("review_rows"), F.lit(0)).cast("double")).alias("score_count"),
    )
    lines = item_lines(
        tables["order_items"], tables["products"], tables["sellers"], tables["category_translation"]
    ).select(
        "order_id",
        "seller_id",
        "product_id",
        "product_category_name_english",
        total_order_value().alias("total_order_value"),
    )
    return with_customers(_lookup(base, lines, "order_id", "order_items"), tables["customers"])


def curate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The curated table: one row per combination of the nine keys, null keys included.

    ``monthly_revenue`` sums the enriched rows' order value, ``avg_delivery_days`` averages
    their delivery days, ``review_score_avg`` averages their non-null review scores (0 when
    there is none) and ``customer_lifetime_value`` repeats the revenue (it is not
    cumulative). No status filter applies: cancelled and unavailable orders count.
    """
    rows = weighted_lines(tables)
    weight = F.col("weight")
    agg = rows.groupBy(*CURATED_KEYS).agg(
        F.sum(weight * F.coalesce(F.col("total_order_value"), F.lit(0.0))).alias("revenue_sum"),
        F.sum(weight * F.col("delivery_days")).alias("delivery_sum"),
        F.sum(weight).alias("weight_sum"),
        F.sum("score_sum").alias("score_sum"),
        F.sum("score_count").alias("score_count"),
    )
    curated = agg.select(
        *CURATED_KEYS,
        F.coalesce(F.col("revenue_sum"), F.lit(0.0)).alias("monthly_revenue"),
        F.coalesce(F.col("delivery_sum") / F.col("weight_sum"), F.lit(0.0)).alias("avg_delivery_days"),
        F.when(F.col("score_count") > 0, F.col("score_sum") / F.col("score_count"))
        .otherwise(F.lit(0.0))
        .alias("review_score_avg"),
    ).withColumn("customer_lifetime_value", F.col("monthly_revenue"))
    return curated.select(*CURATED_COLUMNS)


def curate_enriched(enriched: DataFrame) -> DataFrame:
    """The curated aggregate computed directly over already fanned-out enriched rows."""
    agg = enriched.groupBy(*CURATED_KEYS).agg(
        F.sum("total_order_value").alias("monthly_revenue"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg("review_score").alias("review_score_avg"),
    )
    return agg.select(
        *CURATED_KEYS,
        F.coalesce(F.col("monthly_revenue"), F.lit(0.0)).alias("monthly_revenue"),
        F.coalesce(F.col("avg_delivery_days"), F.lit(0.0)).alias("avg_delivery_days"),
        F.coalesce(F.col("review_score_avg"), F.lit(0.0)).alias("review_score_avg"),
        F.coalesce(F.col("monthly_revenue"), F.lit(0.0)).alias("customer_lifetime_value"),
    )


__all__ = [
    "ENRICHED_COLUMNS",
    "curate",
    "curate_enriched",
    "item_lines",
    "order_measures",
    "orders_enriched",
    "payment_counts",
    "review_totals",
    "weighted_lines",
    "with_customers",
]
