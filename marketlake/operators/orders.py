"""Order-level reports: money per order, rejected values, retention and late arrivals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.coerce import (
    is_missing_text,
    number_or_null,
    number_or_zero,
    timestamp_or_null,
    whole_number_or_null,
)
from marketlake.functions.measures import order_month, order_year, total_order_value
from marketlake.operators.cleaning import ORDER_TIMESTAMPS
from marketlake.operators.enrich import weighted_lines
from marketlake.session import materialize

# Per table: the columns that name a row, and the rule that reads each converted column.
CONVERTED = {
    "shop_orders": (("order_id",), dict.fromkeys(ORDER_TIMESTAMPS, timestamp_or_null)),
    "customers": (("customer_id",), {"customer_zip_code_prefix": whole_number_or_null}),
    "order_items": (
        ("order_id", "order_item_id"),
        {"price": number_or_null, "freight_value": number_or_null},
    ),
    "order_payments": (("order_id", "payment_sequential"), {"payment_value": number_or_null}),
    "order_reviews": (
        ("review_id", "order_id"),
        {
            "review_score": number_or_null,
            "review_creation_date": timestamp_or_null,
            "review_answer_timestamp": timestamp_or_null,
        },
    ),
}


def rejected_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every value that is present but that cleaning can't read, once per row and column.

    Cleaning turns such values into 0 or null. Returns ``table_name``, ``row_key`` (the row's
    key values joined by ``/``), ``column_name`` and the ``value`` as stored. Each table is read
    once, whatever its number of columns.
    """
    found = None
    for name, (keys, rules) in CONVERTED.items():
        values = F.array(
            *[
                F.when(
                    ~is_missing_text(column) & rule(column).isNull(),
                    F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value")),
                )
                for column, rule in rules.items()
            ]
        )
        rows = tables[name].select(
            F.lit(name).alias("table_name"),
            F.concat_ws("/", *[F.col(k).cast("string") for k in keys]).alias("row_key"),
            F.inline(F.filter(values, lambda x: x.isNotNull())),
        )
        found = rows if found is None else found.unionByName(rows)
    return found.distinct()


def order_money(tables: Mapping[str, DataFrame]) -> DataFrame:
    """What each order's lines cost, what was paid, and the revenue that reports give it.

    Copies of a line or payment count once in ``lines_total`` and ``paid_total``.
    ``reported_revenue`` counts each line once per payment and review of its order, as the
    curated table does; it comes from line weights, so those rows are never built.
    """
    none = F.lit(0.0)
    lines = (
        tables["order_items"]
        .select("order_id", "order_item_id", number_or_zero("price").alias("price"),
                number_or_zero("freight_value").alias("freight_value"))
        .dropDuplicates(["order_id", "order_item_id"])
        .select("order_id", total_order_value().alias("line"), none.alias("paid"), none.alias("reported"))
    )
    payments = (
        tables["order_payments"]
        .select("order_id", "payment_sequential", number_or_zero("payment_value").alias("paid"))
        .dropDuplicates(["order_id", "payment_sequential"])
        .select("order_id", none.alias("line"), "paid", none.alias("reported"))
    )
    reported = F.col("weight") * F.coalesce("total_order_value", none)
    revenue = weighted_lines(tables).select(
        "order_id", none.alias("line"), none.alias("paid"), reported.alias("reported")
    )
    return (
        lines.unionByName(payments)
        .unionByName(revenue)
        .groupBy("order_id")
        .agg(
            F.sum("line").alias("lines_total"),
            F.sum("paid").alias("paid_total"),
            F.sum("reported").alias("reported_revenue"),
        )
    )


def retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many persons of each first-purchase month order again in each later month.

    Orders without a customer row or a purchase time are left out. A person is reduced to the
    set of months in which they ordered, so a very busy one is a short row.
    """
    bought = timestamp_or_null("order_purchase_timestamp")
    months = orders.select("customer_id", (F.year(bought) * 12 + F.month(bought) - 1).alias("month"))
    persons = (
        months.where("month is not null")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.collect_set("month").alias("months"))
        .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    )
    counted = persons.groupBy("cohort", "month").agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers")))
    return counted.withColumn("cohort_size", size.over(Window.partitionBy("cohort"))).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_later"),
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def late_arrivals(arrivals: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase month, its arrivals and those that came after one of a later month.

    Such late rows show which months a refresh must touch. Arrivals of orders that are unknown
    or have no purchase time form the month (0, 0), which is never late and makes none late.
    Only each month's first arrival matters to the others: one short row per month.
    """
    bought = timestamp_or_null("order_purchase_timestamp")
    month_of = orders.groupBy("order_id").agg(F.min(bought).alias("bought"))
    dated = arrivals.select("order_id", timestamp_or_null("arrived_at").alias("arrived_at"))
    dated = dated.join(month_of, "order_id", "left").select(
        order_year("bought").alias("order_year"), order_month("bought").alias("order_month"), "arrived_at"
    )
    # An arrival time is on the full hour: counts per month and hour are all that is needed.
    counted = dated.groupBy("order_year", "order_month", "arrived_at").agg(F.count("*").alias("n"))
    counted = materialize(counted, "arrivals-by-month")
    months = counted.where("order_year > 0").groupBy("order_year", "order_month")
    later = Window.orderBy(F.desc("order_year"), F.desc("order_month")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first = months.agg(F.min("arrived_at").alias("first")).select(
        "order_year", "order_month", F.min("first").over(later).alias("first_later")
    )
    late: Column = F.when(F.col("arrived_at") > F.col("first_later"), F.col("n")).otherwise(0)
    return (
        counted.join(materialize(first, "first-arrivals"), ["order_year", "order_month"], "left")
        .groupBy("order_year", "order_month")
        .agg(F.sum("n").alias("rows"), F.sum(late).alias("late_rows"))
    )
