"""What persons did over time: their addresses, the months they ordered in, what they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions.coerce import timestamp_or_null, whole_number_or_zero
from marketlake.session import materialize

# Sketches of 2^14 registers: a standard error below one percent.
SKETCH_SIZE = 14


def address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per unbroken run of a person's orders to the same postal prefix.

    ``valid_from`` is the run's first purchase time and ``valid_to`` the next run's, so an order
    matches the address with ``valid_from <= time < valid_to``. Orders without a purchase time,
    a customer row or a known prefix neither begin nor end a run.
    """
    zip_code = whole_number_or_zero("customer_zip_code_prefix").alias("customer_zip_code_prefix")
    homes = customers.select("customer_id", "customer_unique_id", zip_code, "customer_city", "customer_state")
    homes = homes.where("customer_zip_code_prefix <> 0").dropDuplicates(["customer_id"])
    bought = timestamp_or_null("order_purchase_timestamp").alias("bought")
    placed = orders.select("order_id", "customer_id", bought).where("bought is not null").dropDuplicates(["order_id"])
    in_time = Window.partitionBy("customer_unique_id").orderBy("bought", "order_id")
    before = F.lag("customer_zip_code_prefix").over(in_time)
    moved = F.when(before == F.col("customer_zip_code_prefix"), 0).otherwise(1)
    runs = (
        placed.join(homes, "customer_id")
        .withColumn("moved", moved)
        .withColumn("period", F.sum("moved").over(in_time).cast("int"))
    )
    first = F.min(F.struct("bought", "order_id", "customer_zip_code_prefix", "customer_city", "customer_state"))
    periods = runs.groupBy("customer_unique_id", "period").agg(first.alias("first"), F.count("*").alias("orders"))
    following = F.lead("first.bought").over(Window.partitionBy("customer_unique_id").orderBy("period"))
    return periods.select(
        "customer_unique_id",
        "period",
        "first.customer_zip_code_prefix",
        "first.customer_city",
        "first.customer_state",
        F.col("first.bought").alias("valid_from"),
        following.alias("valid_to"),
        "orders",
    )


def month_summaries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase month a mergeable sketch of the persons who ordered in it."""
    bought = timestamp_or_null("order_purchase_timestamp")
    placed = orders.select("customer_id", F.year(bought).alias("year"), F.month(bought).alias("month"))
    return (
        placed.where("year is not null")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("year", "month")
        .agg(F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("persons"))
    )


def store_month_summaries(summaries: DataFrame, path: str) -> None:
    """Write the months in ``summaries`` to the table at ``path`` and leave its others as they are."""
    (
        summaries.repartition("year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(path)
    )


def persons_in_any_period(spark: SparkSession, path: str) -> DataFrame:
    """How many different persons ordered in each span of months, from the stored sketches only.

    The table has one short row per month, so all spans together are few rows.
    """
    months = materialize(spark.read.parquet(path).withColumn("at", F.col("year") * 12 + F.col("month")), "months")
    first = months.select(F.col("year").alias("from_year"), F.col("month").alias("from_month"), F.col("at").alias("from_at"))
    last = months.select(F.col("year").alias("to_year"), F.col("month").alias("to_month"), F.col("at").alias("to_at"))
    spans = first.join(last, F.col("from_at") <= F.col("to_at"))
    within = F.col("at").between(F.col("from_at"), F.col("to_at"))
    return (
        spans.join(months.select("at", "persons"), within)
        .groupBy("from_year", "from_month", "to_year", "to_month")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("persons")).cast("double").alias("persons"))
    )


def bought_together(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """For each product the other products that its buyers bought, in any of their orders.

    A person counts once per pair. ``share`` relates them to all buyers of ``product_id``.
    """
    persons = orders.select("order_id", "customer_id").distinct().join(
        customers.select("customer_id", "customer_unique_id").distinct(), "customer_id"
    )
    bought = items.select("order_id", "product_id").distinct().join(persons, "order_id")
    bought = materialize(bought.select("customer_unique_id", "product_id").distinct(), "bought")
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    # Persons with one product have no pairs.
    several = bought.groupBy("customer_unique_id").agg(F.count("*").alias("products")).where("products > 1")
    several = materialize(bought.join(several, "customer_unique_id").drop("products"), "bought-several")
    other = several.withColumnRenamed("product_id", "other_product_id")
    pairs = (
        several.join(other, "customer_unique_id")
        .where("product_id <> other_product_id")
        .groupBy("product_id", "other_product_id")
        .agg(F.count("*").alias("persons"))
    )
    return pairs.join(buyers, "product_id").select(
        "product_id", "other_product_id", "persons", (F.col("persons") / F.col("buyers")).alias("share")
    )
