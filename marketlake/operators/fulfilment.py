"""How long orders stay undelivered: open orders over time, and delivery times with open ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.coerce import timestamp_or_null, trim_space
from marketlake.operators.joins import left_join
from marketlake.session import materialize

# Without a delivery time, orders of these states aren't waiting for one.
CLOSED = ("delivered", "canceled", "unavailable")


def waiting_times(orders: DataFrame) -> DataFrame:
    """``order_id``, ``customer_id``, ``bought`` and ``delivered`` (null if still open), once per order.

    Orders without a purchase time are left out, and closed ones without a delivery time.
    """
    closed = F.coalesce(F.lower(trim_space("order_status")).isin(*CLOSED), F.lit(False))
    return (
        orders.select(
            "order_id",
            "customer_id",
            timestamp_or_null("order_purchase_timestamp").alias("bought"),
            timestamp_or_null("order_delivered_customer_date").alias("delivered"),
            closed.alias("closed"),
        )
        .where("bought is not null and (delivered is not null or not closed)")
        .drop("closed")
        .dropDuplicates(["order_id"])
    )


def open_orders_by_seller(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each seller's number of undelivered orders from every time at which it changes.

    An order is open from its purchase up to its delivery and counts once for each seller with a
    line in it. Openings and deliveries are changes by one; their running sum is the number of
    open orders. It is taken within months first and then carried from month to month, so a
    busy seller's changes are spread over many tasks.
    """
    spans = waiting_times(orders).where("delivered is null or delivered > bought")
    sold = items.select("order_id", "seller_id").distinct().join(spans, "order_id")
    steps = F.array(
        F.struct(F.col("bought").alias("since"), F.lit(1).alias("step")),
        F.struct(F.col("delivered").alias("since"), F.lit(-1).alias("step")),
    )
    changes = (
        sold.select("seller_id", F.inline(steps))
        .where("since is not null")
        .groupBy("seller_id", "since")
        .agg(F.sum("step").alias("step"))
        .where("step <> 0")
        .withColumn("month", F.year("since") * 12 + F.month("since"))
    )
    changes = materialize(changes, "open-order-changes")
    earlier = Window.partitionBy("seller_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = changes.groupBy("seller_id", "month").agg(F.sum("step").alias("step"))
    carried = months.select("seller_id", "month", F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("carried"))
    so_far = F.sum("step").over(Window.partitionBy("seller_id", "month").orderBy("since"))
    return changes.join(carried, ["seller_id", "month"]).select(
        "seller_id", "since", (F.col("carried") + so_far).alias("open_orders")
    )


def delivery_survival_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The share of orders still undelivered after each number of days, per customer state.

    Open orders count as waiting up to the latest time in ``orders``, so that slow deliveries
    still under way aren't left out (the Kaplan-Meier estimate). Orders are counted per state
    and day first; only those few rows are put in order.
    """
    times = waiting_times(orders).where("delivered is null or delivered >= bought")
    known = F.greatest(timestamp_or_null("order_purchase_timestamp"), timestamp_or_null("order_delivered_customer_date"))
    latest = orders.agg(F.max(known).alias("latest"))  # one row
    seconds = F.timestamp_diff("SECOND", F.col("bought"), F.coalesce("delivered", "latest"))
    states = customers.select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    counted = (
        left_join(times.join(F.broadcast(latest)), states, "customer_id", right_key_nullable=False)
        .groupBy("customer_state", F.floor(seconds / 86400).cast("int").alias("days"))
        .agg(F.count("*").alias("orders"), F.count("delivered").alias("delivered"))
    )
    by_state = Window.partitionBy("customer_state")
    waiting = F.sum("orders").over(by_state.orderBy(F.desc("days")))
    staying = 1 - F.col("delivered") / F.col("waiting")
    # A product by logarithms; only the last row of a state can leave no order waiting.
    product = F.when(staying > 0, F.exp(F.sum(F.log(staying)).over(by_state.orderBy("days")))).otherwise(0.0)
    return (
        materialize(counted, "delivery-days")
        .withColumn("waiting", waiting)
        .withColumn("undelivered_share", product)
        .where("delivered > 0")
        .select("customer_state", "days", "waiting", "delivered", "undelivered_share")
    )
