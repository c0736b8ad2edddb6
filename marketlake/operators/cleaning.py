"""Cleaning of the raw exports: the coerced columns typed, everything else copied as is.

Each function keeps one row per input row (repeated rows included) and selects the
table's columns in their export order. Text that is not coerced is never trimmed or
re-cased, so ``'QA'`` and ``'qa'`` stay different values downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.coerce import number_or_zero, timestamp_or_null, whole_number_or_zero

ORDER_TIMESTAMPS: tuple[str, ...] = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def clean_shop_orders(orders: DataFrame) -> DataFrame:
    """Orders with their five timestamps parsed; bad or missing times become null."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[timestamp_or_null(c).alias(c) for c in ORDER_TIMESTAMPS],
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customers with the postal prefix as a whole number; bad or missing gives 0."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        whole_number_or_zero("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        "customer_city",
        "customer_state",
    )


def clean_order_items(items: DataFrame) -> DataFrame:
    """Item lines with price and freight as doubles; bad or missing gives 0.

    The shipping limit date stays text, as exported.
    """
    return items.select(
        "order_id",
        F.col("order_item_id").cast("long").alias("order_item_id"),
        "product_id",
        "seller_id",
        "shipping_limit_date",
        number_or_zero("price").alias("price"),
        number_or_zero("freight_value").alias("freight_value"),
    )


def clean_order_payments(payments: DataFrame) -> DataFrame:
    """Payments with the value as a double; bad or missing gives 0."""
    return payments.select(
        "order_id",
        F.col("payment_sequential").cast("long").alias("payment_sequential"),
        "payment_type",
        F.col("payment_installments").cast("long").alias("payment_installments"),
        number_or_zero("payment_value").alias("payment_value"),
    )


def clean_order_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a numeric score (bad or missing gives 0, no range check) and parsed dates.

    Titles and messages are copied byte for byte.
    """
    return reviews.select(
        "review_id",
        "order_id",
        number_or_zero("review_score").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        timestamp_or_null("review_creation_date").alias("review_creation_date"),
        timestamp_or_null("review_answer_timestamp").alias("review_answer_timestamp"),
    )
