"""Which persons have been inactive for long, and tables without their personal data."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.coerce import timestamp_or_null

PERSONAL_COLUMNS = ("customer_unique_id", "customer_zip_code_prefix", "customer_city")
REVIEW_TEXTS = ("review_comment_title", "review_comment_message")


def inactive_accounts(orders: DataFrame, customers: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """``customer_id`` of every account of the persons whose latest purchase is before ``cutoff``.

    A person's accounts share a ``customer_unique_id`` and count together. Orders of every status
    count. Persons without any readable purchase time aren't inactive, nor are accounts whose
    person is already forgotten.
    """
    bought = orders.select("customer_id", timestamp_or_null("order_purchase_timestamp").alias("bought"))
    latest = bought.where("bought is not null").groupBy("customer_id").agg(F.max("bought").alias("bought"))
    accounts = customers.select("customer_id", "customer_unique_id").where("customer_unique_id is not null")
    inactive = (
        accounts.join(latest, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.max("bought").alias("bought"))
        .where(F.col("bought") < F.lit(cutoff).cast("timestamp_ntz"))
    )
    return accounts.join(inactive, "customer_unique_id", "left_semi").select("customer_id").distinct()


def without_personal_data(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """All rows of ``customers``; those of ``accounts`` keep no person, postal prefix or city.

    The account id and the state stay, and with them all sales figures per account and state.
    """
    return _blanked(customers, accounts, "customer_id", PERSONAL_COLUMNS)


def without_review_texts(reviews: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """All rows of ``reviews``; those of orders of ``accounts`` keep their score but no text."""
    placed = orders.join(accounts, "customer_id", "left_semi").select("order_id").distinct()
    return _blanked(reviews, placed, "order_id", REVIEW_TEXTS)


def _blanked(rows: DataFrame, ids: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    marked = ids.select(F.col(key).alias("id to blank"))
    found = rows.join(marked, rows[key] == marked["id to blank"], "left")
    kept = {c: F.when(F.col("id to blank").isNull(), F.col(c)) for c in columns}
    return found.withColumns(kept).select(*rows.columns)
