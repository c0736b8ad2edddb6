"""Current order rows from streams: any arrival order, copies, restarts and repeated batches."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlake.streaming.order_status import (
    current_order_status,
    order_events,
    order_status,
    run_order_status_stream,
)
from support import assert_same_rows
from tables import frame

TABLES = ("shop_orders", "order_payments", "order_reviews")


def made_up_tables(spark) -> dict:
    """Orders with skipped steps, bad times and copies; payments and reviews without an order."""
    orders = [
        dict(order_id="a", order_status=" Delivered ", order_purchase_timestamp="2018-01-02 00:00:00",
             order_delivered_customer_date="2018-01-01 00:00:00"),
        dict(order_id="b", order_status="shipped", order_purchase_timestamp="2018-01-02 00:00:00",
             order_approved_at="2018-01-02 01:00:00", order_delivered_carrier_date="31/01/2018 10:00"),
        dict(order_id="c", order_status="created", order_purchase_timestamp="2018-02-30"),
    ]
    payments = [
        dict(order_id="a", payment_sequential=1, payment_value="10.5"),
        dict(order_id="a", payment_sequential=2, payment_value="n/a"),
        dict(order_id="a", payment_sequential=3, payment_value="10.5"),
        dict(order_id="only-paid", payment_sequential=1, payment_value="4"),
    ]
    reviews = [
        dict(order_id="b", review_id="r1"),
        dict(order_id="a", review_id="r1"),
        dict(order_id="b", review_id="r2"),
        dict(order_id="only-reviewed", review_id="r3"),
    ]
    rows = dict(zip(TABLES, (orders, payments, reviews), strict=True))
    return {table: frame(spark, table, found + found[:2]) for table, found in rows.items()}


def expected_rows() -> pd.DataFrame:
    at = pd.Timestamp
    return pd.DataFrame(
        [
            ("a", "delivered", "delivered", at("2018-01-01"), 21.0, 1),
            ("b", "shipped", "approved", at("2018-01-02 01:00:00"), 0.0, 2),
            ("c", "created", None, None, 0.0, 0),
            ("only-paid", None, None, None, 4.0, 0),
            ("only-reviewed", None, None, None, 0.0, 1),
        ],
        columns=["order_id", "status", "step", "step_at", "paid", "reviews"],
    )


def deliver(df, folder: str, name: str) -> None:
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_status_of_whole_tables(spark):
    assert_same_rows(order_status(order_events(made_up_tables(spark))), expected_rows())


@pytest.mark.parametrize("arrival", [TABLES, TABLES[::-1]])
def test_tables_may_arrive_in_any_order(spark, scratch_dir, arrival):
    tables = made_up_tables(spark)
    folders = {t: f"{scratch_dir}/{t}" for t in TABLES}
    state = f"{scratch_dir}/state"
    for t in TABLES:
        deliver(tables[t].limit(0), folders[t], "first")
    for t in arrival:
        deliver(tables[t], folders[t], "second")
        run_order_status_stream(spark, folders, state)
    assert_same_rows(current_order_status(spark, state), expected_rows())
    # All rows arrive once more, and then nothing does.
    for t in TABLES:
        deliver(tables[t], folders[t], "third")
    run_order_status_stream(spark, folders, state)
    run_order_status_stream(spark, folders, state)
    assert_same_rows(current_order_status(spark, state), expected_rows())


def test_batch_updates_only_its_orders(spark, scratch_dir):
    tables = made_up_tables(spark)
    folders = {t: f"{scratch_dir}/{t}" for t in TABLES}
    state = f"{scratch_dir}/state"
    for t in TABLES:
        deliver(tables[t], folders[t], "first")
    run_order_status_stream(spark, folders, state)
    late = frame(spark, "order_payments", [dict(order_id="c", payment_sequential=1, payment_value="7")])
    deliver(late, folders["order_payments"], "second")
    run_order_status_stream(spark, folders, state)
    saved = spark.read.parquet(f"{state}/status")
    last = saved.where(F.col("batch") == saved.agg(F.max("batch")).first()[0])
    assert [(r.order_id, r.status, r.paid) for r in last.collect()] == [("c", "created", 7.0)]
