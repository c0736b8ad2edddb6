"""The risk of a late delivery: what it learns, what it must not see, and odd tables."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marketlake.operators import lateness
from tables import frame, hand_tables


def _tables(spark, orders):
    return {**hand_tables(spark), "shop_orders": frame(spark, "shop_orders", orders)}


def _order(order_id, promised="2018-01-20", delivered=None, **more):
    return dict(order_id=order_id, customer_id="c1", order_status="delivered", order_purchase_timestamp="2018-01-01 10:00:00",
                order_estimated_delivery_date=promised, order_delivered_customer_date=delivered) | more


def test_labels_and_split_by_hand(spark):
    orders = [
        _order("o1", delivered="2018-01-20 23:59:59"),  # late in the evening of the promised day
        _order("o2", delivered="2018-01-21 00:00:00"),
        _order("o3"), _order("o3"),
        _order("o4", customer_id=None, delivered="2017-12-01"),
        _order("o5", promised="soon"),
        _order("o6", order_purchase_timestamp="31/01/2018"),
    ]
    found = {r.order_id: r for r in lateness.purchase_features(_tables(spark, orders)).collect()}
    assert {k: r.late for k, r in found.items()} == {"o1": 0.0, "o2": 1.0, "o3": None, "o4": 0.0}
    assert found["o1"].elsewhere == 0.0 and found["o3"].elsewhere == found["o4"].elsewhere == 0.5
    for order_id, row in found.items():
        assert row.is_test == (hashlib.md5(f"42|{order_id}".encode()).hexdigest()[:8] < "33333333")


def test_short_promises_are_riskier_and_later_events_change_nothing(spark):
    draw = random.Random(4)
    orders = []
    for k in range(600):
        days, took = draw.choice([5, 25]), draw.randint(1, 12)
        orders.append(_order(f"n{k}", promised=f"2018-01-{1 + days:02}", delivered=f"2018-01-{1 + took:02} 12:00:00"))
    features = lateness.purchase_features(_tables(spark, orders))
    model = lateness.fit_late_risk(features.where("not is_test"))
    scored = lateness.late_risk(model, features)
    figures = lateness.risk_figures(scored.where("is_test"))
    assert figures["ranked_right"] > 0.8 and abs(figures["mean_risk"] - figures["late_share"]) < 0.1
    # The same orders as they stood on the day of purchase.
    fresh = [o | dict(order_status="created", order_delivered_customer_date=None) for o in orders]
    fresh = lateness.late_risk(model, lateness.purchase_features(_tables(spark, fresh)))
    both = scored.select("order_id", "risk").join(fresh.select("order_id", F.col("risk").alias("then")), "order_id")
    assert both.count() == 600 and both.where("risk <> then").isEmpty()


def test_ranking_figure_counts_pairs(spark):
    rows = [(1.0, 0.9), (1.0, 0.4), (0.0, 0.4), (0.0, 0.1), (None, 0.5)]
    scored = spark.createDataFrame(rows, "late double, risk double")
    pairs = [(a > b) + (a == b) / 2 for a in (0.9, 0.4) for b in (0.4, 0.1)]
    figures = lateness.risk_figures(scored)
    assert figures["ranked_right"] == pytest.approx(sum(pairs) / len(pairs)) and figures["orders"] == 4
    assert lateness.risk_figures(scored.limit(0))["ranked_right"] is None


@pytest.mark.parametrize("orders", [[], [_order("o1"), _order("o2")]])
def test_without_past_deliveries(spark, orders):
    features = lateness.purchase_features(_tables(spark, orders))
    risks = [r.risk for r in lateness.late_risk(lateness.fit_late_risk(features), features).collect()]
    assert len(risks) == len(orders) and all(0 <= risk <= 1 for risk in risks)
