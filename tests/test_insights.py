"""Reports on sellers, persons and products against reference SQL and small hand-made rows."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from marketlake.operators import fulfilment, persons, places
from marketlake.plans import insights
from support import assert_same_rows, duck_rows
from tables import frame

JOBS = [
    "open_orders_by_seller",
    "delivery_survival_by_state",
    "nearest_sellers",
    "customer_address_history",
    "revenue_cube",
    "products_bought_together",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_matches_reference_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    expected = duck_rows(getattr(insights, f"{name.upper()}_SQL"), source)
    assert len(expected) or folder == "sf0.001"
    assert_same_rows(getattr(insights, name)(spark, source), expected)


def _orders(spark, rows):
    names = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date")
    return frame(spark, "shop_orders", [dict(zip(names, row, strict=True)) for row in rows])


def test_open_orders_rise_and_fall(spark):
    orders = _orders(
        spark,
        [("a", "c", "shipped", "2018-01-01", "2018-03-05"), ("b", "c", "shipped", "2018-01-03", None),
         ("same", "c", " Delivered", "2018-01-01", "2018-01-01"), ("gone", "c", "CANCELED ", "2018-01-01", None),
         ("next", "c", "shipped", "2018-03-05", "2018-03-06")],
    )
    items = frame(spark, "order_items", [dict(order_id=o, order_item_id=k, seller_id="s")
                                         for o in ("a", "b", "same", "gone", "next") for k in (1, 2)])
    found = fulfilment.open_orders_by_seller(orders.unionByName(orders), items).orderBy("since").collect()
    assert [(str(r.since)[:10], r.open_orders) for r in found] == [("2018-01-01", 1), ("2018-01-03", 2), ("2018-03-06", 1)]


def test_survival_counts_open_orders_as_waiting(spark):
    orders = _orders(
        spark,
        [("a", "c", "delivered", "2018-01-03", "2018-01-04"), ("b", "c", "delivered", "2018-01-03", "2018-01-05"),
         ("d", "c", "delivered", "2018-01-03", "2018-01-06"), ("open", "c", "shipped", "2018-01-04", None)],
    )
    customers = frame(spark, "customers", [dict(customer_id="c", customer_state="QA")])
    found = fulfilment.delivery_survival_by_state(orders, customers).orderBy("days").collect()
    assert [(r.days, r.waiting, r.delivered) for r in found] == [(1, 4, 1), (2, 3, 1), (3, 1, 1)]
    assert [r.undelivered_share for r in found] == pytest.approx([0.75, 0.5, 0.0])


def _distance(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat1, lng1), (lat2, lng2) = (map(math.radians, place) for place in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, half)))


def test_nearest_sellers_anywhere_on_the_globe(spark):
    draw = random.Random(5)
    spots = [(0.0, 179.9), (0.0, -179.9), (89.9, 0.0), (89.9, 180.0), (-90.0, 3.0), (-45.0, 10.0), (90.0, -180.0)]
    spots += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    spots += [(draw.uniform(40, 42), draw.uniform(-3, 3)) for _ in range(60)]
    sellers = {f"s{k:03}": draw.choice(spots) for k in range(200)}
    offers = [(seller, "x" if k % 5 else "rare", *spot) for k, (seller, spot) in enumerate(sellers.items())] + [("s000", "few", *sellers["s000"])]
    demand = [(k, category, *spot) for k, spot in enumerate(spots) for category in ("x", "rare", "few", "none")]
    found = places.nearest_sellers(
        spark.createDataFrame(demand, "place long, category string, lat double, lng double"),
        spark.createDataFrame(offers, "seller_id string, category string, lat double, lng double"),
    )
    got = {(r.place, r.category, r.position): r.distance_km for r in found.collect()}
    expected = {
        (place, category, k + 1): distance
        for place, category, *spot in demand
        for k, distance in enumerate(sorted(_distance(spot, o[2:]) for o in offers if o[1] == category)[:3])
    }
    assert got == pytest.approx(expected, abs=1e-6)
    tied = {r.position: r.seller_id for r in found.where("place = 5 and category = 'x' and distance_km = 0").collect()}
    assert list(tied.values()) == sorted(tied.values())


def test_a_place_meets_only_sellers_near_it(spark):
    demand = spark.createDataFrame([(1, "x", 40.0, 3.0)], "place long, category string, lat double, lng double")
    sellers = spark.range(10_000).selectExpr(
        "cast(id as string) seller_id", "'x' category", "39.5 + id % 100 / 100D lat", "2.5 + id div 100 / 100D lng"
    )
    finest = places.GRIDS[0]
    met = places.sellers_around(demand, sellers, finest)
    assert 3 <= met.count() < 100
    assert met.where(F.col("distance_km") > 40_100 / finest).isEmpty()


def test_person_summaries_are_close_and_kept_by_month(spark, medium_dir, tmp_path):
    target = str(tmp_path / "months")
    found = insights.customers_in_any_period(spark, medium_dir, target).toPandas()
    exact = duck_rows(insights.CUSTOMERS_IN_ANY_PERIOD_SQL, medium_dir)
    both = exact.merge(found, on=list(exact.columns[:4]), how="outer", suffixes=("", "_found"))
    assert len(both) == len(exact) and ((both.persons_found - both.persons).abs() <= 0.05 * both.persons).all()
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "months").rglob("*.parquet")}
    later = _orders(spark, [("new", "c", "created", "2030-01-01", None)])
    customers = frame(spark, "customers", [dict(customer_id="c", customer_unique_id="u")])
    persons.store_month_summaries(persons.month_summaries(later, customers), target)
    after = {p: p.stat().st_mtime_ns for p in (tmp_path / "months").rglob("*.parquet")}
    assert before.items() < after.items() and len(after) == len(before) + 1
