"""Order-level and place reports against their reference SQL and small hand-made rows."""

from __future__ import annotations

import os
import shutil

import pytest

from marketlake.operators.orders import late_arrivals, rejected_values, retention
from marketlake.operators.places import postal_places, shipping_lanes
from marketlake.plans import curated, orders
from marketlake.schemas import CURATED_INPUTS
from support import assert_same_rows, duck_rows
from tables import frame, hand_tables

JOBS = [
    "quarantine_rejected_values",
    "reconcile_orders",
    "customer_retention",
    "late_rows_by_month",
    "postal_places",
    "shipping_lanes",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_matches_reference_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    expected = duck_rows(getattr(orders, f"{name.upper()}_SQL"), source)
    assert len(expected) or folder == "sf0.001"
    assert_same_rows(getattr(orders, name)(spark, source), expected)


def test_rejected_values_are_present_and_unreadable(spark):
    tables = hand_tables(spark)
    rows = [
        dict(order_id="o1", order_item_id=k, price=price)
        for k, price in enumerate(["12,50", "n/a", "", "0", " 49.9 ", None, " ", "12,50"])
    ]
    tables["order_items"] = frame(spark, "order_items", rows + rows[:1])
    tables["customers"] = frame(
        spark,
        "customers",
        [dict(customer_id=str(k), customer_zip_code_prefix=z) for k, z in enumerate(["01310-000", "1e30", "01310"])],
    )
    found = rejected_values(tables).where("table_name in ('order_items', 'customers')").collect()
    assert sorted((r.row_key, r.column_name, r.value) for r in found) == [
        ("0", "customer_zip_code_prefix", "01310-000"),
        ("1", "customer_zip_code_prefix", "1e30"),
        ("o1/0", "price", "12,50"),
        ("o1/6", "price", " "),
        ("o1/7", "price", "12,50"),
    ]


def test_late_rows_follow_a_later_month(spark):
    orders_ = frame(
        spark,
        "shop_orders",
        [dict(order_id=o, order_purchase_timestamp=t) for o, t in
         [("a", "2018-01-05"), ("b", "2018-02-05"), ("c", "2018-01-06"), ("d", "2018-02-06"), ("e", "bad")]],
    )
    hours = [("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 5), ("unknown", 6)]
    arrivals = spark.createDataFrame([(o, f"2018-03-01 0{h}:00:00") for o, h in hours], "order_id string, arrived_at string")
    found = {(r.order_year, r.order_month): (r["rows"], r.late_rows) for r in late_arrivals(arrivals, orders_).collect()}
    assert found == {(2018, 1): (2, 1), (2018, 2): (2, 0), (0, 0): (2, 0)}


def test_retention_counts_calendar_months(spark):
    customers = frame(spark, "customers", [dict(customer_id=c, customer_unique_id="u") for c in ("c1", "c2")])
    orders_ = frame(
        spark,
        "shop_orders",
        [dict(order_id="a", customer_id="c1", order_purchase_timestamp="2017-12-31"),
         dict(order_id="b", customer_id="c2", order_purchase_timestamp="2018-01-01"),
         dict(order_id="c", customer_id="gone", order_purchase_timestamp="2018-01-01")],
    )
    rows = sorted(map(tuple, retention(orders_, customers).collect()))
    assert rows == [(2017, 12, 0, 1, 1, 1.0), (2017, 12, 1, 1, 1, 1.0)]


def test_places_are_medians_of_usable_distinct_rows(spark):
    points = [(1, 10.0, 20.0), (1, 10.0, 20.0), (1, 12.0, 22.0), (1, 80.0, 21.0), (1, float("nan"), 1.0),
              (2, 91.0, 0.0), (3, 1.0, 5.0), (3, 2.0, 7.0), (4, None, 1.0)]
    rows = [dict(geolocation_zip_code_prefix=z, geolocation_lat=a, geolocation_lng=b) for z, a, b in points]
    found = sorted(map(tuple, postal_places(frame(spark, "geolocation", rows)).collect()))
    assert found == [(1, 12.0, 21.0, 3), (2, None, None, 0), (3, 1.5, 6.0, 2), (4, None, None, 0)]


def test_source_fingerprint_changes_only_with_a_rebuild(spark, small_dir, tmp_path):
    source, lake_dir = tmp_path / "raw", str(tmp_path / "lake")
    source.mkdir()
    for name in CURATED_INPUTS:
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), source)

    def listed():
        rows = curated.curated_source_fingerprint(spark, str(source), lake_dir).collect()
        return {(r.table_name, r.file_name): (r.size_bytes, r.modified_at.timestamp()) for r in rows}

    before = listed()
    assert {t for t, _ in before} == set(CURATED_INPUTS)
    for (_, file), (size, changed) in before.items():
        stat = os.stat(source / file)
        assert size == stat.st_size and abs(changed - stat.st_mtime) < 0.01
    os.utime(source / "sellers.parquet", (1e9, 1e9))
    assert listed() == before
    curated.build_curated_lake(spark, str(source), lake_dir)
    after = listed()
    assert {k for k in after if after[k] != before[k]} == {("sellers", "sellers.parquet")}


def test_repeated_sellers_and_customers_are_one_party(spark):
    tables = hand_tables(spark)
    places = postal_places(tables["geolocation"])
    once = sorted(map(str, shipping_lanes(tables, places).collect()))
    twice = {name: table.unionByName(table) for name, table in tables.items()}
    assert sorted(map(str, shipping_lanes(twice, places).collect())) == once
