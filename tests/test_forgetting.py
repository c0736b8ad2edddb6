"""Forgetting inactive persons: who is forgotten, what stays, and what the files still hold."""

from __future__ import annotations

import datetime
import glob
import os

import pyarrow.parquet as pq
import pytest

from marketlake.plans.common import curated_inputs
from marketlake.plans.forgetting import forget_inactive_persons
from marketlake.plans.incremental import build_partitioned
from marketlake.schemas import CURATED_INPUTS
from marketlake.sources import lake
from marketlake.sources.tables import read_table, table_path
from tables import frame, hand_tables

CUTOFF = datetime.datetime(2018, 1, 1)


@pytest.fixture()
def store(spark, scratch_dir):
    # Made-up persons: gone, back on a new account, exactly at the cut-off, undated, without orders.
    people = [("c1", "gone-1"), ("c2", "gone-1"), ("c3", "back-1"), ("c4", "back-1"), ("c5", "edge-1"), ("c6", "undated-1"), ("c7", "silent-1")]
    customers = [dict(customer_id=c, customer_unique_id=u, customer_zip_code_prefix=f" 0{c}", customer_city=f"{u} town", customer_state="QA") for c, u in people]
    bought = {"c1": "2016-05-01", "c2": " 2017-12-31 23:59:59", "c3": "2016-01-01", "c4": "2018-06-01", "c5": "2018-01-01 00:00:00", "c6": "31/01/2016", None: "2016-01-01"}
    orders = [dict(order_id=f"o-{c}", customer_id=c, order_status="canceled", order_purchase_timestamp=t) for c, t in bought.items()]
    orders.append(dict(order_id="o-c1", customer_id="c1", order_status="created", order_purchase_timestamp="junk"))
    items = [dict(order_id=f"o-{c}", order_item_id=1, product_id="p1", seller_id="s1", shipping_limit_date="x", price="10", freight_value="1") for c in bought]
    reviews = [dict(review_id="r", order_id=f"o-{c}", review_score="4", review_comment_title=f"title of {c}", review_comment_message=f"message of {c}") for c in bought]
    made = {"customers": customers, "shop_orders": orders, "order_items": items, "order_reviews": reviews}
    tables = hand_tables(spark) | {name: frame(spark, name, rows) for name, rows in made.items()}
    for name in CURATED_INPUTS:
        tables[name].write.parquet(table_path(f"{scratch_dir}/store", name))
    build_partitioned(curated_inputs(spark, f"{scratch_dir}/store"), f"{scratch_dir}/lake")
    return f"{scratch_dir}/store", f"{scratch_dir}/lake"


def _values(folders):
    files = [f for folder in folders for f in glob.glob(f"{folder}/**/*.parquet", recursive=True) if os.path.isfile(f)]
    return {str(v) for f in files for column in pq.ParquetFile(f).read().columns for v in column.to_pylist()}


def _times(folders):
    return {f: os.stat(f).st_mtime_ns for folder in folders for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def _revenue(spark, lake_dir):
    rows = lake.read_partitioned(spark, lake_dir).groupBy("order_year", "order_month", "customer_state").sum("monthly_revenue")
    return sorted(rows.collect(), key=str)


def test_forgets_only_inactive_persons_and_keeps_figures(spark, store):
    store_dir, lake_dir = store
    before, revenue = {r.customer_id: r for r in read_table(spark, store_dir, "customers").collect()}, _revenue(spark, lake_dir)
    assert "gone-1 town" in _values(store)
    after = {r.customer_id: r for r in forget_inactive_persons(spark, *store, CUTOFF).collect()}
    assert after.keys() == before.keys()
    for customer_id, row in after.items():
        if customer_id in ("c1", "c2"):
            assert tuple(row) == (customer_id, None, None, None, "QA")
        else:
            assert row == before[customer_id]
    reviews = {r.order_id: r for r in read_table(spark, store_dir, "order_reviews").collect()}
    assert reviews["o-c1"].review_comment_title is reviews["o-c2"].review_comment_message is None
    assert reviews["o-c1"].review_score == "4" and reviews["o-c3"].review_comment_title == "title of c3"
    assert reviews["o-None"].review_comment_message == "message of None"
    left = _values(store)
    assert not {v for v in left if "gone-1" in v or v in (" 0c1", " 0c2", "title of c1", "message of c2")}
    assert "back-1 town" in left and _revenue(spark, lake_dir) == revenue


def test_second_run_writes_nothing_and_a_stopped_one_is_finished(spark, store):
    store_dir, lake_dir = store
    rows = sorted(forget_inactive_persons(spark, *store, CUTOFF).collect(), key=lambda r: r.customer_id)
    written = _times(store)
    forget_inactive_persons(spark, *store, CUTOFF)
    assert _times(store) == written
    # As if a run had died while it replaced the customers: the new rows are saved, the table is not.
    path = table_path(store_dir, "customers")
    read_table(spark, store_dir, "customers").write.parquet(f"{store_dir}/_replacing/customers")
    spark.createDataFrame([], read_table(spark, store_dir, "customers").schema).write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    again = sorted(forget_inactive_persons(spark, *store, CUTOFF).collect(), key=lambda r: r.customer_id)
    assert again == rows and len(rows) == 7


def test_rewritten_tables_and_lake_are_compressed_well(spark, store):
    forget_inactive_persons(spark, *store, CUTOFF)
    folders = [table_path(store[0], "customers"), table_path(store[0], "order_reviews"), lake.curated_path(store[1]), lake.processed_path(store[1])]
    for folder in folders:
        files = [f for f in glob.glob(f"{folder}/**/*.parquet", recursive=True) if os.path.isfile(f)]
        assert files and all(f.endswith(".zstd.parquet") for f in files)
