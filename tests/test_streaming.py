"""The streamed curated table: out-of-order arrival, late rows, restart without double counting."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlake.operators.enrich import curate
from marketlake.operators.quality import evaluate_rules
from marketlake.operators.warehouse import fact_rows, revenue_by_month
from marketlake.schemas import STREAMED_TABLES
from marketlake.streaming import curated_stream as cs
from support import assert_same_rows
from tables import hand_tables


def _deliver(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_stream_matches_batch_build_across_restart(spark, scratch_dir):
    tables = hand_tables(spark)
    src = {t: f"{scratch_dir}/src/{t}" for t in STREAMED_TABLES}
    lookups = {t: df for t, df in tables.items() if t not in STREAMED_TABLES and t != "geolocation"}
    orders = tables["shop_orders"]
    # First delivery: all lines, payments and reviews, but only orders o2 and o4.
    _deliver(orders.where(F.col("order_id").isin("o2", "o4")), src["shop_orders"], "b0")
    for t in ("order_items", "order_payments", "order_reviews"):
        _deliver(tables[t], src[t], "b0")
    lake_dir, state_dir = f"{scratch_dir}/lake", f"{scratch_dir}/state"
    cs.run_curated_stream(spark, src, lookups, lake_dir, state_dir)
    partial = curate({**tables, "shop_orders": orders.where(F.col("order_id").isin("o2", "o4"))})
    assert_same_rows(cs.streamed_curated(spark, lake_dir), partial.toPandas())

    # Later delivery (after a restart): the January order o1 arrives late, o3 has no usable time.
    _deliver(orders.where(F.col("order_id").isin("o1", "o3")), src["shop_orders"], "b1")
    cs.run_curated_stream(spark, src, lookups, lake_dir, state_dir)
    full = curate(tables)
    assert_same_rows(cs.streamed_curated(spark, lake_dir), full.toPandas())
    assert_same_rows(cs.streamed_revenue_by_month(spark, state_dir), revenue_by_month(fact_rows(full)).toPandas())
    assert_same_rows(cs.streamed_quality(spark, state_dir), evaluate_rules(full).toPandas())

    # Nothing new: running again changes nothing (no row counted twice).
    cs.run_curated_stream(spark, src, lookups, lake_dir, state_dir)
    assert_same_rows(cs.streamed_curated(spark, lake_dir), full.toPandas())


def test_replayed_batch_is_not_double_counted(spark, scratch_dir):
    tables = hand_tables(spark)
    lookups = {t: df for t, df in tables.items() if t not in STREAMED_TABLES and t != "geolocation"}
    schemas = {t: tables[t].schema for t in STREAMED_TABLES}
    batch = None
    for t in STREAMED_TABLES:
        part = tables[t].withColumn("__table", F.lit(t))
        batch = part if batch is None else batch.unionByName(part, allowMissingColumns=True)
    kwargs = dict(lookups=lookups, schemas=schemas, state_dir=f"{scratch_dir}/state", lake_dir=f"{scratch_dir}/lake")
    cs.process_batch(batch, 0, **kwargs)
    cs.process_batch(batch, 0, **kwargs)
    assert_same_rows(cs.streamed_curated(spark, f"{scratch_dir}/lake"), curate(tables).toPandas())


def test_batches_without_order_rows_wait_for_their_orders(spark, scratch_dir):
    tables = hand_tables(spark)
    src = {t: f"{scratch_dir}/src/{t}" for t in STREAMED_TABLES}
    lookups = {t: df for t, df in tables.items() if t not in STREAMED_TABLES and t != "geolocation"}
    for t in STREAMED_TABLES:
        _deliver(tables[t].limit(0), src[t], "b0")
    lake_dir, state_dir = f"{scratch_dir}/lake", f"{scratch_dir}/state"
    # Lines first, then payments and reviews, then the orders, each after a restart.
    for arriving in (["order_items"], ["order_payments", "order_reviews"], ["shop_orders"]):
        for t in arriving:
            _deliver(tables[t], src[t], "b1")
        cs.run_curated_stream(spark, src, lookups, lake_dir, state_dir)
    assert_same_rows(cs.streamed_curated(spark, lake_dir), curate(tables).toPandas())
