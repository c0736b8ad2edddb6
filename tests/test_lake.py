"""The lake: flat and partitioned copies, catalog, empty-safe reads, month slices, refresh."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from marketlake.operators.enrich import curate
from marketlake.plans import curated
from marketlake.plans.common import curated_inputs, curated_rows, source_files
from marketlake.plans.curated import CURATED_MONTH_SLICE_SQL, build_curated_lake
from marketlake.plans.incremental import build_partitioned, refresh_months
from marketlake.schemas import CURATED_COLUMNS, CURATED_INPUTS
from marketlake.sources import lake
from support import assert_same_rows, duck_rows


def test_build_writes_copies_and_catalog(spark, small_dir, scratch_dir):
    target = f"{scratch_dir}/lake"
    built = build_curated_lake(spark, small_dir, target)
    cur = curated_rows(spark, small_dir)
    assert_same_rows(built, cur.toPandas())
    assert_same_rows(lake.read_partitioned(spark, target), cur.toPandas())
    catalog = lake.read_catalog(spark, target).collect()
    months = sorted({(r["order_year"], r["order_month"]) for r in cur.select("order_year", "order_month").collect()})
    assert [(r["order_year"], r["order_month"]) for r in catalog] == months
    for r in catalog:
        path = r["path"].replace("file:", "")
        assert os.path.isdir(path)
        part = spark.read.parquet(path).count()
        assert part == cur.where((F.col("order_year") == r["order_year"]) & (F.col("order_month") == r["order_month"])).count()


def test_lake_stays_until_its_sources_change(spark, small_dir, scratch_dir, monkeypatch):
    source, target = f"{scratch_dir}/raw", f"{scratch_dir}/lake"
    os.mkdir(source)
    for name in CURATED_INPUTS:
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), source)
    monkeypatch.setattr(curated, "default_lake_dir", lambda *_: target)

    def changed():
        return {file: os.stat(file).st_mtime_ns for file in glob.glob(f"{target}/**/*.*", recursive=True)}

    assert not curated.is_current(spark, source, target)
    rows = curated.load_curated_or_empty(spark, source).count()
    built = changed()
    assert curated.load_curated_or_empty(spark, source).count() == rows
    assert curated.partition_catalog(spark, source).count() > 0
    assert changed() == built
    os.utime(f"{source}/sellers.parquet", (1e9, 1e9))
    curated.partition_catalog(spark, source)
    assert not changed().keys() & built.keys() and curated.is_current(spark, source, target)
    tables = curated_inputs(spark, source)
    refresh_months(tables, tables["shop_orders"].limit(1), target)
    assert not curated.is_current(spark, source, target)
    refresh_months(tables, tables["shop_orders"].limit(1), target, source_files(spark, source))
    assert curated.is_current(spark, source, target)


def test_rebuild_replaces_whole_partitioned_copy(spark, small_dir, scratch_dir):
    target = f"{scratch_dir}/lake"
    cur = curated_rows(spark, small_dir)
    lake.write_partitioned(cur, target)
    lake.write_partitioned(cur.where(F.col("order_year") == 2017), target)
    years = {r[0] for r in lake.read_partitioned(spark, target).select("order_year").distinct().collect()}
    assert years == {2017}


def test_load_or_empty(spark, small_dir, scratch_dir):
    empty = lake.load_curated_or_empty(spark, f"{scratch_dir}/nothing-here")
    assert empty.count() == 0 and empty.columns == list(CURATED_COLUMNS)
    lake.write_curated(curated_rows(spark, small_dir), f"{scratch_dir}/lake")
    assert lake.load_curated_or_empty(spark, f"{scratch_dir}/lake").count() == curated_rows(spark, small_dir).count()


def test_month_slice_reads_only_its_partitions(spark, small_dir, scratch_dir):
    target = f"{scratch_dir}/lake"
    lake.write_partitioned(curated_rows(spark, small_dir), target)
    sliced = lake.read_months(spark, target, 2018, range(1, 7))
    assert_same_rows(sliced, duck_rows(CURATED_MONTH_SLICE_SQL, small_dir))
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan


def test_incremental_refresh_equals_full_build_and_leaves_other_months(spark, small_dir, scratch_dir):
    tables = curated_inputs(spark, small_dir)
    orders = tables["shop_orders"].withColumn("__i", F.monotonically_increasing_id())
    cut = orders.approxQuantile("__i", [0.9], 0.0)[0]
    load1 = orders.where(F.col("__i") < cut).drop("__i")
    load2 = orders.where(F.col("__i") >= cut).drop("__i")
    target = f"{scratch_dir}/lake"
    build_partitioned({**tables, "shop_orders": load1}, target)
    before = _files(lake.processed_path(target))
    months = refresh_months({**tables, "shop_orders": load1.unionByName(load2)}, load2, target)
    touched = {f"order_year={y}/order_month={m}" for y, m in months}
    after = _files(lake.processed_path(target))
    for part, files in before.items():
        if part not in touched:
            assert after[part] == files, part
    full = curate(tables).toPandas()
    assert_same_rows(lake.read_partitioned(spark, target), full)
    assert_same_rows(lake.load_curated_or_empty(spark, target), full)
    listed = {(r.order_year, r.order_month) for r in lake.read_catalog(spark, target).collect()}
    assert listed == set(zip(full.order_year, full.order_month))
    # A rerun of the refresh gives the same output.
    refresh_months({**tables, "shop_orders": load1.unionByName(load2)}, load2, target)
    assert_same_rows(lake.read_partitioned(spark, target), curate(tables).toPandas())


def _files(root):
    out = {}
    for year in os.listdir(root):
        if not year.startswith("order_year="):
            continue
        for month in os.listdir(os.path.join(root, year)):
            folder = os.path.join(root, year, month)
            out[f"{year}/{month}"] = sorted(
                (f, os.stat(os.path.join(folder, f)).st_mtime_ns) for f in os.listdir(folder) if f.endswith(".parquet")
            )
    return out


def test_catalog_json_layout(spark, small_dir, scratch_dir):
    import json

    target = f"{scratch_dir}/lake"
    build_curated_lake(spark, small_dir, target)
    folder = lake.catalog_path(target)
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.startswith("part-"))
    doc = json.loads(text)
    entries = doc["partitions"]
    keys = [(e["order_year"], e["order_month"]) for e in entries]
    assert keys == sorted(keys) and len(keys) == len(set(keys))
    assert all(os.path.isdir(e["path"]) for e in entries)
