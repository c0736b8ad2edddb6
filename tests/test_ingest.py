"""Profiles, header checks, CSV landing and the ingestion report."""

from __future__ import annotations

import json
import os

import pytest

from marketlake.operators import profiling
from marketlake.plans.ingest import (
    PROFILE_DUPLICATES_SQL,
    PROFILE_NULL_FRACTIONS_SQL,
    ingest_tables,
    profile_duplicates,
    profile_null_fractions,
    read_report,
)
from marketlake.sources.csv import read_csv, write_csv
from marketlake.sources.tables import MissingColumnsError, load_tables
from marketlake.schemas import RAW_TABLES
from support import assert_same_rows, duck_rows


def test_duplicates_with_missing_values_equal(spark):
    df = spark.createDataFrame([("1", None), ("1", "NA"), ("1", "2"), ("1", "")], "a string, b string")
    assert profiling.duplicate_count(df, "t").collect()[0]["duplicates"] == 2


def test_missing_counts_by_type(spark):
    df = spark.createDataFrame(
        [("n/a", float("nan"), None), ("x", 1.0, 3), ("None", None, 4), (" NA", 2.0, 5)], "s string, d double, i bigint"
    )
    got = {r["column_name"]: (r["missing_count"], r["null_fraction"]) for r in profiling.missing_counts(df, "t").collect()}
    assert got == {"s": (2, 0.5), "d": (2, 0.5), "i": (1, 0.25)}


def test_profile_matches_fused_profile(spark, small_dir):
    tables = load_tables(spark, small_dir, RAW_TABLES)
    for name in ("order_reviews", "geolocation"):
        fused = profiling.table_profile(tables[name], name).collect()[0]
        dup = profiling.duplicate_count(tables[name], name).collect()[0]["duplicates"]
        counts = {r["column_name"]: r["missing_count"] for r in profiling.missing_counts(tables[name], name).collect()}
        assert fused["duplicates"] == dup
        assert dict(fused["missing_counts"]) == counts


def test_profiles_match_sql(spark, data_root):
    source = f"{data_root}/odd"
    assert_same_rows(profile_duplicates(spark, source), duck_rows(PROFILE_DUPLICATES_SQL, source))
    assert_same_rows(profile_null_fractions(spark, source), duck_rows(PROFILE_NULL_FRACTIONS_SQL, source))


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    # Made-up review text with quotes, commas, line breaks, spaces, accents and emoji.
    rows = [
        ("r1", 'said "hi", then left', "line one\nline two", "  padded  "),
        ("r2", "ação, café 😀", "a\r\nb", ""),
        ("r3", None, "NA", "null"),
    ]
    df = spark.createDataFrame(rows, "id string, t string, m string, p string")
    write_csv(df, f"{scratch_dir}/csv")
    back = {r["id"]: r for r in read_csv(spark, f"{scratch_dir}/csv", ["id", "p", "m", "t"]).collect()}
    assert back["r1"]["t"] == 'said "hi", then left' and back["r1"]["m"] == "line one\nline two"
    assert back["r1"]["p"] == "  padded  "
    assert back["r2"]["t"] == "ação, café 😀" and back["r2"]["m"] in ("a\r\nb", "a\nb")
    assert back["r2"]["p"] is None and back["r3"]["t"] is None and back["r3"]["m"] is None
    assert back["r3"]["p"] is None


def test_second_landing_replaces_first(spark, scratch_dir):
    path = f"{scratch_dir}/csv"
    write_csv(spark.createDataFrame([("a",), ("b",)], "x string"), path)
    write_csv(spark.createDataFrame([("c",)], "x string"), path)
    assert [r["x"] for r in read_csv(spark, path).collect()] == ["c"]


def test_ingest_reports_and_lands_everything(spark, small_dir, scratch_dir):
    tables = load_tables(spark, small_dir, RAW_TABLES)
    report = ingest_tables(spark, tables, small_dir, f"{scratch_dir}/raw", f"{scratch_dir}/raw/_report")
    rows = {r["table_name"]: r for r in report.collect()}
    assert set(rows) == set(RAW_TABLES)
    assert rows["shop_orders"]["rows"] == tables["shop_orders"].count()
    assert all(r["schema_valid"] for r in rows.values())
    saved = {r["table_name"]: r for r in read_report(spark, f"{scratch_dir}/raw/_report").collect()}
    frac = saved["customers"]["null_fractions"]["customer_zip_code_prefix"]
    assert frac == round(rows["customers"]["null_fractions"]["customer_zip_code_prefix"], 4)
    landed = read_csv(spark, f"{scratch_dir}/raw/order_reviews", multi_line=True)
    assert landed.count() == tables["order_reviews"].count()


def test_missing_column_fails_before_any_write(spark, small_dir, scratch_dir):
    tables = load_tables(spark, small_dir, RAW_TABLES)
    tables["geolocation"] = tables["geolocation"].drop("geolocation_lat")
    with pytest.raises(MissingColumnsError) as err:
        ingest_tables(spark, tables, small_dir, f"{scratch_dir}/raw", f"{scratch_dir}/raw/_report")
    assert err.value.missing == {"geolocation": ["geolocation_lat"]}
    assert not os.path.exists(f"{scratch_dir}/raw")


def test_report_json_layout(spark, small_dir, scratch_dir):
    tables = load_tables(spark, small_dir, ["customers", "sellers"])
    ingest_tables(spark, tables, small_dir, f"{scratch_dir}/raw", f"{scratch_dir}/raw/_report")
    text = "".join(open(os.path.join(f"{scratch_dir}/raw/_report", f)).read()
                   for f in os.listdir(f"{scratch_dir}/raw/_report") if f.startswith("part-"))
    doc = json.loads(text)
    assert [e["table_name"] for e in doc["files"]] == ["customers", "sellers"]


def test_duplicate_count_paths_agree_with_brute_force(spark):
    import random

    rnd = random.Random(11)
    # Invented rows: a hot group of copies (a third of the table), pairs, and unique rows.
    rows = [("hot", "same text", None)] * 300
    rows += [(f"k{rnd.randint(0, 150)}", "t", "NA" if rnd.random() < 0.3 else None) for _ in range(400)]
    rows += [(f"u{i}", f"text {i}", str(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "a string, b string, c string").repartition(6)
    seen = {}
    for a, b, c in rows:
        key = (a, b, None if c in (None, "NA") else c)
        seen[key] = seen.get(key, 0) + 1
    expected = sum(n - 1 for n in seen.values())
    assert profiling.duplicate_count(df, "t").collect()[0]["duplicates"] == expected
