"""Distributed exact positions and quantiles against brute force, including skew."""

from __future__ import annotations

import random
import subprocess
import sys

import numpy as np
from pyspark.sql import functions as F

from marketlake.operators.ranking import exact_quantiles, ordered_positions


def _type5(xs, p):
    xs = sorted(xs)
    n = len(xs)
    h = min(max(n * p + 0.5, 1.0), float(n))
    lo, hi = int(np.floor(h)), int(np.ceil(h))
    return xs[lo - 1] + (h - lo) * (xs[hi - 1] - xs[lo - 1])


def test_positions_match_sorted_order(spark):
    rnd = random.Random(7)
    # One group holds most rows, to exercise a hot group split over many tasks.
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 5)}", rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(13)
    out = ordered_positions(df, [F.asc("v"), F.asc("id")], ["g"], position_col="pos", group_rows_col="n")
    got = {r["id"]: (r["pos"], r["n"]) for r in out.collect()}
    by_group = {}
    for g, v, i in rows:
        by_group.setdefault(g, []).append((v, i))
    for g, members in by_group.items():
        for pos, (_, i) in enumerate(sorted(members)):
            assert got[i] == (pos, len(members))


def test_global_positions_dense(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(9)
    out = ordered_positions(df, [F.asc("k")], position_col="pos")
    pairs = sorted((r["k"], r["pos"]) for r in out.collect())
    assert [p for _, p in pairs] == list(range(5000))


def test_quantiles_example(spark):
    df = spark.createDataFrame([("a", float(x)) for x in (1, 2, 3, 4, 5, 100)], "g string, x double")
    q = exact_quantiles(df, "x", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["g"]).collect()[0]
    assert (q["n"], q["q1"], q["median"], q["q3"]) == (6, 2.0, 3.5, 5.0)


def test_quantiles_brute_force(spark):
    rnd = random.Random(3)
    rows = [(f"g{rnd.randint(0, 3)}", float(rnd.choice([0, 0, 0, rnd.gauss(10, 5)]))) for _ in range(2000)]
    rows += [("g0", None), ("single", 4.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    got = {r["g"]: r for r in exact_quantiles(df, "x", {"a": 0.25, "b": 0.5, "c": 0.9}, ["g"]).collect()}
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    for g, xs in groups.items():
        assert got[g]["n"] == len(xs)
        for name, p in (("a", 0.25), ("b", 0.5), ("c", 0.9)):
            assert abs(got[g][name] - _type5(xs, p)) < 1e-9


def test_checkpoints_go_when_the_application_ends(tmp_path):
    script = """
import sys
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from marketlake.operators.ranking import ordered_positions
conf = {"spark.checkpoint.dir": sys.argv[1], "spark.ui.enabled": "false"}
spark = SparkSession.builder.master("local[1]").config(map=conf).getOrCreate()
assert ordered_positions(spark.range(9), [F.asc("id")]).count() == 9
spark.stop()
"""
    subprocess.run([sys.executable, "-c", script, str(tmp_path)], check=True, timeout=300)
    assert not [file for file in tmp_path.rglob("*") if file.is_file()]
