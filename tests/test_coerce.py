"""Text coercion rules: numbers, whole numbers and timestamps, value by value."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlake.functions.coerce import number_or_zero, timestamp_or_null, whole_number_or_zero

NUMBERS = [
    ("1e3", 1000.0),
    (" 49.9 ", 49.9),
    ("12,50", 0.0),
    ("R$ 39.90", 0.0),
    ("NaN", 0.0),
    ("n/a", 0.0),
    ("", 0.0),
    (None, 0.0),
    ("inf", 0.0),
    ("1e400", 0.0),
    ("1d", 0.0),
    ("1f", 0.0),
    (".5", 0.5),
    ("5.", 5.0),
    ("-3", -3.0),
    ("+2.5e-1", 0.25),
    ("\t7\n", 7.0),
    ("1.299,00", 0.0),
    ("5.0", 5.0),
    ("cinco", 0.0),
]

WHOLE = [("01310", 1310), ("1310.0", 1310), ("01310-000", 0), ("n/a", 0), (None, 0), ("12.7", 12),
         ("-12.7", -12), ("1e3", 1000), ("00123", 123), ("NaN", 0)]

TIMES = [
    ("2017-02-30 00:00:00", None),
    ("2018-01-01", dt.datetime(2018, 1, 1)),
    (" 2018-01-01 10:00:00 ", dt.datetime(2018, 1, 1, 10)),
    ("15/10/2017 06:34", None),
    ("", None),
    (None, None),
    ("2018-1-1 00:00:00", None),
    ("2018-01-01 24:00:00", None),
    ("not available", None),
    ("2016-09-04 21:15:19", dt.datetime(2016, 9, 4, 21, 15, 19)),
]


@pytest.mark.parametrize("rule, cases, expr", [
    ("number", NUMBERS, number_or_zero),
    ("whole", WHOLE, whole_number_or_zero),
    ("time", TIMES, timestamp_or_null),
])
def test_rules(spark, rule, cases, expr):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = {r["i"]: r["out"] for r in df.select("i", expr("v").alias("out")).collect()}
    for i, (text, want) in enumerate(cases):
        assert got[i] == want, (rule, text, got[i], want)


def test_types(spark):
    df = spark.createDataFrame([("1",)], "v string")
    out = df.select(
        number_or_zero("v").alias("a"), whole_number_or_zero("v").alias("b"), timestamp_or_null(F.lit("2018-01-01")).alias("c")
    )
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["double", "bigint", "timestamp_ntz"]
