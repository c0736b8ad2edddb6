"""Jobs of ingestion: header checks, profiles, raw CSV landing and the ingestion report."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.coerce import MISSING_TOKENS
from marketlake.operators import profiling
from marketlake.plans.common import default_raw_dir
from marketlake.schemas import RAW_TABLES
from marketlake.sources.csv import read_csv, write_csv
from marketlake.sources.tables import load_tables, read_table, require_columns, table_path

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
        T.StructField("duplicates", T.LongType()),
        T.StructField("null_fractions", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("schema_valid", T.BooleanType()),
    ]
)


def _raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return load_tables(spark, source_dir, RAW_TABLES, check=False)


def required_columns_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every required column a raw table lacks, one row each (no rows when all are there)."""
    return profiling.required_columns_report(spark, _raw_tables(spark, source_dir))


def profile_null_fractions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count and fraction of every column of every raw table."""
    tables = _raw_tables(spark, source_dir)
    return reduce(DataFrame.unionByName, [profiling.missing_counts(df, n) for n, df in tables.items()])


def profile_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-row repeats of every raw table, missing values comparing equal."""
    tables = _raw_tables(spark, source_dir)
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        parts = list(pool.map(lambda item: profiling.duplicate_count(item[1], item[0]), tables.items()))
    return reduce(DataFrame.unionByName, parts)


def raw_csv_round_trip(
    spark: SparkSession, source_dir: str, raw_dir: str | None = None
) -> DataFrame:
    """Land the review table as headed CSV (replacing any copy) and read it back by header."""
    reviews = read_table(spark, source_dir, "order_reviews")
    target = f"{(raw_dir or default_raw_dir(spark, source_dir)).rstrip('/')}-round-trip/order_reviews"
    write_csv(reviews, target)
    return read_csv(spark, target, columns=RAW_TABLES["order_reviews"], multi_line=True)


def _rounded(fractions: dict | None, places: int = 4) -> dict:
    return {k: (None if v is None else round(v, places)) for k, v in (fractions or {}).items()}


def ingest_tables(
    spark: SparkSession, tables: dict[str, DataFrame], source_dir: str, raw_dir: str, report_path: str
) -> DataFrame:
    """Check every header, land each table as CSV, profile it and save the report.

    Nothing is written unless every table has its required columns. The report holds one
    small entry per table; it is gathered on the driver only to round the fractions the
    way the saved report shows them (4 places, half to even on the binary value).
    """
    require_columns(tables)

    def land_and_profile(item):
        name, df = item
        write_csv(df, f"{raw_dir.rstrip('/')}/{name}")
        return profiling.table_profile(df, name).collect()[0]

    # The tables are independent: their jobs run side by side and share the cluster.
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        rows = list(pool.map(land_and_profile, tables.items()))
    report = [
        {
            "table_name": r["table_name"],
            "source": table_path(source_dir, r["table_name"]),
            "destination": f"{raw_dir.rstrip('/')}/{r['table_name']}",
            "rows": r["rows"],
            "columns": r["columns"],
            "duplicates": r["duplicates"],
            "null_fractions": _rounded(r["null_fractions"]),
            "schema_valid": True,
        }
        for r in rows
    ]
    doc = json.dumps({"files": report}, sort_keys=False)
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(report_path)
    return spark.createDataFrame(
        [
            (r["table_name"], r["rows"], r["columns"], r["duplicates"], dict(r["null_fractions"] or {}), True)
            for r in rows
        ],
        REPORT_SCHEMA,
    )


def ingest_raw_tables(spark: SparkSession, source_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Validate, profile and land the nine raw tables; one report row per table."""
    target = raw_dir or default_raw_dir(spark, source_dir)
    return ingest_tables(
        spark, _raw_tables(spark, source_dir), source_dir, target, f"{target.rstrip('/')}/_report"
    )


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    """The saved ingestion report as rows (one per table)."""
    entry = (
        "files array<struct<table_name:string,source:string,destination:string,rows:bigint,"
        "columns:int,duplicates:bigint,null_fractions:map<string,double>,schema_valid:boolean>>"
    )
    doc = spark.read.text(report_path).select(F.from_json("value", entry).alias("d"))
    return doc.select(F.explode("d.files").alias("f")).select("f.*")


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.


def _missing_sql(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f'("{col}" IS NULL OR CAST("{col}" AS VARCHAR) IN ({tokens}))'


PROFILE_NULL_FRACTIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {_missing_sql(c)}) AS missing_count, "
    f"CAST(count(*) FILTER (WHERE {_missing_sql(c)}) AS DOUBLE) / nullif(count(*), 0) AS null_fraction "
    f"FROM {t}"
    for t, cols in RAW_TABLES.items()
    for c in cols
)

PROFILE_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicates FROM ("
    + "SELECT count(*) AS n FROM (SELECT "
    + ", ".join(f'CASE WHEN {_missing_sql(c)} THEN NULL ELSE "{c}" END AS "{c}"' for c in cols)
    + f" FROM {t}) GROUP BY "
    + ", ".join(f'"{c}"' for c in cols)
    + ")"
    for t, cols in RAW_TABLES.items()
)

REQUIRED_COLUMNS_CHECK_SQL = (
    "SELECT r.table_name, r.missing_column FROM (VALUES "
    + ", ".join(f"('{t}', '{c}')" for t, cols in RAW_TABLES.items() for c in cols)
    + ") AS r(table_name, missing_column) WHERE NOT EXISTS (SELECT 1 FROM information_schema.columns i "
    + "WHERE i.table_name = r.table_name AND i.column_name = r.missing_column)"
)

RAW_CSV_ROUND_TRIP_SQL = (
    "SELECT "
    + ", ".join(
        f'CASE WHEN {_missing_sql(c)} THEN NULL ELSE CAST("{c}" AS VARCHAR) END AS "{c}"'
        for c in RAW_TABLES["order_reviews"]
    )
    + " FROM order_reviews"
)
