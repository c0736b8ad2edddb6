"""Profiles of raw tables: required columns, missing values and whole-row repeats.

A value is missing when it is null, NaN (floating point) or, for text, exactly one of the
missing-value tokens of :data:`marketlake.functions.coerce.MISSING_TOKENS`. For repeats,
missing values compare equal to each other and all other text compares exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.coerce import is_missing, null_missing
from marketlake.session import materialize
from marketlake.sources.tables import missing_columns_by_table



def _typed_columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def required_columns_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (table, missing required column); empty when every header is complete.

    Only schemas are consulted, so no table is scanned.
    """
    rows = [(t, c) for t, cols in missing_columns_by_table(tables).items() for c in cols]
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("missing_column", T.StringType())]
    )
    return spark.createDataFrame(rows, schema)


def missing_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Missing count and fraction per column, from one aggregate pass with no shuffle.

    Returns (table_name, column_name, rows, missing_count, null_fraction); the fraction is
    unrounded and null for an empty table.
    """
    cols = _typed_columns(df)
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(F.col(f"`{c}`"), t)).alias(f"__m{i}") for i, (c, t) in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("missing_count"))
            for i, (c, _) in enumerate(cols)
        ]
    )
    long = agg.select(F.col("__rows").alias("rows"), F.explode(entries).alias("e"))
    return long.select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("rows").cast("long").alias("rows"),
        F.col("e.missing_count").cast("long").alias("missing_count"),
        F.try_divide(F.col("e.missing_count").cast("double"), F.col("rows")).alias("null_fraction"),
    )


def normalised_rows(df: DataFrame) -> DataFrame:
    """The table with every missing value replaced by null (so all of them compare equal)."""
    return df.select(*[null_missing(F.col(f"`{c}`"), t).alias(c) for c, t in _typed_columns(df)])


def _full_row_duplicates(rows: DataFrame) -> DataFrame:
    groups = rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns]).count()
    return groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicates"))


def duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """Rows equal in every column to an earlier row: per group of equal rows, size minus one.

    Exact, in two phases so that wide rows (free text) are not all shuffled:

    1. Each (normalised) row is reduced to a 96-bit hash and rows are counted per hash;
       only these small keys are shuffled, combined map-side.
    2. Rows whose hash occurs more than once are candidates; only they are grouped on
       their full content, which decides exactly (a shared hash alone never counts).

    The repeated hashes are saved, so the join can split the copies of one row among tasks;
    a group of copies then collapses map-side to one partial row per task.
    """
    rows = normalised_rows(df)
    cols = [F.col(f"`{c}`") for c in rows.columns]
    keyed = rows.withColumns({"__h1": F.xxhash64(*cols), "__h2": F.hash(*cols)})
    repeated = (
        keyed.groupBy("__h1", "__h2").count().where(F.col("count") > 1).select("__h1", "__h2")
    )
    repeated = materialize(repeated, "repeated-rows")
    suspects = keyed.join(repeated, ["__h1", "__h2"], "left_semi").drop("__h1", "__h2")
    result = _full_row_duplicates(suspects)
    return result.select(F.lit(table_name).alias("table_name"), "duplicates")


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One-row profile: rows, columns, duplicates and missing counts per column.

    Row and missing counts come from one aggregate pass without a shuffle; duplicates from
    :func:`duplicate_count`, which shuffles row hashes rather than whole rows.
    """
    cols = df.columns
    long = missing_counts(df, table_name)
    summary = long.groupBy("table_name").agg(
        F.max("rows").alias("rows"),
        F.map_from_entries(F.collect_list(F.struct("column_name", "missing_count"))).alias("missing_counts"),
        F.map_from_entries(F.collect_list(F.struct("column_name", "null_fraction"))).alias("null_fractions"),
    )
    dups = duplicate_count(df, table_name)
    joined = summary.join(dups, "table_name")
    return joined.select(
        "table_name",
        F.col("rows").cast("long").alias("rows"),
        F.lit(len(cols)).cast("int").alias("columns"),
        "duplicates",
        "missing_counts",
        "null_fractions",
    )
