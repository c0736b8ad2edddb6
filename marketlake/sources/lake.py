"""The curated lake: a flat Parquet copy, a copy partitioned by purchase month, a catalog.

Layout under one lake folder (any Hadoop-compatible URI):

* ``curated/``: the curated table, replaced on each full build.
* ``processed/order_year=Y/order_month=M/``: the same rows partitioned by month, replaced
  as a whole on a full build, or month by month on an incremental refresh.
* ``sources/``: the files that the curated table was built from, one row each.
* ``catalog/``: a JSON document ``{"partitions": [{order_year, order_month, path}, ...]}``.

Writes use Spark's overwrite mode: a failed run can leave a partial ``_temporary`` folder,
and the next run replaces it along with the old copy, leaving exactly one complete copy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.schemas import CURATED_COLUMNS, CURATED_SCHEMA, PARTITION_COLUMNS
from marketlake.session import SHOP_CODEC

SOURCE_FILES = "table_name string, file_name string, size_bytes long, modified_at timestamp"


def curated_path(lake_dir: str) -> str:
    return f"{lake_dir.rstrip('/')}/curated"


def processed_path(lake_dir: str) -> str:
    return f"{lake_dir.rstrip('/')}/processed"


def catalog_path(lake_dir: str) -> str:
    return f"{lake_dir.rstrip('/')}/catalog"


def source_files_path(lake_dir: str) -> str:
    return f"{lake_dir.rstrip('/')}/sources"


def partition_location(processed: str, year_col: str = "order_year", month_col: str = "order_month"):
    """Column expression for the folder of a row's (year, month) partition."""
    return F.format_string(
        f"{processed.rstrip('/')}/order_year=%d/order_month=%d", F.col(year_col), F.col(month_col)
    )


def in_curated_order(df: DataFrame) -> DataFrame:
    """Reselect the curated columns in their order and types (partition columns read last)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CURATED_SCHEMA.fields])


def write_curated(curated: DataFrame, lake_dir: str) -> str:
    """Replace the flat curated copy; returns its location."""
    path = curated_path(lake_dir)
    curated.select(*CURATED_COLUMNS).write.mode("overwrite").parquet(path, compression=SHOP_CODEC)
    return path


def write_source_files(files: DataFrame, lake_dir: str) -> None:
    """Replace the list of files that the curated table was built from."""
    files.coalesce(1).write.mode("overwrite").parquet(source_files_path(lake_dir))


def layout_for_partitions(curated: DataFrame) -> DataFrame:
    """Group rows by month before a partitioned write, splitting oversized months.

    The rebalance hint hashes rows on (year, month), so each task writes one month folder
    instead of a small file in every month, and adaptive execution splits a month that is
    too large into several tasks (and merges tiny ones). Unlike a range repartition it
    needs no sampling pass, so the rows being written are computed once.
    """
    return curated.hint("rebalance", *PARTITION_COLUMNS)


def write_partitioned(curated: DataFrame, lake_dir: str) -> str:
    """Replace the whole partitioned copy (static overwrite); returns its location."""
    path = processed_path(lake_dir)
    (
        layout_for_partitions(curated.select(*CURATED_COLUMNS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path, compression=SHOP_CODEC)
    )
    return path


def replace_partitions(rows: DataFrame, lake_dir: str) -> str:
    """Rewrite only the (year, month) partitions present in ``rows`` (dynamic overwrite).

    Partitions without rows in ``rows`` are left untouched.
    """
    path = processed_path(lake_dir)
    (
        layout_for_partitions(rows.select(*CURATED_COLUMNS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path, compression=SHOP_CODEC)
    )
    return path


def partition_catalog(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per partition of the partitioned copy, in numeric order, with its location.

    Built from the partitioned copy itself (only the partition columns are read, which
    the scan answers from the folder names), so every listed path exists.
    """
    processed = processed_path(lake_dir)
    parts = spark.read.parquet(processed).select(*PARTITION_COLUMNS).distinct()
    return parts.select(
        F.col("order_year").cast("int").alias("order_year"),
        F.col("order_month").cast("int").alias("order_month"),
        partition_location(processed).alias("path"),
    ).orderBy("order_year", "order_month")


def write_catalog(catalog: DataFrame, lake_dir: str) -> str:
    """Save the catalog as one JSON document with the entries under ``partitions``.

    The catalog has one entry per month of the fixed purchase span, so gathering it into a
    single document is bounded.
    """
    path = catalog_path(lake_dir)
    doc = catalog.agg(
        F.sort_array(F.collect_list(F.struct("order_year", "order_month", "path"))).alias("partitions")
    ).select(F.to_json(F.struct("partitions")).alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)
    return path


def read_catalog(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The saved catalog as rows (year, month, path)."""
    schema = "partitions array<struct<order_year:int,order_month:int,path:string>>"
    doc = spark.read.text(catalog_path(lake_dir)).select(F.from_json("value", schema).alias("d"))
    return doc.select(F.explode("d.partitions").alias("p")).select("p.*")


def load_curated_or_empty(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The curated table, or an empty table of the curated schema if it was never written.

    Only a missing location gives the empty result; any other read failure is raised.
    """
    try:
        df = spark.read.parquet(curated_path(lake_dir))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], CURATED_SCHEMA)
        raise
    return in_curated_order(df)


def read_months(
    spark: SparkSession, lake_dir: str, year: int, months: Iterable[int]
) -> DataFrame:
    """Curated rows of the given months of one year, read from their partitions only.

    The filter is on partition columns, so the scan lists and opens only those folders.
    """
    df = spark.read.parquet(processed_path(lake_dir))
    picked = df.where((F.col("order_year") == F.lit(year)) & F.col("order_month").isin(list(months)))
    return in_curated_order(picked)


def read_partitioned(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All rows of the partitioned copy in curated column order."""
    return in_curated_order(spark.read.parquet(processed_path(lake_dir)))


def read_month_list(spark: SparkSession, lake_dir: str, months: Iterable[tuple[int, int]]) -> DataFrame:
    """Curated rows of an explicit list of (year, month) pairs, from those partitions only."""
    cond = F.lit(False)
    for year, month in months:
        cond = cond | ((F.col("order_year") == F.lit(int(year))) & (F.col("order_month") == F.lit(int(month))))
    df = spark.read.parquet(processed_path(lake_dir))
    return in_curated_order(df.where(cond))
