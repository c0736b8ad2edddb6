"""Shared plumbing of the jobs: reading the inputs and locating the outputs."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.enrich import curate
from marketlake.schemas import CURATED_INPUTS
from marketlake.session import SHOP_CODEC, materialize, workspace_for
from marketlake.sources.tables import load_tables, table_path

_CURATED: dict[tuple[str, str], tuple[tuple, DataFrame]] = {}
_CURATED_LOCK = threading.Lock()


def curated_inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The eight tables of the curated build, headers checked."""
    return load_tables(spark, source_dir, CURATED_INPUTS)


def source_fingerprint(spark: SparkSession, source_dir: str, names=CURATED_INPUTS) -> tuple:
    """Number, bytes and a hash of names, sizes and times of the named tables' files.

    Spark lists the files and sums them up; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files = files.load([table_path(source_dir, name) for name in names])
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count("*"), F.sum("length"), F.sum(each)).first())


def source_files(spark: SparkSession, source_dir: str, names=CURATED_INPUTS) -> DataFrame:
    """Table, name, size and time of change of every file of the named tables."""
    found = None
    for name in names:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        files = files.load(table_path(source_dir, name)).select(
            F.lit(name).alias("table_name"),
            F.element_at(F.split("path", "/"), -1).alias("file_name"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
        found = files if found is None else found.unionByName(files)
    return found


def curated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curated table of ``source_dir``, computed once per application and reused.

    Every report, chart and model job consumes the same curated table, so it is computed
    from the raw tables once and saved as a Parquet table in the shared checkpoint folder;
    later jobs read that copy (pruning columns and pushing filters into its scan). The copy
    is reused only while the source files are unchanged (same names, sizes and modification
    times); otherwise it is rebuilt.
    """
    key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
    fingerprint = source_fingerprint(spark, source_dir)
    with _CURATED_LOCK:
        hit = _CURATED.get(key)
        if hit is not None and hit[0] == fingerprint:
            return hit[1]
        saved = materialize(curate(curated_inputs(spark, source_dir)), "curated", SHOP_CODEC)
        _CURATED[key] = (fingerprint, saved)
        return saved


def default_lake_dir(spark: SparkSession, source_dir: str) -> str:
    return f"{workspace_for(spark, source_dir)}/lake"


def default_raw_dir(spark: SparkSession, source_dir: str) -> str:
    return f"{workspace_for(spark, source_dir)}/raw"


def default_model_dir(spark: SparkSession, source_dir: str) -> str:
    return f"{workspace_for(spark, source_dir)}/model/delivery_forest"


def default_warehouse(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    """Warehouse namespace name and location for one source folder."""
    ws = workspace_for(spark, source_dir)
    return f"marketplace_{ws.rsplit('/', 1)[-1]}", f"{ws}/warehouse"
