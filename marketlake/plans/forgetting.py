"""Removal of personal data from a stored copy of the tables and the lake built from it.

Parquet files can't be changed in place, so a table is written anew without the removed values.
The new rows are first saved beside the table, complete and already without these values, and
then replace it. If the job dies in between, its next run restores the table from there.

The order of the steps makes a stopped run safe to repeat: reviews come first, as they are found
through the persons of the customer table, then the customers, then the curated lake, which is
rebuilt whenever it wasn't made from the files that the copy holds now.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import forgetting
from marketlake.plans.common import curated_inputs, source_files
from marketlake.plans.curated import is_current
from marketlake.plans.incremental import build_partitioned
from marketlake.session import SHOP_CODEC, delete_folder, exclusive, materialize, path_exists
from marketlake.sources.tables import read_table, table_path


def forget_inactive_persons(
    spark: SparkSession, store_dir: str, lake_dir: str, cutoff: datetime.datetime
) -> DataFrame:
    """Forget who hasn't ordered since ``cutoff``; returns the customer table as stored afterwards.

    ``store_dir`` holds the raw tables, each in a folder of its own, and is changed: inactive persons
    lose their identity, postal prefix and city, and their reviews lose title and message.
    ``lake_dir`` is rebuilt from it. No file of either keeps a removed value. Every row stays, so
    revenue per month and state doesn't change. A second run changes nothing.
    """
    with exclusive(store_dir):
        for name in ("order_reviews", "customers"):
            _restore(spark, store_dir, name)
        orders, customers = (read_table(spark, store_dir, name) for name in ("shop_orders", "customers"))
        # Account ids only: this copy lies outside the store and may outlive the job.
        accounts = materialize(forgetting.inactive_accounts(orders, customers, cutoff), "inactive-accounts")
        if not accounts.isEmpty():
            reviews = read_table(spark, store_dir, "order_reviews")
            _replace(forgetting.without_review_texts(reviews, orders, accounts), store_dir, "order_reviews")
            _replace(forgetting.without_personal_data(customers, accounts), store_dir, "customers")
        if not is_current(spark, store_dir, lake_dir):
            files = materialize(source_files(spark, store_dir), "source-files")
            build_partitioned(curated_inputs(spark, store_dir), lake_dir, files)
    return read_table(spark, store_dir, "customers")


def _staged_path(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/_replacing/{name}"


def _is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _replace(rows: DataFrame, store_dir: str, name: str) -> None:
    """Replace a table by rows that may be computed from it."""
    spark, staged = rows.sparkSession, _staged_path(store_dir, name)
    rows.write.mode("overwrite").parquet(staged, compression=SHOP_CODEC)
    saved = spark.read.schema(rows.schema).parquet(staged)
    saved.write.mode("overwrite").parquet(table_path(store_dir, name), compression=SHOP_CODEC)
    delete_folder(spark, staged)


def _restore(spark: SparkSession, store_dir: str, name: str) -> None:
    """Finish a replacement during which an earlier run died."""
    path, staged = table_path(store_dir, name), _staged_path(store_dir, name)
    if _is_complete(spark, staged) and not _is_complete(spark, path):
        spark.read.parquet(staged).write.mode("overwrite").parquet(path, compression=SHOP_CODEC)
