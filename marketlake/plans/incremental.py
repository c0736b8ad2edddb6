"""Incremental refresh of the partitioned curated copy, month by month.

A curated row belongs to exactly one purchase (year, month), and every measure of a row
depends only on orders of that month (with their lines, payments and reviews). So when new
order rows arrive, only the months they fall in can change: those months are recomputed
exactly from all rows known so far and written with a dynamic partition overwrite, and all
other month folders are left untouched. Late rows of an old month simply make that month
one of the recomputed ones; a rerun after a stop recomputes the same months to the same
result, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.coerce import timestamp_or_null
from marketlake.functions.measures import order_month, order_year
from marketlake.operators.enrich import curate
from marketlake.sources import lake


def order_months(orders: DataFrame) -> DataFrame:
    """Distinct purchase (year, month) of the given order rows, (0, 0) for unknown times."""
    stamped = orders.select(timestamp_or_null("order_purchase_timestamp").alias("order_purchase_timestamp"))
    return stamped.select(order_year().alias("order_year"), order_month().alias("order_month")).distinct()


def month_list(orders: DataFrame) -> list[tuple[int, int]]:
    """The purchase months of some order rows, gathered as a short list.

    Its length is bounded by the purchase span (a few dozen months), whatever the rows.
    """
    return sorted((int(r[0]), int(r[1])) for r in order_months(orders).collect())


def in_months(months: Sequence[tuple[int, int]], year: Column, month: Column) -> Column:
    """Predicate: (year, month) is one of ``months`` (one set lookup on ``year*100+month``)."""
    return (year * F.lit(100) + month).isin([y * 100 + m for y, m in months])


def orders_in_months(orders: DataFrame, months: Sequence[tuple[int, int]]) -> DataFrame:
    """The order rows whose purchase month is one of ``months``."""
    stamped = orders.withColumn("__ts", timestamp_or_null("order_purchase_timestamp"))
    keyed = stamped.withColumns({"__y": order_year("__ts"), "__m": order_month("__ts")})
    return keyed.where(in_months(months, F.col("__y"), F.col("__m"))).drop("__ts", "__y", "__m")


def restrict_to_orders(tables: Mapping[str, DataFrame], orders: DataFrame) -> dict[str, DataFrame]:
    """The curated inputs cut down to the given orders (lines, payments, reviews by order id).

    Semi-joins keep each order-keyed table to the rows that can reach the recomputed
    months, so the later joins and aggregates shuffle only those rows. Order ids are
    declared non-null, so plain equality is exact.
    """
    ids = orders.select("order_id").distinct()
    out = dict(tables)
    out["shop_orders"] = orders
    for name in ("order_items", "order_payments", "order_reviews"):
        out[name] = tables[name].join(ids, "order_id", "left_semi")
    return out


def months_curated(tables: Mapping[str, DataFrame], months: Sequence[tuple[int, int]]) -> DataFrame:
    """Exact curated rows of the given months from all the rows in ``tables``."""
    orders = orders_in_months(tables["shop_orders"], months)
    return curate(restrict_to_orders(tables, orders))


def build_partitioned(
    tables: Mapping[str, DataFrame], lake_dir: str, files: DataFrame | None = None
) -> str:
    """A full build of the lake (replacing any earlier one); see :func:`refresh_months` for ``files``."""
    path = lake.write_partitioned(curate(tables), lake_dir)
    _publish(next(iter(tables.values())).sparkSession, lake_dir, files)
    return path


def _publish(spark: SparkSession, lake_dir: str, files: DataFrame | None) -> None:
    """Bring the flat copy, the catalog and the list of source files in line with the partitions."""
    lake.write_curated(lake.read_partitioned(spark, lake_dir), lake_dir)
    lake.write_catalog(lake.partition_catalog(spark, lake_dir), lake_dir)
    lake.write_source_files(spark.createDataFrame([], lake.SOURCE_FILES) if files is None else files, lake_dir)


def refresh_months(
    tables: Mapping[str, DataFrame],
    new_orders: DataFrame,
    lake_dir: str,
    files: DataFrame | None = None,
) -> list[tuple[int, int]]:
    """Rewrite the month partitions touched by ``new_orders``; returns the months rewritten.

    ``tables`` must already include ``new_orders`` among its order rows. The flat copy and the
    catalog follow, so the whole lake equals a full build. ``files`` lists the files that
    ``tables`` were read from (see :func:`marketlake.plans.common.source_files`) and is kept with
    the lake. Without it the list becomes empty, and readers won't take the lake for current.
    """
    months = month_list(new_orders)
    if months:
        lake.replace_partitions(months_curated(tables, months), lake_dir)
        _publish(new_orders.sparkSession, lake_dir, files)
    return months
