"""The curated table kept current from streamed order, line, payment and review rows.

One Structured Streaming query reads the four growing tables (as file streams, in arrival
order) as a single union, so one checkpoint tracks progress for all of them. Each
micro-batch is handled by ``foreachBatch``:

1. Its rows are landed, table by table, under ``landed/<table>/batch=<id>`` with overwrite
   mode, so a batch replayed after a failure replaces its own files instead of adding a
   second copy.
2. The purchase months it touches are found: those of its order rows, and those of the
   known orders its lines, payments and reviews belong to. Rows of an order that has not
   arrived yet wait in the landing zone and count when the order arrives.
3. Those months are recomputed exactly from everything landed so far (plus the customer,
   product, seller and translation lookups) and replace their partitions of the curated
   copy. Late rows therefore update their own, older month, and none is dropped.
4. Two small per-month summaries (revenue, and the quality-rule counts) are rewritten for
   the same months, giving the running revenue per month and the latest quality state.

A restart resumes from the checkpoint; recomputing a month is idempotent, so a replayed
batch neither loses nor double-counts rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.quality import CURATED_RULES
from marketlake.functions.coerce import timestamp_or_null
from marketlake.functions.measures import order_month, order_year
from marketlake.operators.enrich import curate
from marketlake.plans.incremental import in_months, month_list, restrict_to_orders
from marketlake.schemas import PARTITION_COLUMNS, STREAMED_TABLES
from marketlake.sources import lake
from marketlake.session import path_exists

_TABLE = "__table"


def landed_path(state_dir: str, table: str) -> str:
    return f"{state_dir.rstrip('/')}/landed/{table}"


def month_revenue_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/month_revenue"


def month_quality_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/month_quality"


def _files(folder: str) -> str:
    """Files arrive in sub-folders of the table's folder (one per delivered batch)."""
    return f"{folder.rstrip('/')}/*"


def stream_schemas(spark: SparkSession, stream_dirs: Mapping[str, str]) -> dict[str, T.StructType]:
    """Schemas of the streamed tables, taken from the files delivered so far."""
    return {t: spark.read.parquet(_files(d)).schema for t, d in stream_dirs.items()}


def union_stream(spark: SparkSession, stream_dirs: Mapping[str, str], max_files: int = 1) -> DataFrame:
    """One streaming DataFrame over the four growing tables, tagged with their table name."""
    schemas = stream_schemas(spark, stream_dirs)
    parts = []
    for table in STREAMED_TABLES:
        s = (
            spark.readStream.schema(schemas[table])
            .option("maxFilesPerTrigger", max_files)
            .parquet(_files(stream_dirs[table]))
        )
        parts.append(s.withColumn(_TABLE, F.lit(table)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _landed(spark: SparkSession, state_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """Everything landed so far for one table (all batches)."""
    path = landed_path(state_dir, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _landed_orders_of_months(
    spark: SparkSession, state_dir: str, schema: T.StructType, months: list[tuple[int, int]]
) -> DataFrame:
    """Landed order rows of the given purchase months, reading only those month folders."""
    landed = spark.read.parquet(landed_path(state_dir, "shop_orders"))
    return landed.where(in_months(months, F.col("order_year"), F.col("order_month"))).select(*schema.names)


def _month_summaries(curated_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    revenue = curated_rows.groupBy(*PARTITION_COLUMNS).agg(F.sum("monthly_revenue").alias("revenue"))
    aggs = [F.count(F.lit(1)).alias("element_count")]
    for i, (rule, col, kind, lo, hi) in enumerate(CURATED_RULES):
        c = F.col(col)
        missing = (c.isNull() | F.isnan(c)) if kind == "double" else c.isNull()
        aggs.append(F.count_if(missing).alias(f"missing_{i}"))
        if rule == "between":
            aggs.append(F.count_if(~missing & ~c.between(F.lit(lo), F.lit(hi))).alias(f"outside_{i}"))
    quality = curated_rows.groupBy(*PARTITION_COLUMNS).agg(*aggs)
    return revenue, quality


def _replace_months(path: str, fresh: DataFrame) -> None:
    """Rewrite the month rows of a small per-month table (dynamic partition overwrite)."""
    (
        fresh.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(path)
    )


def process_batch(
    batch: DataFrame,
    batch_id: int,
    *,
    lookups: Mapping[str, DataFrame],
    schemas: Mapping[str, T.StructType],
    state_dir: str,
    lake_dir: str,
) -> None:
    """Land one micro-batch and recompute the purchase months it touches."""
    spark = batch.sparkSession
    for table in STREAMED_TABLES:
        rows = batch.where(F.col(_TABLE) == table).select(*schemas[table].names)
        target = f"{landed_path(state_dir, table)}/batch={batch_id}"
        if table == "shop_orders":
            # Order rows land by purchase month, so a month's recompute reads only its folders.
            with_month = rows.withColumn("__ts", timestamp_or_null("order_purchase_timestamp"))
            with_month = with_month.withColumns(
                {"order_year": order_year("__ts"), "order_month": order_month("__ts")}
            ).drop("__ts")
            with_month.write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(target)
        else:
            rows.write.mode("overwrite").parquet(target)
    # From here on the batch is read back from its landed files, never recomputed. A table
    # without rows in the batch may have no file there; its known schema makes it empty.
    this_batch = {
        t: spark.read.schema(schemas[t])
        .parquet(f"{landed_path(state_dir, t)}/batch={batch_id}")
        .select(*schemas[t].names)
        for t in STREAMED_TABLES
    }
    landed = {t: _landed(spark, state_dir, t, schemas[t]) for t in STREAMED_TABLES}

    touched_ids = reduce(
        DataFrame.unionByName,
        [this_batch[t].select("order_id") for t in ("order_items", "order_payments", "order_reviews")],
    ).distinct()
    known = landed["shop_orders"].join(touched_ids, "order_id", "left_semi")
    # The touched months are a short list (bounded by the purchase span), fixed once here
    # so every write of this batch covers the same months.
    months = month_list(this_batch["shop_orders"].unionByName(known))
    if not months:
        return
    orders = _landed_orders_of_months(spark, state_dir, schemas["shop_orders"], months)
    tables = restrict_to_orders({**lookups, **landed}, orders)
    lake.replace_partitions(curate(tables), lake_dir)
    revenue, quality = _month_summaries(lake.read_month_list(spark, lake_dir, months))
    _replace_months(month_revenue_path(state_dir), revenue)
    _replace_months(month_quality_path(state_dir), quality)


def run_curated_stream(
    spark: SparkSession,
    stream_dirs: Mapping[str, str],
    lookups: Mapping[str, DataFrame],
    lake_dir: str,
    state_dir: str,
    max_files_per_batch: int = 1,
) -> None:
    """Process every file now present in the stream folders, then stop.

    ``stream_dirs`` maps each of the four growing tables to the folder its files arrive
    in; ``lookups`` holds the customers, products, sellers and translation tables. Progress
    is kept in ``state_dir/checkpoint``, so calling this again later (or after a failure)
    resumes with the files not yet processed.
    """
    schemas = stream_schemas(spark, stream_dirs)
    stream = union_stream(spark, stream_dirs, max_files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, lookups=lookups, schemas=schemas, state_dir=state_dir, lake_dir=lake_dir)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def streamed_curated(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The curated table maintained by the stream."""
    return lake.read_partitioned(spark, lake_dir)


def streamed_revenue_by_month(spark: SparkSession, state_dir: str) -> DataFrame:
    """Running revenue per purchase month."""
    df = spark.read.parquet(month_revenue_path(state_dir))
    return df.select(
        F.col("order_year").cast("int"), F.col("order_month").cast("int"), "revenue"
    ).orderBy("order_year", "order_month")


def streamed_quality(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest state of the three curated-table expectations (sums over months)."""
    per_month = spark.read.parquet(month_quality_path(state_dir))
    sums = per_month.agg(*[F.sum(c).alias(c) for c in per_month.columns if c not in PARTITION_COLUMNS])
    n = F.coalesce(F.col("element_count"), F.lit(0))
    entries = []
    for i, (rule, col, _, _, _) in enumerate(CURATED_RULES):
        miss = F.coalesce(F.col(f"missing_{i}"), F.lit(0))
        if rule == "between":
            bad = F.coalesce(F.col(f"outside_{i}"), F.lit(0))
            base = n - miss
        else:
            bad, base = miss, n
        entries.append(
            F.struct(
                F.lit(rule).alias("rule"),
                F.lit(col).alias("column_name"),
                n.cast("long").alias("element_count"),
                miss.cast("long").alias("missing_count"),
                bad.cast("long").alias("unexpected_count"),
                F.when(base > 0, F.lit(100.0) * bad / base).otherwise(F.lit(0.0)).alias("unexpected_percent"),
                (bad == 0).alias("success"),
            )
        )
    rows = sums.select(F.explode(F.array(*entries)).alias("r")).select("r.*")
    # Three rows only: a window over all of them is trivially small.
    return rows.withColumn("suite_success", F.bool_and("success").over(Window.partitionBy()))
