"""One current row per order, kept up to date while its rows stream in.

Orders, payments and reviews arrive in any order, some of them weeks late and some of them
twice. Each becomes an event of its order. Two steps with keyed state turn events into rows:
the first lets every event through once, the second adds up an order's events. A batch hence
touches only the orders it brings news of; nothing that arrived earlier is read again.

Changed rows are saved per batch, and an order's latest one is its current row. A batch that is
repeated after a stop replaces its own files, so no event is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.coerce import trim_space
from marketlake.operators.cleaning import clean_order_payments, clean_order_reviews, clean_shop_orders

# Steps of an order and the times that show them, the furthest step first.
STEPS: tuple[tuple[str, str], ...] = (
    ("delivered", "order_delivered_customer_date"),
    ("shipped", "order_delivered_carrier_date"),
    ("approved", "order_approved_at"),
    ("purchased", "order_purchase_timestamp"),
)

STATUS_ROWS = (
    "order_id string, status string, step string, step_at timestamp_ntz, paid double, reviews long, batch long"
)

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def status_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/status"


def furthest_step() -> Column:
    """The furthest step whose time is usable, with that time; null if there is none."""
    reached = [
        F.when(F.col(time).isNotNull(), F.struct(F.lit(step).alias("step"), F.col(time).alias("step_at")))
        for step, time in STEPS
    ]
    return F.coalesce(*reached)


def order_events(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of ``shop_orders``, ``order_payments`` and ``order_reviews`` as events of their orders.

    ``kind`` and ``item`` tell an order's events apart; copies of a row are equal in both.
    """
    orders = clean_shop_orders(tables["shop_orders"]).withColumn("reached", furthest_step())
    placed = orders.select(
        "order_id",
        F.lit("order").alias("kind"),
        F.lit("").alias("item"),
        F.struct(F.lower(trim_space("order_status")).alias("status"), "reached.step", "reached.step_at").alias("placed"),
    )
    paid = clean_order_payments(tables["order_payments"]).select(
        "order_id",
        F.lit("payment").alias("kind"),
        F.col("payment_sequential").cast("string").alias("item"),
        F.col("payment_value").alias("paid"),
    )
    reviewed = clean_order_reviews(tables["order_reviews"]).select(
        "order_id", F.lit("review").alias("kind"), F.col("review_id").alias("item")
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (placed, paid, reviewed))


def order_status(events: DataFrame) -> DataFrame:
    """One row per order from its events, each event counted once; for tables and streams alike.

    While an order's own row is missing, ``status``, ``step`` and ``step_at`` are null.
    """
    once = events.dropDuplicates(["order_id", "kind", "item"])
    found = once.groupBy("order_id").agg(
        F.max("placed").alias("placed"),
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"),
        F.count_if(F.col("kind") == "review").alias("reviews"),
    )
    return found.select("order_id", "placed.status", "placed.step", "placed.step_at", "paid", "reviews")


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Start queries with RocksDB state, which isn't bound by an executor's memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def run_order_status_stream(
    spark: SparkSession, stream_dirs: Mapping[str, str], state_dir: str, max_files_per_batch: int = 1
) -> None:
    """Process every file now present in the stream folders, then stop.

    ``stream_dirs`` maps ``shop_orders``, ``order_payments`` and ``order_reviews`` to the folder
    whose sub-folders their files arrive in. Progress, state and rows are kept in ``state_dir``,
    so a later call goes on with the files that are new by then.
    """

    def arriving(folder: str) -> DataFrame:
        files = f"{folder.rstrip('/')}/*"
        stream = spark.readStream.schema(spark.read.parquet(files).schema)
        return stream.option("maxFilesPerTrigger", max_files_per_batch).parquet(files)

    def save(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{status_path(state_dir)}/batch={batch_id}")

    status = order_status(order_events({table: arriving(folder) for table, folder in stream_dirs.items()}))
    with _state_on_disk(spark):
        query = (
            status.writeStream.outputMode("update")
            .foreachBatch(save)
            .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def current_order_status(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current row of every order that the stream has seen."""
    saved = spark.read.schema(STATUS_ROWS).parquet(status_path(state_dir))
    row = F.struct(*[c for c in saved.columns if c not in ("order_id", "batch")])
    return saved.groupBy("order_id").agg(F.max_by(row, "batch").alias("row")).select("order_id", "row.*")
