"""Jobs of the curated build: cleaning, enrichment, the lake and its readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import cleaning
from marketlake.operators.enrich import orders_enriched as enrich
from marketlake.plans.common import (
    curated_inputs,
    curated_rows,
    default_lake_dir,
    source_files,
)
from marketlake.sources import lake
from marketlake.session import exclusive, materialize, path_exists
from marketlake.sources.tables import read_table

# Sample month selection of the month-slice reader: the first half of 2018.
SLICE_YEAR = 2018
SLICE_MONTHS = (1, 2, 3, 4, 5, 6)


def clean_shop_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with their five timestamp texts parsed (bad values null)."""
    return cleaning.clean_shop_orders(read_table(spark, source_dir, "shop_orders"))


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with the postal prefix as a whole number (bad values 0)."""
    return cleaning.clean_customers(read_table(spark, source_dir, "customers"))


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item lines with numeric price and freight (bad values 0)."""
    return cleaning.clean_order_items(read_table(spark, source_dir, "order_items"))


def clean_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments with a numeric value (bad values 0)."""
    return cleaning.clean_order_payments(read_table(spark, source_dir, "order_payments"))


def clean_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with a numeric score and parsed dates; comment text untouched."""
    return cleaning.clean_order_reviews(read_table(spark, source_dir, "order_reviews"))


def orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide joined row set with derived measures (one row per join result)."""
    return enrich(curated_inputs(spark, source_dir))


def build_curated_lake(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean, join and aggregate the raw tables, then write the lake; returns the curated rows.

    Every header is checked before anything is written. The curated table is computed
    once (or taken from the application's saved copy for unchanged sources), written flat,
    and the partitioned copy and catalog are made from that copy. The list of source files
    comes last, so a lake that a failed build left behind doesn't pass for a current one.
    """
    target = lake_dir or default_lake_dir(spark, source_dir)
    files = materialize(source_files(spark, source_dir), "source-files")
    rows = curated_rows(spark, source_dir)
    with exclusive(target):
        lake.write_curated(rows, target)
        flat = lake.in_curated_order(spark.read.parquet(lake.curated_path(target)))
        lake.write_partitioned(flat, target)
        lake.write_catalog(lake.partition_catalog(spark, target), target)
        lake.write_source_files(files, target)
    return lake.in_curated_order(rows)


def is_current(spark: SparkSession, source_dir: str, lake_dir: str) -> bool:
    """Whether the lake was built from the files that ``source_dir`` holds now.

    The lake keeps the list of its source files, so any later application can tell.
    """
    if not path_exists(spark, lake.source_files_path(lake_dir)):
        return False
    now, then = source_files(spark, source_dir), spark.read.parquet(lake.source_files_path(lake_dir))
    return now.exceptAll(then).isEmpty() and then.exceptAll(now).isEmpty()


def _built_lake(spark: SparkSession, source_dir: str) -> str:
    """The lake of ``source_dir``, built only if it is absent or its sources changed."""
    target = default_lake_dir(spark, source_dir)
    if not is_current(spark, source_dir, target):
        build_curated_lake(spark, source_dir, target)
    return target


def load_curated_or_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the curated table as consumers do."""
    target = _built_lake(spark, source_dir)
    return lake.load_curated_or_empty(spark, target)


def partition_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The saved partition catalog of the lake."""
    target = _built_lake(spark, source_dir)
    return lake.read_catalog(spark, target)


def curated_source_fingerprint(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """The files that the stored curated table was built from, as they were then.

    A consumer who finds one of them added, gone or different knows that the lake is stale. The
    lake is built only if there is none.
    """
    target = lake_dir or default_lake_dir(spark, source_dir)
    if not path_exists(spark, lake.source_files_path(target)):
        build_curated_lake(spark, source_dir, target)
    # Saved, so that a later rebuild doesn't change these rows.
    return materialize(spark.read.parquet(lake.source_files_path(target)), "built-from")


def curated_month_slice(
    spark: SparkSession,
    source_dir: str,
    year: int = SLICE_YEAR,
    months: tuple[int, ...] = SLICE_MONTHS,
) -> DataFrame:
    """Read the selected months from their partitions only."""
    target = _built_lake(spark, source_dir)
    return lake.read_months(spark, target, year, months)


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their
# names. It states the same results the literal way: every join is done row by row, in
# the documented order, and the fan-out rows are aggregated as they are. Tests compare
# the jobs above with it.


def _trimmed(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def time_sql(col: str) -> str:
    t = _trimmed(col)
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
    return f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS TIMESTAMP) END"


def number_sql(col: str) -> str:
    t = _trimmed(col)
    pattern = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
    v = f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _number_or_zero_sql(col: str) -> str:
    return f"coalesce({number_sql(col)}, 0.0)"


_ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

CLEAN_TABLES_SQL_CTES = f"""
clean_shop_orders AS (
  SELECT order_id, customer_id, order_status,
    {", ".join(f"{time_sql(c)} AS {c}" for c in _ORDER_TIMES)}
  FROM shop_orders
),
clean_customers AS (
  SELECT customer_id, customer_unique_id,
    CAST(coalesce(TRY_CAST(trunc({_number_or_zero_sql('customer_zip_code_prefix')}) AS BIGINT), 0) AS BIGINT)
      AS customer_zip_code_prefix,
    customer_city, customer_state
  FROM customers
),
clean_order_items AS (
  SELECT order_id, CAST(order_item_id AS BIGINT) AS order_item_id, product_id, seller_id,
    shipping_limit_date, {_number_or_zero_sql('price')} AS price, {_number_or_zero_sql('freight_value')} AS freight_value
  FROM order_items
),
clean_order_payments AS (
  SELECT order_id, CAST(payment_sequential AS BIGINT) AS payment_sequential, payment_type,
    CAST(payment_installments AS BIGINT) AS payment_installments,
    {_number_or_zero_sql('payment_value')} AS payment_value
  FROM order_payments
),
clean_order_reviews AS (
  SELECT review_id, order_id, {_number_or_zero_sql('review_score')} AS review_score,
    review_comment_title, review_comment_message,
    {time_sql('review_creation_date')} AS review_creation_date,
    {time_sql('review_answer_timestamp')} AS review_answer_timestamp
  FROM order_reviews
)"""

CURATED_SQL_CTES = (
    "WITH "
    + CLEAN_TABLES_SQL_CTES
    + """,
j_customers AS (
  SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
    o.order_purchase_timestamp, o.order_delivered_customer_date
  FROM clean_shop_orders o
  LEFT JOIN customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
),
j_items AS (
  SELECT j.*, i.product_id, i.seller_id, i.price, i.freight_value
  FROM j_customers j LEFT JOIN clean_order_items i ON j.order_id IS NOT DISTINCT FROM i.order_id
),
j_payments AS (
  SELECT j.* FROM j_items j LEFT JOIN order_payments p ON j.order_id IS NOT DISTINCT FROM p.order_id
),
j_reviews AS (
  SELECT j.*, r.review_score
  FROM j_payments j LEFT JOIN clean_order_reviews r ON j.order_id IS NOT DISTINCT FROM r.order_id
),
j_products AS (
  SELECT j.*, p.product_category_name
  FROM j_reviews j LEFT JOIN products p ON j.product_id IS NOT DISTINCT FROM p.product_id
),
j_sellers AS (
  SELECT j.* FROM j_products j LEFT JOIN sellers s ON j.seller_id IS NOT DISTINCT FROM s.seller_id
),
enriched AS (
  SELECT j.order_id, j.customer_id, j.customer_unique_id, j.customer_city, j.customer_state,
    j.seller_id, j.product_id, j.product_category_name, t.product_category_name_english,
    j.price, j.freight_value, j.review_score,
    coalesce(j.price, 0) + coalesce(j.freight_value, 0) AS total_order_value,
    coalesce(date_diff('microsecond', j.order_purchase_timestamp, j.order_delivered_customer_date)
      / 86400000000.0, 0.0) AS delivery_days,
    CAST(coalesce(year(j.order_purchase_timestamp), 0) AS INTEGER) AS order_year,
    CAST(coalesce(month(j.order_purchase_timestamp), 0) AS INTEGER) AS order_month
  FROM j_sellers j
  LEFT JOIN category_translation t
    ON j.product_category_name IS NOT DISTINCT FROM t.product_category_name
),
curated AS (
  SELECT order_year, order_month, customer_id, customer_unique_id, customer_city, customer_state,
    seller_id, product_id, product_category_name_english,
    coalesce(sum(total_order_value), 0.0) AS monthly_revenue,
    coalesce(avg(delivery_days), 0.0) AS avg_delivery_days,
    coalesce(avg(review_score), 0.0) AS review_score_avg,
    coalesce(sum(total_order_value), 0.0) AS customer_lifetime_value
  FROM enriched
  GROUP BY order_year, order_month, customer_id, customer_unique_id, customer_city,
    customer_state, seller_id, product_id, product_category_name_english
),
fact AS (
  SELECT 'order_' || CAST(row_number() OVER (ORDER BY order_year ASC NULLS LAST,
      order_month ASC NULLS LAST, customer_id ASC NULLS LAST, customer_unique_id ASC NULLS LAST,
      customer_city ASC NULLS LAST, customer_state ASC NULLS LAST, seller_id ASC NULLS LAST,
      product_id ASC NULLS LAST, product_category_name_english ASC NULLS LAST) - 1 AS VARCHAR)
      AS order_id,
    customer_id, customer_unique_id, customer_city, customer_state, seller_id, product_id,
    product_category_name_english, monthly_revenue AS total_order_value,
    avg_delivery_days AS delivery_days, review_score_avg, monthly_revenue,
    customer_lifetime_value, order_year, order_month
  FROM curated
)
"""
)

CLEAN_SHOP_ORDERS_SQL = "WITH " + CLEAN_TABLES_SQL_CTES + "\nSELECT * FROM clean_shop_orders"
CLEAN_CUSTOMERS_SQL = "WITH " + CLEAN_TABLES_SQL_CTES + "\nSELECT * FROM clean_customers"
CLEAN_ORDER_ITEMS_SQL = "WITH " + CLEAN_TABLES_SQL_CTES + "\nSELECT * FROM clean_order_items"
CLEAN_ORDER_PAYMENTS_SQL = "WITH " + CLEAN_TABLES_SQL_CTES + "\nSELECT * FROM clean_order_payments"
CLEAN_ORDER_REVIEWS_SQL = "WITH " + CLEAN_TABLES_SQL_CTES + "\nSELECT * FROM clean_order_reviews"
ORDERS_ENRICHED_SQL = CURATED_SQL_CTES + "SELECT * FROM enriched"
CURATED_ROWS_SQL = CURATED_SQL_CTES + "SELECT * FROM curated"
CURATED_MONTH_SLICE_SQL = (
    CURATED_SQL_CTES + "SELECT * FROM curated WHERE order_year = 2018 AND order_month BETWEEN 1 AND 6"
)
PARTITION_CATALOG_KEYS_SQL = (
    CURATED_SQL_CTES + "SELECT DISTINCT order_year, order_month FROM curated ORDER BY 1, 2"
)
