"""Jobs of the warehouse: the star schema, its load and key audit, and the five reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import warehouse as wh
from marketlake.plans.common import curated_rows, default_warehouse
from marketlake.plans.curated import CURATED_SQL_CTES, build_curated_lake
from marketlake.schemas import WAREHOUSE_SCHEMAS
from marketlake.session import SHOP_CODEC, exclusive


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen-column fact table with the positional surrogate id."""
    return wh.fact_orders(curated_rows(spark, source_dir))


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer identity and location combinations."""
    return wh.dim_customers(curated_rows(spark, source_dir))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product and English category pairs."""
    return wh.dim_products(curated_rows(spark, source_dir))


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct seller ids, null included."""
    return wh.dim_sellers(curated_rows(spark, source_dir))


def dim_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct observed purchase (year, month) pairs."""
    return wh.dim_dates(curated_rows(spark, source_dir))


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.fact_rows(curated_rows(spark, source_dir))


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total fact revenue per purchase month, oldest first."""
    return wh.revenue_by_month(_fact(spark, source_dir))


def top_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per English category, largest first."""
    return wh.top_categories(_fact(spark, source_dir))


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons with more than one fact row, largest first."""
    return wh.repeat_customers(_fact(spark, source_dir))


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total fact revenue per seller, largest first."""
    return wh.seller_performance(_fact(spark, source_dir))


def delivery_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted mean fact delivery days per purchase month, oldest first."""
    return wh.delivery_by_month(_fact(spark, source_dir))


def top_sellers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten sellers with the highest fact revenue, ranked."""
    return wh.top_sellers_by_revenue(_fact(spark, source_dir))


def seller_delivery_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers ranked by mean fact delivery days, fastest first, with rows and revenue."""
    return wh.seller_delivery_ranking(_fact(spark, source_dir))


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def load_warehouse(
    spark: SparkSession, curated: DataFrame, database: str, location: str
) -> DataFrame:
    """Create the namespace and five typed tables if absent, then replace their contents.

    Returns one row per table with its row count after the load. Keys are declared in the
    schema module but not enforced; :func:`marketlake.operators.warehouse.check_primary_keys`
    reports null and repeated keys.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, schema in WAREHOUSE_SCHEMAS.items():
        # With a location of its own, a table is found again by an application with a new catalog.
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({_ddl(schema)}) USING parquet OPTIONS (compression '{SHOP_CODEC}') "
            f"LOCATION '{location.rstrip('/')}/{name}'"
        )
    tables = wh.star_schema(curated)

    def replace(name: str) -> None:
        schema = WAREHOUSE_SCHEMAS[name]
        ordered = tables[name].select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        ordered.write.insertInto(f"`{database}`.`{name}`", overwrite=True)

    # The five loads are independent jobs over the same curated copy; run them side by side.
    with exclusive(location), ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(replace, tables))
    counts = [
        spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), F.col("rows").cast("long"))
        for name in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def load_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the lake, derive the star schema from the curated copy and load the warehouse."""
    curated = build_curated_lake(spark, source_dir)
    database, location = default_warehouse(spark, source_dir)
    return load_warehouse(spark, curated, database, location)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, then audit each table's declared key for nulls and repeats."""
    load_star_schema(spark, source_dir)
    database, _ = default_warehouse(spark, source_dir)
    tables = {name: spark.table(f"`{database}`.`{name}`") for name in WAREHOUSE_SCHEMAS}
    return wh.check_primary_keys(tables)


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their
# names; the CTEs ``curated`` and ``fact`` are the literal-join forms of the curated build.

FACT_ORDERS_SQL = CURATED_SQL_CTES + "SELECT * FROM fact"
DIM_CUSTOMERS_SQL = (
    CURATED_SQL_CTES
    + "SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state FROM curated"
)
DIM_PRODUCTS_SQL = CURATED_SQL_CTES + "SELECT DISTINCT product_id, product_category_name_english FROM curated"
DIM_SELLERS_SQL = CURATED_SQL_CTES + "SELECT DISTINCT seller_id FROM curated"
DIM_DATES_SQL = CURATED_SQL_CTES + "SELECT DISTINCT order_year, order_month FROM curated"
REVENUE_BY_MONTH_SQL = (
    CURATED_SQL_CTES
    + "SELECT order_year, order_month, sum(monthly_revenue) AS revenue FROM fact "
    + "GROUP BY order_year, order_month ORDER BY order_year, order_month"
)
TOP_CATEGORIES_SQL = (
    CURATED_SQL_CTES
    + "SELECT product_category_name_english, count(*) AS orders FROM fact "
    + "GROUP BY product_category_name_english ORDER BY orders DESC"
)
REPEAT_CUSTOMERS_SQL = (
    CURATED_SQL_CTES
    + "SELECT customer_unique_id, count(*) AS orders FROM fact GROUP BY customer_unique_id "
    + "HAVING count(*) > 1 ORDER BY orders DESC"
)
SELLER_PERFORMANCE_SQL = (
    CURATED_SQL_CTES
    + "SELECT seller_id, sum(monthly_revenue) AS revenue FROM fact GROUP BY seller_id ORDER BY revenue DESC"
)
DELIVERY_BY_MONTH_SQL = (
    CURATED_SQL_CTES
    + "SELECT order_year, order_month, avg(delivery_days) AS avg_delivery_days FROM fact "
    + "GROUP BY order_year, order_month ORDER BY order_year, order_month"
)
TOP_SELLERS_BY_REVENUE_SQL = (
    CURATED_SQL_CTES
    + """, per_seller AS (
  SELECT seller_id, sum(monthly_revenue) AS revenue FROM fact GROUP BY seller_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id ASC NULLS LAST) AS INTEGER) AS rank,
  seller_id, revenue
FROM per_seller ORDER BY rank LIMIT 10"""
)
LOAD_STAR_SCHEMA_SQL = (
    CURATED_SQL_CTES
    + """SELECT 'fact_orders' AS table_name, count(*) AS rows FROM fact
UNION ALL SELECT 'dim_customers', count(*) FROM (SELECT DISTINCT customer_id, customer_unique_id,
  customer_city, customer_state FROM curated)
UNION ALL SELECT 'dim_products', count(*) FROM (SELECT DISTINCT product_id,
  product_category_name_english FROM curated)
UNION ALL SELECT 'dim_sellers', count(*) FROM (SELECT DISTINCT seller_id FROM curated)
UNION ALL SELECT 'dim_dates', count(*) FROM (SELECT DISTINCT order_year, order_month FROM curated)"""
)
CHECK_PRIMARY_KEYS_SQL = (
    CURATED_SQL_CTES
    + """, dc AS (SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state FROM curated),
dp AS (SELECT DISTINCT product_id, product_category_name_english FROM curated),
ds AS (SELECT DISTINCT seller_id FROM curated),
dd AS (SELECT DISTINCT order_year, order_month FROM curated),
audit AS (
  SELECT 'fact_orders' AS table_name, count(*) AS rows,
    count(*) FILTER (WHERE order_id IS NULL) AS null_key_rows,
    count(*) FILTER (WHERE order_id IS NOT NULL) - count(DISTINCT order_id) AS repeated_key_rows
  FROM fact
  UNION ALL
  SELECT 'dim_customers', count(*), count(*) FILTER (WHERE customer_id IS NULL),
    count(*) FILTER (WHERE customer_id IS NOT NULL) - count(DISTINCT customer_id) FROM dc
  UNION ALL
  SELECT 'dim_products', count(*), count(*) FILTER (WHERE product_id IS NULL),
    count(*) FILTER (WHERE product_id IS NOT NULL) - count(DISTINCT product_id) FROM dp
  UNION ALL
  SELECT 'dim_sellers', count(*), count(*) FILTER (WHERE seller_id IS NULL),
    count(*) FILTER (WHERE seller_id IS NOT NULL) - count(DISTINCT seller_id) FROM ds
  UNION ALL
  SELECT 'dim_dates', count(*),
    count(*) FILTER (WHERE order_year IS NULL OR order_month IS NULL),
    count(*) FILTER (WHERE order_year IS NOT NULL AND order_month IS NOT NULL)
      - (SELECT count(*) FROM (SELECT DISTINCT order_year, order_month FROM dd
         WHERE order_year IS NOT NULL AND order_month IS NOT NULL))
  FROM dd
)
SELECT table_name, rows, null_key_rows, repeated_key_rows,
  null_key_rows = 0 AND repeated_key_rows = 0 AS valid
FROM audit"""
)
SELLER_DELIVERY_RANKING_SQL = (
    CURATED_SQL_CTES
    + """, per_seller AS (
  SELECT seller_id, count(*) AS orders, sum(monthly_revenue) AS revenue,
    avg(delivery_days) AS avg_delivery_days
  FROM fact WHERE seller_id IS NOT NULL GROUP BY seller_id
)
SELECT CAST(row_number() OVER (ORDER BY avg_delivery_days, seller_id) AS INTEGER) AS rank,
  seller_id, orders, revenue, avg_delivery_days
FROM per_seller"""
)
