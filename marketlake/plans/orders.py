"""Jobs over single orders and places: reconciliation, rejected values, retention, lanes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.coerce import MISSING_TOKENS
from marketlake.operators import orders, places
from marketlake.plans.common import curated_inputs
from marketlake.plans.curated import CLEAN_TABLES_SQL_CTES, CURATED_SQL_CTES, number_sql, time_sql
from marketlake.session import exclusive, materialize, workspace_for
from marketlake.sources.tables import load_tables, read_table


def quarantine_rejected_values(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """List the values that cleaning turns into 0 or null, so they can be corrected at the source.

    They replace the table at ``target`` (by default ``rejected_values`` in the workspace).
    """
    target = target or f"{workspace_for(spark, source_dir)}/rejected_values"
    rejected = orders.rejected_values(load_tables(spark, source_dir, orders.CONVERTED))
    rejected = materialize(rejected, "rejected-values")
    with exclusive(target):
        rejected.write.mode("overwrite").parquet(target)
    return rejected


def reconcile_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's cost of lines, payments and reported revenue side by side."""
    return orders.order_money(curated_inputs(spark, source_dir))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many persons of each first-purchase month order again in later months."""
    tables = load_tables(spark, source_dir, ("shop_orders", "customers"))
    return orders.retention(tables["shop_orders"], tables["customers"])


def late_rows_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many order rows of each purchase month arrived after rows of a later month."""
    return orders.late_arrivals(
        read_table(spark, source_dir, "order_arrivals"), read_table(spark, source_dir, "shop_orders")
    )


def postal_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """One pair of coordinates per postal prefix."""
    return places.postal_places(load_tables(spark, source_dir, ("geolocation",))["geolocation"])


def shipping_lanes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance, freight, delivery time and late share per pair of states."""
    tables = load_tables(spark, source_dir, ("shop_orders", "customers", "order_items", "sellers"))
    return places.shipping_lanes(tables, postal_places(spark, source_dir))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.


def _rejected_sql(table: str) -> str:
    keys, rules = orders.CONVERTED[table]
    missing = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    key = " || '/' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    whole = "customer_zip_code_prefix"
    return "\nUNION\n".join(
        f"SELECT '{table}' AS table_name, {key} AS row_key, '{c}' AS column_name, {c} AS value "
        f"FROM {table} WHERE {c} NOT IN ({missing}) AND "
        + (
            f"({time_sql(c)}) IS NULL"
            if rule is orders.timestamp_or_null
            else f"TRY_CAST(trunc({number_sql(c)}) AS BIGINT) IS NULL"
            if c == whole
            else f"({number_sql(c)}) IS NULL"
        )
        for c, rule in rules.items()
    )


QUARANTINE_REJECTED_VALUES_SQL = "\nUNION\n".join(_rejected_sql(t) for t in orders.CONVERTED)

RECONCILE_ORDERS_SQL = (
    CURATED_SQL_CTES
    + """, lines AS (
  SELECT order_id, sum(v) AS v FROM (
    SELECT order_id, order_item_id, any_value(price + freight_value) AS v
    FROM clean_order_items GROUP BY ALL) GROUP BY order_id
),
paid AS (
  SELECT order_id, sum(v) AS v FROM (
    SELECT order_id, payment_sequential, any_value(payment_value) AS v
    FROM clean_order_payments GROUP BY ALL) GROUP BY order_id
),
reported AS (SELECT order_id, sum(total_order_value) AS v FROM enriched GROUP BY order_id),
ids AS (
  SELECT order_id FROM shop_orders UNION SELECT order_id FROM order_items
  UNION SELECT order_id FROM order_payments
)
SELECT order_id, coalesce(l.v, 0) AS lines_total, coalesce(p.v, 0) AS paid_total,
  coalesce(r.v, 0) AS reported_revenue
FROM ids LEFT JOIN lines l USING (order_id) LEFT JOIN paid p USING (order_id)
LEFT JOIN reported r USING (order_id)"""
)

CUSTOMER_RETENTION_SQL = (
    "WITH "
    + CLEAN_TABLES_SQL_CTES
    + """,
bought AS (
  SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp) AS m
  FROM clean_shop_orders JOIN customers USING (customer_id)
  WHERE order_purchase_timestamp IS NOT NULL
),
firsts AS (SELECT person, min(m) AS cohort FROM bought GROUP BY person),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort)
SELECT CAST(year(cohort) AS INTEGER) AS cohort_year, CAST(month(cohort) AS INTEGER) AS cohort_month,
  CAST(date_diff('month', cohort, m) AS INTEGER) AS months_later, any_value(n) AS cohort_size,
  count(*) AS customers, count(*) / any_value(n) AS retention
FROM bought JOIN firsts USING (person) JOIN sizes USING (cohort)
GROUP BY cohort, m"""
)

LATE_ROWS_BY_MONTH_SQL = (
    "WITH "
    + CLEAN_TABLES_SQL_CTES
    + """,
months AS (
  SELECT order_id, min(order_purchase_timestamp) AS t FROM clean_shop_orders GROUP BY order_id
),
arrivals AS (
  SELECT CAST(coalesce(year(t), 0) AS INTEGER) AS order_year,
    CAST(coalesce(month(t), 0) AS INTEGER) AS order_month, CAST(arrived_at AS TIMESTAMP) AS arrived_at
  FROM order_arrivals LEFT JOIN months USING (order_id)
),
firsts AS (
  SELECT order_year, order_month, min(arrived_at) AS first FROM arrivals
  WHERE order_year > 0 GROUP BY ALL
)
SELECT order_year, order_month, count(*) AS rows,
  count(*) FILTER (order_year > 0 AND EXISTS (
    SELECT 1 FROM firsts f WHERE f.first < a.arrived_at
      AND f.order_year * 12 + f.order_month > a.order_year * 12 + a.order_month)) AS late_rows
FROM arrivals a GROUP BY order_year, order_month"""
)

_PLACES_SQL = """
  SELECT geolocation_zip_code_prefix, median(geolocation_lat) FILTER (usable) AS latitude,
    median(geolocation_lng) FILTER (usable) AS longitude, count(*) FILTER (usable) AS points
  FROM (
    SELECT DISTINCT *, coalesce(geolocation_lat BETWEEN -90 AND 90
      AND geolocation_lng BETWEEN -180 AND 180, false) AS usable
    FROM geolocation)
  GROUP BY geolocation_zip_code_prefix"""

POSTAL_PLACES_SQL = _PLACES_SQL.strip()

SHIPPING_LANES_SQL = (
    "WITH "
    + CLEAN_TABLES_SQL_CTES
    + f""",
places AS (SELECT * FROM ({_PLACES_SQL}) WHERE geolocation_zip_code_prefix <> 0),
shipments AS (
  SELECT order_id, seller_id, sum(freight_value) AS freight
  FROM (SELECT DISTINCT * FROM clean_order_items) GROUP BY ALL
),
delivered AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS bought,
    order_delivered_customer_date AS came, order_estimated_delivery_date AS due
  FROM clean_shop_orders WHERE bought IS NOT NULL AND came IS NOT NULL
),
placed AS (
  SELECT s.seller_state, c.customer_state, freight, bought, came, due,
    radians(a.latitude) AS lat1, radians(a.longitude) AS lng1,
    radians(b.latitude) AS lat2, radians(b.longitude) AS lng2
  FROM shipments JOIN delivered USING (order_id)
  LEFT JOIN sellers s USING (seller_id)
  LEFT JOIN clean_customers c USING (customer_id)
  LEFT JOIN places a ON a.geolocation_zip_code_prefix = s.seller_zip_code_prefix
  LEFT JOIN places b ON b.geolocation_zip_code_prefix = c.customer_zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS shipments, avg(freight) AS avg_freight,
  avg(date_diff('microsecond', bought, came) / 86400000000.0) AS avg_delivery_days,
  avg(CASE WHEN due IS NOT NULL THEN CAST(CAST(came AS DATE) > CAST(due AS DATE) AS INTEGER) END)
    AS late_share,
  avg(2 * 6371 * asin(sqrt(pow(sin((lat2 - lat1) / 2), 2)
    + cos(lat1) * cos(lat2) * pow(sin((lng2 - lng1) / 2), 2)))) AS avg_distance_km
FROM placed GROUP BY seller_state, customer_state"""
)
