"""Jobs that follow sellers, persons and products over time and space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.coerce import whole_number_or_zero
from marketlake.operators import dashboard, fulfilment, persons, places
from marketlake.operators.enrich import item_lines
from marketlake.plans.common import curated_rows
from marketlake.plans.curated import CLEAN_TABLES_SQL_CTES, CURATED_SQL_CTES
from marketlake.plans.orders import POSTAL_PLACES_SQL, postal_places
from marketlake.session import exclusive, materialize, workspace_for
from marketlake.sources.tables import load_tables


def open_orders_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many undelivered orders each seller had at any time, to see who falls behind."""
    tables = load_tables(spark, source_dir, ("shop_orders", "order_items"))
    return fulfilment.open_orders_by_seller(tables["shop_orders"], tables["order_items"])


def delivery_survival_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance that an order is still undelivered after so many days, per customer state."""
    tables = load_tables(spark, source_dir, ("shop_orders", "customers"))
    return fulfilment.delivery_survival_by_state(tables["shop_orders"], tables["customers"])


def nearest_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three nearest sellers for every postal prefix and category that is bought there.

    Prefixes and sellers without a known place are left out.
    """
    names = ("shop_orders", "customers", "order_items", "products", "category_translation", "sellers")
    tables = load_tables(spark, source_dir, names)
    known = postal_places(spark, source_dir).where("geolocation_zip_code_prefix <> 0 and points > 0")
    known = materialize(known.selectExpr("geolocation_zip_code_prefix place", "latitude lat", "longitude lng"), "places")
    lines = item_lines(*[tables[n] for n in ("order_items", "products", "sellers", "category_translation")])
    lines = lines.select("order_id", "seller_id", F.col("product_category_name_english").alias("category"))
    lines = materialize(lines.where("category is not null").distinct(), "categories-sold")
    homes = tables["customers"].select("customer_id", whole_number_or_zero("customer_zip_code_prefix").alias("place"))
    orders = tables["shop_orders"].select("order_id", "customer_id")
    demand = lines.select("order_id", "category").distinct().join(orders, "order_id").join(homes, "customer_id")
    demand = materialize(demand.select("place", "category").distinct().join(known, "place"), "demand")
    based = tables["sellers"].select("seller_id", F.col("seller_zip_code_prefix").alias("place")).distinct()
    sellers = lines.select("seller_id", "category").distinct().join(based, "seller_id").join(known, "place").drop("place")
    return places.nearest_sellers(demand, sellers).select(
        F.col("place").alias("customer_zip_code_prefix"),
        F.col("category").alias("product_category_name_english"),
        "position",
        "seller_id",
        "distance_km",
    )


def customers_in_any_period(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """How many different persons ordered in any span of months, from stored monthly summaries.

    The summaries lie at ``target``, by default ``persons_by_month`` in the workspace.
    """
    target = target or f"{workspace_for(spark, source_dir)}/persons_by_month"
    tables = load_tables(spark, source_dir, ("shop_orders", "customers"))
    with exclusive(target):
        persons.store_month_summaries(persons.month_summaries(tables["shop_orders"], tables["customers"]), target)
        return persons.persons_in_any_period(spark, target)


def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each person had orders sent and during which time."""
    tables = load_tables(spark, source_dir, ("shop_orders", "customers"))
    return persons.address_history(tables["shop_orders"], tables["customers"])


def revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and customers for every mix of month, customer state and category, with subtotals."""
    return dashboard.revenue_cube(curated_rows(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product, which other products its buyers also bought."""
    tables = load_tables(spark, source_dir, ("shop_orders", "customers", "order_items"))
    return persons.bought_together(tables["shop_orders"], tables["customers"], tables["order_items"])


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their names.

_WAITING_SQL = (
    "WITH "
    + CLEAN_TABLES_SQL_CTES
    + """, waiting AS (
  SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS bought,
    order_delivered_customer_date AS delivered
  FROM clean_shop_orders
  WHERE bought IS NOT NULL AND (delivered IS NOT NULL
    OR lower(trim(order_status)) NOT IN ('delivered', 'canceled', 'unavailable'))
)"""
)

OPEN_ORDERS_BY_SELLER_SQL = (
    _WAITING_SQL
    + """, sold AS (
  SELECT DISTINCT seller_id, order_id, bought, delivered FROM order_items JOIN waiting USING (order_id)
  WHERE delivered IS NULL OR delivered > bought
), times AS (SELECT seller_id, bought AS since FROM sold UNION SELECT seller_id, delivered FROM sold
  WHERE delivered IS NOT NULL
), counted AS (
  SELECT t.seller_id, since,
    count(*) FILTER (bought <= since AND (delivered IS NULL OR delivered > since)) AS open_orders
  FROM times t JOIN sold USING (seller_id) GROUP BY ALL
)
SELECT * FROM counted
QUALIFY open_orders <> coalesce(lag(open_orders) OVER (PARTITION BY seller_id ORDER BY since), 0)"""
)

DELIVERY_SURVIVAL_BY_STATE_SQL = (
    _WAITING_SQL
    + """, latest AS (
  SELECT max(greatest(order_purchase_timestamp, order_delivered_customer_date)) AS t FROM clean_shop_orders
), aged AS (
  SELECT customer_state, delivered IS NOT NULL AS done,
    CAST(floor(epoch(coalesce(delivered, t) - bought) / 86400) AS INTEGER) AS days
  FROM waiting LEFT JOIN customers USING (customer_id), latest WHERE delivered IS NULL OR delivered >= bought
), steps AS (
  SELECT s.customer_state, s.days, count(*) AS waiting, count(*) FILTER (done AND a.days = s.days) AS delivered
  FROM (SELECT DISTINCT customer_state, days FROM aged WHERE done) s
  JOIN aged a ON a.customer_state IS NOT DISTINCT FROM s.customer_state AND a.days >= s.days GROUP BY ALL
)
SELECT *, product(1 - delivered / waiting) OVER (PARTITION BY customer_state ORDER BY days) AS undelivered_share
FROM steps"""
)

NEAREST_SELLERS_SQL = (
    "WITH "
    + CLEAN_TABLES_SQL_CTES
    + f""", places AS (
  SELECT geolocation_zip_code_prefix AS place, radians(latitude) AS lat, radians(longitude) AS lng
  FROM ({POSTAL_PLACES_SQL}) WHERE place <> 0 AND points > 0
), sold AS (
  SELECT DISTINCT order_id, seller_id, product_category_name_english AS category
  FROM order_items JOIN products USING (product_id) JOIN category_translation USING (product_category_name)
), demand AS (
  SELECT DISTINCT p.*, category FROM sold JOIN shop_orders USING (order_id)
  JOIN clean_customers c USING (customer_id) JOIN places p ON p.place = c.customer_zip_code_prefix
), offers AS (
  SELECT DISTINCT seller_id, category, p.* FROM sold JOIN sellers s USING (seller_id)
  JOIN places p ON p.place = s.seller_zip_code_prefix
), met AS (
  SELECT d.place, category, seller_id, 2 * 6371 * asin(sqrt(least(1, pow(sin((o.lat - d.lat) / 2), 2)
    + cos(d.lat) * cos(o.lat) * pow(sin((o.lng - d.lng) / 2), 2)))) AS distance_km
  FROM demand d JOIN offers o USING (category)
)
SELECT place AS customer_zip_code_prefix, category AS product_category_name_english,
  CAST(row_number() OVER (PARTITION BY place, category ORDER BY distance_km, seller_id) AS INTEGER) AS position,
  seller_id, distance_km
FROM met QUALIFY position <= 3"""
)

CUSTOMERS_IN_ANY_PERIOD_SQL = (
    "WITH "
    + CLEAN_TABLES_SQL_CTES
    + """, bought AS (
  SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp) AS m
  FROM clean_shop_orders JOIN customers USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL
), months AS (SELECT DISTINCT m FROM bought)
SELECT CAST(year(a.m) AS INTEGER) AS from_year, CAST(month(a.m) AS INTEGER) AS from_month,
  CAST(year(b.m) AS INTEGER) AS to_year, CAST(month(b.m) AS INTEGER) AS to_month,
  CAST(count(DISTINCT person) AS DOUBLE) AS persons
FROM months a JOIN months b ON a.m <= b.m JOIN bought ON bought.m BETWEEN a.m AND b.m GROUP BY a.m, b.m"""
)

CUSTOMER_ADDRESS_HISTORY_SQL = (
    "WITH "
    + CLEAN_TABLES_SQL_CTES
    + """, placed AS (
  SELECT DISTINCT order_id, order_purchase_timestamp AS t, c.* EXCLUDE (customer_id)
  FROM clean_shop_orders JOIN clean_customers c USING (customer_id)
  WHERE t IS NOT NULL AND customer_zip_code_prefix <> 0
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY t, order_id)
    - row_number() OVER (PARTITION BY customer_unique_id, customer_zip_code_prefix ORDER BY t, order_id) AS run
  FROM placed
), runs AS (
  SELECT customer_unique_id, customer_zip_code_prefix, arg_min(customer_city, (t, order_id)) AS customer_city,
    arg_min(customer_state, (t, order_id)) AS customer_state, min((t, order_id)) AS first, min(t) AS valid_from,
    count(*) AS orders
  FROM numbered GROUP BY customer_unique_id, customer_zip_code_prefix, run
)
SELECT customer_unique_id, CAST(row_number() OVER w AS INTEGER) AS period, customer_zip_code_prefix,
  customer_city, customer_state, valid_from, lead(valid_from) OVER w AS valid_to, orders
FROM runs WINDOW w AS (PARTITION BY customer_unique_id ORDER BY first)"""
)

REVENUE_CUBE_SQL = (
    CURATED_SQL_CTES
    + """SELECT grouping(order_year) = 1 AS all_months, grouping(customer_state) = 1 AS all_states,
  grouping(product_category_name_english) = 1 AS all_categories, order_year, order_month, customer_state,
  product_category_name_english, sum(monthly_revenue) AS revenue, count(DISTINCT customer_id) AS customers
FROM curated
GROUP BY CUBE ((order_year, order_month), customer_state, product_category_name_english)"""
)

PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH bought AS (
  SELECT DISTINCT customer_unique_id AS person, product_id
  FROM shop_orders JOIN customers USING (customer_id) JOIN order_items USING (order_id)
), buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS persons, count(*) / any_value(n) AS share
FROM bought a JOIN bought b ON a.person = b.person AND a.product_id <> b.product_id
JOIN buyers ON buyers.product_id = a.product_id GROUP BY ALL"""
