"""Table specifications: required raw columns and the shapes of derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Required columns of each raw export, by table name. Names are case-sensitive; extra
# columns and any column order are accepted. ("lenght" is the spelling of the export.)
RAW_TABLES: dict[str, tuple[str, ...]] = {
    "shop_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "category_translation": ("product_category_name", "product_category_name_english"),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
}

# Columns each export declares never null. A left join whose right-hand key is declared
# non-null gives the same rows with plain equality as with null-matching keys (a null only
# ever matches a null), so such joins use plain equality and keep the hash partitioning.
NON_NULL_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id", "order_status"),
    "customers": ("customer_id", "customer_unique_id", "customer_city", "customer_state"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date"),
    "order_payments": ("order_id", "payment_sequential", "payment_type", "payment_installments"),
    "order_reviews": ("order_id", "review_id", "review_creation_date"),
    "products": ("product_id",),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "category_translation": ("product_category_name", "product_category_name_english"),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
}

# The eight tables the curated build reads.
CURATED_INPUTS: tuple[str, ...] = (
    "shop_orders",
    "customers",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "category_translation",
)

# Tables that grow with the order stream; the others are looked up as they stand.
STREAMED_TABLES: tuple[str, ...] = ("shop_orders", "order_items", "order_payments", "order_reviews")

# Grouping keys of the curated table, in order. Year and month lead, so key order is
# also partition order.
CURATED_KEYS: tuple[str, ...] = (
    "order_year",
    "order_month",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "seller_id",
    "product_id",
    "product_category_name_english",
)

CURATED_MEASURES: tuple[str, ...] = (
    "monthly_revenue",
    "avg_delivery_days",
    "review_score_avg",
    "customer_lifetime_value",
)

CURATED_COLUMNS: tuple[str, ...] = CURATED_KEYS + CURATED_MEASURES

CURATED_SCHEMA = T.StructType(
    [T.StructField(k, T.IntegerType()) for k in CURATED_KEYS[:2]]
    + [T.StructField(k, T.StringType()) for k in CURATED_KEYS[2:]]
    + [T.StructField(m, T.DoubleType()) for m in CURATED_MEASURES]
)

PARTITION_COLUMNS: tuple[str, ...] = ("order_year", "order_month")

# Fact table columns in their fixed warehouse order.
FACT_COLUMNS: tuple[str, ...] = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "seller_id",
    "product_id",
    "product_category_name_english",
    "total_order_value",
    "delivery_days",
    "review_score_avg",
    "monthly_revenue",
    "customer_lifetime_value",
    "order_year",
    "order_month",
)

FACT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FACT_COLUMNS[:8]]
    + [T.StructField(c, T.DoubleType()) for c in FACT_COLUMNS[8:13]]
    + [T.StructField(c, T.IntegerType()) for c in FACT_COLUMNS[13:]]
)

# The warehouse tables with their declared (never enforced) keys.
WAREHOUSE_KEYS: dict[str, tuple[str, ...]] = {
    "fact_orders": ("order_id",),
    "dim_customers": ("customer_id",),
    "dim_products": ("product_id",),
    "dim_sellers": ("seller_id",),
    "dim_dates": ("order_year", "order_month"),
}

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "fact_orders": FACT_SCHEMA,
    "dim_customers": T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("customer_unique_id", T.StringType()),
            T.StructField("customer_city", T.StringType()),
            T.StructField("customer_state", T.StringType()),
        ]
    ),
    "dim_products": T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("product_category_name_english", T.StringType()),
        ]
    ),
    "dim_sellers": T.StructType([T.StructField("seller_id", T.StringType())]),
    "dim_dates": T.StructType(
        [T.StructField("order_year", T.IntegerType()), T.StructField("order_month", T.IntegerType())]
    ),
}

# Model inputs: the label and the five features, numeric first, then categorical.
NUMERIC_FEATURES: tuple[str, ...] = ("monthly_revenue", "review_score_avg")
CATEGORICAL_FEATURES: tuple[str, ...] = ("customer_state", "product_category_name_english", "seller_id")
MODEL_FEATURES: tuple[str, ...] = (
    "customer_state",
    "product_category_name_english",
    "seller_id",
    "monthly_revenue",
    "review_score_avg",
)
LABEL = "delivery_days"
