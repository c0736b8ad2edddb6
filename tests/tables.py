"""Small raw tables built inside the tests (invented ids and values)."""

from __future__ import annotations

from pyspark.sql import SparkSession

from marketlake.schemas import RAW_TABLES


def frame(spark: SparkSession, name: str, rows: list[dict]):
    cols = RAW_TABLES[name]
    types = {
        "order_item_id": "bigint",
        "payment_sequential": "bigint",
        "payment_installments": "bigint",
        "product_name_lenght": "bigint",
        "product_description_lenght": "bigint",
        "product_photos_qty": "bigint",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
        "seller_zip_code_prefix": "bigint",
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
    }
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in cols)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def hand_tables(spark: SparkSession) -> dict:
    """Four orders covering fan-out, bad values, missing reviews and late or early delivery.

    c1 and c2 are the same person u1; p1 has a translated category and p2 does not.
    """
    orders = [
        dict(order_id="o1", customer_id="c1", order_status="delivered",
             order_purchase_timestamp="2018-01-01 00:00:00", order_delivered_customer_date="2018-01-03 12:00:00"),
        dict(order_id="o2", customer_id="c2", order_status="shipped",
             order_purchase_timestamp="2018-02-01 00:00:00", order_delivered_customer_date=None),
        dict(order_id="o3", customer_id="c3", order_status="delivered",
             order_purchase_timestamp="bad", order_delivered_customer_date="2018-02-05 00:00:00"),
        dict(order_id="o4", customer_id="c4", order_status="DELIVERED",
             order_purchase_timestamp="2018-02-10 00:00:00", order_delivered_customer_date="2018-02-09 00:00:00"),
    ]
    customers = [
        dict(customer_id="c1", customer_unique_id="u1", customer_zip_code_prefix="01310", customer_city="x", customer_state="QA"),
        dict(customer_id="c2", customer_unique_id="u1", customer_zip_code_prefix="n/a", customer_city="x", customer_state="QA"),
        dict(customer_id="c3", customer_unique_id="u2", customer_zip_code_prefix="1310.0", customer_city="y", customer_state="QB"),
        dict(customer_id="c4", customer_unique_id="u3", customer_zip_code_prefix=None, customer_city="z", customer_state="QC"),
    ]
    items = [
        dict(order_id="o1", order_item_id=1, product_id="p1", seller_id="s1", shipping_limit_date="x", price="100", freight_value="10"),
        dict(order_id="o1", order_item_id=2, product_id="p2", seller_id="s1", shipping_limit_date="x", price="50", freight_value="5"),
        dict(order_id="o2", order_item_id=1, product_id="p1", seller_id="s1", shipping_limit_date="x", price="bad", freight_value="7"),
        dict(order_id="o4", order_item_id=1, product_id="p1", seller_id="s1", shipping_limit_date="x", price="20", freight_value="0"),
        dict(order_id="o4", order_item_id=2, product_id="p1", seller_id="s1", shipping_limit_date="x", price="20", freight_value="0"),
    ]
    payments = [
        dict(order_id="o1", payment_sequential=1, payment_type="voucher", payment_installments=1, payment_value="1"),
        dict(order_id="o1", payment_sequential=2, payment_type="voucher", payment_installments=1, payment_value="1"),
        dict(order_id="o2", payment_sequential=1, payment_type="voucher", payment_installments=1, payment_value="1"),
        dict(order_id="o4", payment_sequential=1, payment_type="voucher", payment_installments=1, payment_value="1"),
    ]
    reviews = [
        dict(review_id="r1", order_id="o1", review_score="4", review_creation_date="2018-01-05"),
        dict(review_id="r2", order_id="o1", review_score="bad", review_creation_date="2018-01-05"),
        dict(review_id="r3", order_id="o3", review_score="5", review_creation_date="2018-01-05"),
        dict(review_id="r4", order_id="o4", review_score="9", review_creation_date="2018-01-05"),
    ]
    products = [dict(product_id="p1", product_category_name="cat_a"), dict(product_id="p2", product_category_name="cat_b")]
    sellers = [dict(seller_id="s1", seller_zip_code_prefix=1, seller_city="x", seller_state="QA")]
    translation = [dict(product_category_name="cat_a", product_category_name_english="category_a")]
    geolocation = [dict(geolocation_zip_code_prefix=1, geolocation_lat=0.0, geolocation_lng=0.0,
                        geolocation_city="x", geolocation_state="QA")] * 2
    return {
        "shop_orders": frame(spark, "shop_orders", orders),
        "customers": frame(spark, "customers", customers),
        "order_items": frame(spark, "order_items", items),
        "order_payments": frame(spark, "order_payments", payments),
        "order_reviews": frame(spark, "order_reviews", reviews),
        "products": frame(spark, "products", products),
        "sellers": frame(spark, "sellers", sellers),
        "category_translation": frame(spark, "category_translation", translation),
        "geolocation": frame(spark, "geolocation", geolocation),
    }
