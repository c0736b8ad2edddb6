"""The risk, known at purchase, that an order misses its promised delivery date.

A logistic regression over what the shop knows when an order is placed: how long the promise
is, where the parcel goes and comes from, and what is in it. Nothing that happens to the order
later (its status, approval, hand-over or delivery) enters a feature; delivery dates serve only as
labels of past orders.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.coerce import trim_space
from marketlake.operators import cleaning
from marketlake.operators.model import SPLIT_SEED, TEST_FRACTION, split_hash

NUMBERS = ("promise", "promise_squared", "elsewhere", "lines", "weight", "volume", "price", "freight")
SELLER_SLOTS = 64
UNKNOWN = "?"


def _size(amount: Column) -> Column:
    """Amounts spread over orders of magnitude; their logarithm keeps the largest from ruling."""
    return F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0)))


def parcels(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per order, what its lines hold and which states they come from (a few dozen at most).

    Repeated item rows count once. A product or seller that isn't known adds nothing.
    """
    lines = cleaning.clean_order_items(items).dropDuplicates(["order_id", "order_item_id"])
    litres = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm") / 1000
    sizes = products.select("product_id", F.col("product_weight_g").alias("grams"), litres.alias("litres"))
    based = sellers.select("seller_id", F.upper(trim_space("seller_state")).alias("from_state"))
    lines = lines.join(sizes.dropDuplicates(["product_id"]), "product_id", "left")
    lines = lines.join(based.dropDuplicates(["seller_id"]), "seller_id", "left")
    return lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum(F.nanvl("grams", F.lit(None))).alias("grams"),
        F.sum(F.nanvl("litres", F.lit(None))).alias("litres"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        F.collect_set("from_state").alias("from_states"),
        F.min("seller_id").alias("seller"),
    )


def purchase_features(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per order with a purchase time and a promised date: features, ``is_test``, ``late``.

    ``late`` is 1 if the order reached the customer on a later day than promised, 0 if not, and
    null while it hasn't arrived. ``tables`` holds ``shop_orders``, ``customers``, ``order_items``,
    ``products`` and ``sellers``. Repeated order rows count once; orders without lines or customer
    stay, with these features unknown.
    """
    times = {
        "bought": F.col("order_purchase_timestamp"),
        "promised": F.col("order_estimated_delivery_date"),
        "delivered": F.col("order_delivered_customer_date"),
    }
    orders = cleaning.clean_shop_orders(tables["shop_orders"]).select(
        "order_id", "customer_id", *[time.alias(name) for name, time in times.items()]
    )
    orders = orders.where("bought is not null and promised is not null").dropDuplicates(["order_id"])
    homes = tables["customers"].select("customer_id", F.upper(trim_space("customer_state")).alias("state"))
    known = orders.join(homes.dropDuplicates(["customer_id"]), "customer_id", "left")
    known = known.join(parcels(tables["order_items"], tables["products"], tables["sellers"]), "order_id", "left")
    promise = _size(F.expr("timestampdiff(HOUR, bought, promised)") / 24)
    elsewhere = F.exists("from_states", lambda origin: origin != F.col("state"))
    threshold = format(int(TEST_FRACTION * 16**8), "08x")
    return known.select(
        "order_id",
        (F.substring(split_hash(["order_id"], SPLIT_SEED), 1, 8) < threshold).alias("is_test"),
        (F.to_date("delivered") > F.to_date("promised")).cast("double").alias("late"),
        promise.alias("promise"),
        (promise * promise).alias("promise_squared"),
        F.coalesce(elsewhere.cast("double"), F.lit(0.5)).alias("elsewhere"),
        _size(F.col("lines")).alias("lines"),
        _size(F.col("grams")).alias("weight"),
        _size(F.col("litres")).alias("volume"),
        _size(F.col("price")).alias("price"),
        _size(F.col("freight")).alias("freight"),
        F.coalesce("state", F.lit(UNKNOWN)).alias("state"),
        F.coalesce("seller", F.lit(UNKNOWN)).alias("seller"),
    )


def fit_late_risk(past: DataFrame, penalty: float = 1e-3) -> PipelineModel:
    """Fit on the rows of :func:`purchase_features` that have a ``late`` label.

    Sellers share a fixed number of slots, so the model doesn't grow with them. One made-up late and
    one punctual order of unknown kind join the rows, with little weight: the risk then stays within
    0 and 1 even where all past orders were punctual or there are none.
    """
    blank = [F.lit(0.0).alias(name) for name in NUMBERS]
    prior = past.sparkSession.range(2).select(
        F.col("id").cast("double").alias("late"), *blank, F.lit(UNKNOWN).alias("state"),
        F.lit(UNKNOWN).alias("seller"), F.lit(0.1).alias("weight_of_row"),
    )
    rows = past.where("late is not null").select(
        "late", *NUMBERS, "state", "seller", F.lit(1.0).alias("weight_of_row")
    )
    stages = [
        StringIndexer(inputCol="state", outputCol="state_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="state_index", outputCol="state_slots", handleInvalid="keep"),
        FeatureHasher(inputCols=["seller"], outputCol="seller_slots", numFeatures=SELLER_SLOTS),
        VectorAssembler(inputCols=[*NUMBERS, "state_slots", "seller_slots"], outputCol="features"),
        LogisticRegression(labelCol="late", weightCol="weight_of_row", regParam=penalty, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(rows.unionByName(prior))


def late_risk(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """``orders``, as :func:`purchase_features` gives them, with ``risk`` from 0 to 1."""
    scored = model.transform(orders)
    return scored.withColumn("risk", vector_to_array("probability")[1]).select(*orders.columns, "risk")


def risk_figures(scored: DataFrame) -> dict[str, float | None]:
    """How well the risks of delivered orders foretold which were late.

    ``ranked_right`` is the share of pairs of a late and a punctual order in which the late one had
    the higher risk; it is missing unless there are both.
    """
    known = scored.where("late is not null")
    found = known.agg(
        F.count("*").alias("orders"), F.avg("late").alias("late_share"), F.avg("risk").alias("mean_risk")
    ).first()
    figures = found.asDict() | {"ranked_right": None}
    if found["orders"] and 0 < found["late_share"] < 1:
        pairs = BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="risk")
        figures["ranked_right"] = pairs.evaluate(known)
    return figures
