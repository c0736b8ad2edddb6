"""Places of postal prefixes, and the shipping lanes between them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.measures import delivery_days
from marketlake.operators.cleaning import clean_customers, clean_order_items, clean_shop_orders
from marketlake.operators.joins import left_join_null_safe
from marketlake.operators.ranking import exact_quantiles
from marketlake.session import materialize

EARTH_RADIUS_KM = 6371.0


def postal_places(geolocation: DataFrame) -> DataFrame:
    """One pair of coordinates per postal prefix: the medians of its usable rows.

    Repeated rows count once. A median isn't moved by a few far-off rows. Coordinates outside
    their range aren't usable; a prefix without usable rows has ``points`` 0 and no place.
    """
    prefix = "geolocation_zip_code_prefix"
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    usable = lat.between(-90, 90) & lng.between(-180, 180)  # NaN sorts above every number
    rows = materialize(
        geolocation.distinct().select(prefix, lat.alias("lat"), lng.alias("lng"), usable.alias("usable")),
        "coordinates",
    )
    axes = F.array(
        F.struct(F.lit("lat").alias("axis"), F.col("lat").alias("value")),
        F.struct(F.lit("lng").alias("axis"), F.col("lng").alias("value")),
    )
    values = rows.where("usable").select(prefix, F.inline(axes))
    medians = exact_quantiles(values, "value", {"median": 0.5}, [prefix, "axis"])
    places = medians.groupBy(prefix).agg(
        F.max(F.when(F.col("axis") == "lat", F.col("median"))).alias("latitude"),
        F.max(F.when(F.col("axis") == "lng", F.col("median"))).alias("longitude"),
        F.max("n").alias("points"),
    )
    return left_join_null_safe(rows.select(prefix).distinct(), places, prefix).select(
        prefix, "latitude", "longitude", F.coalesce("points", F.lit(0).cast("long")).alias("points")
    )


def distance_km(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Great-circle distance on a sphere; null where a coordinate is."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(
        F.sin((F.radians(lng2) - F.radians(lng1)) / 2), 2
    )
    # Rounding can lift it over 1; a plain least() would turn null into 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, F.lit(1.0)).otherwise(half)))


def shipping_lanes(tables: Mapping[str, DataFrame], places: DataFrame) -> DataFrame:
    """Freight, delivery time, late share and distance per seller state and customer state.

    A shipment is all lines of one delivered order from one seller; copies of a row count once.
    Places are joined to the sellers and customers, not to the shipments. An unknown seller or
    customer has a null state, and prefix 0 has no place.
    """
    places = materialize(places.where("geolocation_zip_code_prefix <> 0 and points > 0"), "places")

    def placed(table: DataFrame, party: str) -> DataFrame:
        here = places.select(
            F.col("geolocation_zip_code_prefix").alias(f"{party}_zip_code_prefix"),
            F.col("latitude").alias(f"{party}_lat"),
            F.col("longitude").alias(f"{party}_lng"),
        )
        return table.join(here, f"{party}_zip_code_prefix", "left").select(
            f"{party}_id", f"{party}_state", f"{party}_lat", f"{party}_lng"
        ).dropDuplicates([f"{party}_id"])

    orders = clean_shop_orders(tables["shop_orders"]).where(
        "order_purchase_timestamp is not null and order_delivered_customer_date is not null"
    )
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    orders = orders.dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", delivery_days().alias("days"), late.cast("double").alias("late")
    )
    shipments = (
        clean_order_items(tables["order_items"])
        .select("order_id", "order_item_id", "seller_id", "freight_value")
        .dropDuplicates(["order_id", "order_item_id"])
        .groupBy("order_id", "seller_id")
        .agg(F.sum("freight_value").alias("freight"))
    )
    return (
        shipments.join(orders, "order_id")
        .join(placed(tables["sellers"], "seller"), "seller_id", "left")
        .join(placed(clean_customers(tables["customers"]), "customer"), "customer_id", "left")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("shipments"),
            F.avg("freight").alias("avg_freight"),
            F.avg("days").alias("avg_delivery_days"),
            F.avg("late").alias("late_share"),
            F.avg(distance_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")).alias(
                "avg_distance_km"
            ),
        )
    )


# Cells per circle of longitude, from fine to coarse; a cell is as high as it is wide.
GRIDS = (8192, 2048, 512, 128, 32, 8)


def _cells(degrees: float, reach: int) -> tuple[Column, Column]:
    """The rows and columns of the cells around a place, ``reach`` to each side."""
    row, column = F.floor((F.col("lat") + 90) / degrees), F.floor((F.col("lng") + 180) / degrees)
    across = round(360 / degrees)
    around = F.array(*[F.pmod(column + k, F.lit(across)) for k in range(-reach, reach + 1)])
    return F.array(*[row + k for k in range(-reach, reach + 1)]), around


def sellers_around(demand: DataFrame, sellers: DataFrame, across: int | None) -> DataFrame:
    """``demand`` with every seller of its category that is nearer than a cell is wide.

    There are ``across`` cells per circle of longitude; without it, all sellers of the category count.
    """
    spots = sellers.withColumnsRenamed({"lat": "seller_lat", "lng": "seller_lng"})
    distance = distance_km("lat", "lng", "seller_lat", "seller_lng")
    if not across:
        return demand.join(spots, "category").withColumn("distance_km", distance)
    degrees = 360 / across
    rows, columns = _cells(degrees, 1)
    looking = demand.withColumn("row", F.explode(rows)).withColumn("column", F.explode(columns))
    row, column = _cells(degrees, 0)
    spots = sellers.select(
        "seller_id", "category", F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"),
        row[0].alias("row"), column[0].alias("column"),
    )
    # How far away the nearest meridian beyond the cells is; parallels are further.
    beyond = EARTH_RADIUS_KM * F.asin(F.cos(F.radians("lat")) * F.sin(F.radians(F.lit(degrees))))
    met = looking.join(spots, ["category", "row", "column"]).withColumn("distance_km", distance)
    return met.where(F.col("distance_km") < beyond)


def nearest_sellers(demand: DataFrame, sellers: DataFrame, nearest: int = 3) -> DataFrame:
    """The nearest sellers of a category for every place with demand for it.

    ``demand`` has distinct ``place``, ``category``, ``lat`` and ``lng``, and ``sellers`` distinct
    ``seller_id``, ``category``, ``lat`` and ``lng``. Returns ``place``, ``category``,
    ``position`` (from 1), ``seller_id`` and ``distance_km``; equally near sellers are in order
    of their ids.

    Each place looks in its own cell of a fine grid and those around it. It is done if it finds
    enough sellers nearer than anything outside these cells can be; if not, it looks again
    in a grid with larger cells, and at last among all sellers of its category. So a place meets
    few sellers however many there are.
    """
    here = Window.partitionBy("category", "lat", "lng").orderBy("seller_id")
    sellers = sellers.withColumn("nth", F.row_number().over(here)).where(F.col("nth") <= nearest).drop("nth")
    sellers = materialize(sellers, "sellers-by-category")
    order = Window.partitionBy("place", "category").orderBy("distance_km", "seller_id")
    found = None
    for across in (*GRIDS, None):
        met = (
            sellers_around(demand, sellers, across)
            .withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= nearest)
            .select("place", "category", "position", "seller_id", "distance_km")
        )
        if across:
            met = materialize(met, "near-sellers")
            done = materialize(met.where(F.col("position") == nearest).select("place", "category"), "placed-demand")
            demand = materialize(demand.join(done, ["place", "category"], "left_anti"), "open-demand")
            met = met.join(done, ["place", "category"], "left_semi")
        found = met if found is None else found.unionByName(met)
    return found
