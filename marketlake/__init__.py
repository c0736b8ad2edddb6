"""Spark-native analytics for marketplace order exports.

The package turns the raw exports of an online marketplace (orders, customers, item lines,
payments, reviews, products, sellers, a category translation and a postal geolocation list)
into a curated Parquet lake, a star schema, reports, dashboard figures, data-quality results
and a delivery-time model. Every step is a DataFrame transformation that Spark plans and runs
on the cluster; only small summaries ever reach the driver.

Sub-packages:

* ``functions``: column expressions (text coercion, derived measures).
* ``sources``: reading the raw tables, CSV landing, the lake and its partition catalog.
* ``operators``: DataFrame to DataFrame building blocks (cleaning, joins, aggregation,
  ranking, profiling, quality rules, model preparation).
* ``plans``: runnable jobs, each taking ``(spark, source_dir)``.
* ``streaming``: the curated table kept current from streamed order rows.
"""

__version__ = "0.1.0"
