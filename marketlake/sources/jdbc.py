"""Export of the star schema to an external relational database over JDBC.

Each table is written with Spark's JDBC writer in overwrite mode, which drops, recreates and
fills it; the database and its driver jar are the caller's. Rows are written in parallel by
the executors, one connection per task, in batches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from marketlake.operators.warehouse import star_schema


def export_tables_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    schema: str | None = None,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Drop, recreate and fill each table in the database at ``url``."""
    props = {"batchsize": str(batch_size), **dict(properties or {})}
    for name, df in tables.items():
        target = f"{schema}.{name}" if schema else name
        df.write.jdbc(url, target, mode="overwrite", properties=props)


def export_star_schema_jdbc(
    curated: DataFrame,
    url: str,
    schema: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Derive the fact table and four dimensions from curated rows and export them."""
    export_tables_jdbc(star_schema(curated), url, schema, properties)
