"""Headed CSV landing and reading, binding columns by header name.

Quoting follows RFC 4180 (a double quote inside a value is doubled), values keep their
leading and trailing spaces, and quoted values may span lines, so free text with commas,
quotes, line breaks, accents and emoji survives a round trip. A carriage return followed
by a line feed inside a value can come back as a line feed alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.coerce import is_missing_text

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> str:
    """Replace the CSV copy at ``path`` with ``df``, every value written as text.

    Repeated rows and extra columns are kept. A missing value is written as an empty field.
    """
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    text.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    multi_line: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read a headed CSV as text, binding columns by header name, missing tokens as null.

    ``multi_line`` is needed for tables with free text (quoted line breaks); it makes each
    file a single split, so turn it off for tables without line breaks.
    """
    df = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true" if multi_line else "false")
        .option("inferSchema", "false")
        .option("mode", mode)
        .csv(path)
    )
    names = list(columns) if columns is not None else df.columns
    return df.select(*[F.when(~is_missing_text(F.col(f"`{c}`")), F.col(f"`{c}`")).alias(c) for c in names])
