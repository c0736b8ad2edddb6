"""Reading the raw marketplace tables and checking their required columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import RAW_TABLES


class MissingColumnsError(ValueError):
    """A raw table lacks required columns; raised before anything is written."""

    def __init__(self, missing: Mapping[str, list[str]]):
        self.missing = {t: list(cols) for t, cols in missing.items()}
        detail = "; ".join(f"{t}: {', '.join(cols)}" for t, cols in self.missing.items())
        super().__init__(f"required columns missing: {detail}")


def table_path(source_dir: str, name: str) -> str:
    """Location of one raw table (a Parquet file or directory) under ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazily read one raw table. Nothing is scanned until an action needs it."""
    return spark.read.parquet(table_path(source_dir, name))


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Required names absent from ``df.columns``, in their required order (case-sensitive)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def missing_columns_by_table(tables: Mapping[str, DataFrame]) -> dict[str, list[str]]:
    """For each known table, its missing required columns (tables with none are left out).

    Only schemas are consulted, so this runs no Spark job.
    """
    out: dict[str, list[str]] = {}
    for name, df in tables.items():
        gaps = missing_columns(df, RAW_TABLES[name])
        if gaps:
            out[name] = gaps
    return out


def require_columns(tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`MissingColumnsError` naming every table and column that is absent."""
    gaps = missing_columns_by_table(tables)
    if gaps:
        raise MissingColumnsError(gaps)


def load_tables(
    spark: SparkSession, source_dir: str, names: Iterable[str], check: bool = True
) -> dict[str, DataFrame]:
    """Read the named raw tables and, by default, check all their headers first."""
    tables = {name: read_table(spark, source_dir, name) for name in names}
    if check:
        require_columns(tables)
    return tables
