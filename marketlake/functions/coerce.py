"""Coercion of exported text into typed values, as Spark column expressions.

All rules are per value: a conversion never depends on other rows, their order or the
partitioning, so the same text always gives the same result. Everything stays inside
whole-stage code generation (regular expressions and ``try_cast``; no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.column import Column as _Column

# Text tokens that the exports use for a missing value (the common CSV reader defaults).
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A plain decimal number: optional sign, digits with optional point and fraction (or a
# point and fraction alone), optional exponent. Anything else is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A zone-less timestamp written exactly as yyyy-MM-dd HH:mm:ss, or a date alone.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: str | Column) -> Column:
    return c if isinstance(c, _Column) else F.col(c)


def trim_space(c: str | Column) -> Column:
    """Strip surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_missing_text(c: str | Column) -> Column:
    """True when a text value is null or exactly one of the missing-value tokens."""
    col = _col(c)
    return col.isNull() | col.isin(*MISSING_TOKENS)


def is_missing(c: str | Column, data_type: str) -> Column:
    """Missing test by column type: tokens for text, NaN for floating point, null for all."""
    col = _col(c)
    if data_type == "string":
        return is_missing_text(col)
    if data_type in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_missing(c: str | Column, data_type: str) -> Column:
    """The value, or null when it is missing (so all missing values compare equal)."""
    return F.when(~is_missing(c, data_type), _col(c))


def number_or_null(c: str | Column) -> Column:
    """Text to double by the number rule; null, malformed, NaN and infinite give null."""
    text = trim_space(c)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def number_or_zero(c: str | Column) -> Column:
    """Text to double by the number rule, with 0.0 for anything else.

    ``' 49.9 '`` is 49.9 and ``'1e3'`` is 1000, while ``'12,50'``, ``'R$ 39.90'``,
    ``'NaN'``, ``'n/a'`` and the empty string are 0.
    """
    return F.coalesce(number_or_null(c), F.lit(0.0))


def whole_number_or_null(c: str | Column) -> Column:
    """Text to bigint: the number rule, then truncation toward zero (``'01310'`` is 1310)."""
    return number_or_null(c).try_cast("long")


def whole_number_or_zero(c: str | Column) -> Column:
    """Text to bigint as :func:`whole_number_or_null` reads it, with 0 for anything else."""
    return F.coalesce(whole_number_or_null(c), F.lit(0).cast("long"))


def timestamp_or_null(c: str | Column) -> Column:
    """Text to ``timestamp_ntz`` by the time rule; anything else gives null.

    The trimmed text must be exactly ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` and name a
    real calendar date and time, so ``dd/MM/yyyy`` forms and ``2017-02-30`` are null.
    """
    text = trim_space(c)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
