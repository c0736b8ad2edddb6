"""Derived measures of the enriched order rows, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400.0


def _c(c: str | Column) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def total_order_value(price: str = "price", freight: str = "freight_value") -> Column:
    """Item price plus freight, each missing value taken as 0."""
    return F.coalesce(F.col(price), F.lit(0.0)) + F.coalesce(F.col(freight), F.lit(0.0))


def delivery_days(
    purchased: str = "order_purchase_timestamp", delivered: str = "order_delivered_customer_date"
) -> Column:
    """Fractional days from purchase to delivery; 0 when either time is unknown.

    Negative spans (delivered before purchased) are kept. The difference is taken on the
    zone-less wall-clock values (whole days between the dates plus the difference of the
    times of day), so a day is always 24 hours whatever the session time zone.
    """
    a, b = F.col(purchased), F.col(delivered)
    days = (F.unix_date(b.cast("date")) - F.unix_date(a.cast("date"))).cast("double")
    seconds = days * F.lit(_SECONDS_PER_DAY) + (_seconds_of_day(b) - _seconds_of_day(a))
    return F.coalesce(seconds / F.lit(_SECONDS_PER_DAY), F.lit(0.0))


def _seconds_of_day(ts: Column) -> Column:
    """Seconds since midnight of a zone-less timestamp, fraction included."""
    return (
        F.hour(ts).cast("double") * 3600.0
        + F.minute(ts).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), ts).cast("double")
    )


def order_year(purchased: str | Column = "order_purchase_timestamp") -> Column:
    """Purchase year, 0 when the purchase time is unknown."""
    return F.coalesce(F.year(_c(purchased)), F.lit(0)).cast("int")


def order_month(purchased: str | Column = "order_purchase_timestamp") -> Column:
    """Purchase month, 0 when the purchase time is unknown."""
    return F.coalesce(F.month(_c(purchased)), F.lit(0)).cast("int")
