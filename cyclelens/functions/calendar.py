"""Calendar rules of monthly option expiration, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names, January first; they label cycle months.
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def month_label(month: Column) -> Column:
    """Three-letter English name of a month number 1..12 (null otherwise)."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), month)


def third_friday(month_start: Column) -> Column:
    """Nominal monthly expiry: the first Friday of the month plus 14 days.

    ``next_day`` returns the first Friday strictly after its argument, so it is
    applied to the day before the first of the month.
    """
    return F.date_add(F.next_day(F.date_sub(month_start, 1), "FRI"), 14)


def serving_month(trade_date: Column) -> Column:
    """First day of the month whose nominal expiry is the first one on or after ``trade_date``.

    A trading day on or before its own month's third Friday serves that month;
    a later day serves the next month. The actual expiry of a month is the
    latest trading day serving it (or, when none does, the expiry carried from
    the month before), and a trading day's return belongs to the cycle ending
    in the month it serves.
    """
    month_start = F.trunc(trade_date, "month")
    return F.when(trade_date <= third_friday(month_start), month_start).otherwise(
        F.add_months(month_start, 1)
    )


_MICROS_PER_DAY = 86_400_000_000


def utc_date(instant: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_date(instant: Column, zone: Column) -> Column:
    """Calendar date of a timestamp in the IANA time zone ``zone``, whatever the session time zone."""
    return utc_date(F.from_utc_timestamp(instant, zone))
