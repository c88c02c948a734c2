"""Expiry calendar and schedule of every series.

A series is identified by ``keys`` (``("ticker",)`` by default; a batch study
adds its year range so that each study window is its own series). Trading days
are the dates of the series' closes; there is no holiday table.

The actual expiry of a month is the latest trading day on or before its third
Friday, however far back. Instead of an as-of join, each close is assigned to
the month it *serves* (the first third Friday on or after it), the latest close
per served month is a partial-then-final aggregate, and months that no close
serves inherit the expiry of the month before. Only the monthly grain is
sorted, never the daily one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions.calendar import serving_month, third_friday

DEFAULT_KEYS = ("ticker",)


def series_bounds(closes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """First and last trading day of each series, and its number of trading days."""
    return closes.groupBy(*keys).agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def expiry_calendar(bounds: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Every month from the first to the last trading day's month, with its third Friday.

    Months without closes are included. ``last_date`` is kept for the schedule's
    completeness flag.
    """
    months = F.sequence(
        F.trunc("first_date", "month"), F.trunc("last_date", "month"), F.expr("interval 1 month")
    )
    return (
        bounds.select(*keys, "last_date", F.explode(months).alias("month_start"))
        .select(
            *keys,
            F.year("month_start").alias("cycle_year"),
            F.month("month_start").alias("cycle_month"),
            "month_start",
            third_friday(F.col("month_start")).alias("nominal_date"),
            "last_date",
        )
    )


def served_expiries(closes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per served month: its latest close (the month's expiry), its first close and its close count."""
    return closes.groupBy(*keys, serving_month(F.col("trade_date")).alias("month_start")).agg(
        F.max_by(F.struct("trade_date", "close"), F.col("trade_date")).alias("served"),
        F.min("trade_date").alias("first_served"),
        F.count(F.lit(1)).alias("closes_served"),
    )


def expiry_schedule(closes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Each calendar month resolved to the series' last trading day on or before its third Friday.

    Columns: keys, cycle_year, cycle_month, nominal_date, expiry_date, close,
    is_complete. A month with no trading day on or before its nominal date
    (only possible at the start) is dropped; months without closes keep their
    row, so two months can share an expiry. ``is_complete`` is false when the
    series ends before the month's third Friday.

    Built from one aggregate of the closes: each served month carries its
    expiry forward over the following months that no close serves, up to the
    series' last month. The aggregate and both windows are keyed by the series,
    so closes partitioned by it are never shuffled again.
    """
    keys = list(keys)
    per_series = Window.partitionBy(*keys)
    in_order = Window.partitionBy(*keys).orderBy("month_start")
    served = served_expiries(closes, keys).select(
        *keys,
        "month_start",
        "served",
        F.max("served.trade_date").over(per_series).alias("last_date"),
        F.lead("month_start").over(in_order).alias("next_served"),
    )
    last_month = F.trunc("last_date", "month")
    upto = F.least(
        F.add_months(F.coalesce(F.col("next_served"), F.add_months(last_month, 1)), -1), last_month
    )
    months = served.where(F.col("month_start") <= last_month).select(
        *keys,
        "served",
        "last_date",
        F.explode(F.sequence(F.col("month_start"), upto, F.expr("interval 1 month"))).alias("month_start"),
    )
    nominal = third_friday(F.col("month_start"))
    return months.select(
        *keys,
        F.year("month_start").alias("cycle_year"),
        F.month("month_start").alias("cycle_month"),
        nominal.alias("nominal_date"),
        F.col("served.trade_date").alias("expiry_date"),
        F.col("served.close").alias("close"),
        (nominal <= F.col("last_date")).alias("is_complete"),
    )


def rolled_expiries(schedule: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Schedule rows whose expiry rolled back from the third Friday, with how far."""
    return schedule.where(F.col("expiry_date") != F.col("nominal_date")).select(
        *keys,
        "cycle_year",
        "cycle_month",
        "nominal_date",
        "expiry_date",
        F.datediff("nominal_date", "expiry_date").alias("days_back"),
        (F.trunc("expiry_date", "month") < F.trunc("nominal_date", "month")).alias("into_prior_month"),
    )
