"""Expiry-to-expiry cycles: each schedule entry but the first closes one cycle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions.calendar import month_label, third_friday

DEFAULT_KEYS = ("ticker",)

CYCLE_COLUMNS = (
    "cycle_year",
    "cycle_month",
    "cycle_label",
    "start_date",
    "end_date",
    "start_close",
    "end_close",
    "return_pct",
    "is_complete",
)


def pct_change(end: Column, start: Column) -> Column:
    """(end / start - 1) * 100 in percentage points; null when ``start`` is 0."""
    return (F.try_divide(end, start) - F.lit(1.0)) * F.lit(100.0)


def cycle_returns(schedule: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Pair consecutive schedule entries of each series into cycles named for the ending month.

    Entries are ordered by (cycle_year, cycle_month), never by date, because two
    months can share an expiry (giving a 0% cycle). An unfinished last cycle is
    kept with ``is_complete`` false.
    """
    keys = list(keys)
    by_month = Window.partitionBy(*keys).orderBy("cycle_year", "cycle_month")
    paired = schedule.select(
        *keys,
        "cycle_year",
        "cycle_month",
        F.lag("expiry_date").over(by_month).alias("start_date"),
        F.col("expiry_date").alias("end_date"),
        F.lag("close").over(by_month).alias("start_close"),
        F.col("close").alias("end_close"),
        "is_complete",
    )
    return paired.where(F.col("start_date").isNotNull()).select(
        *keys,
        "cycle_year",
        "cycle_month",
        month_label(F.col("cycle_month")).alias("cycle_label"),
        "start_date",
        "end_date",
        "start_close",
        "end_close",
        pct_change(F.col("end_close"), F.col("start_close")).alias("return_pct"),
        "is_complete",
    )


def first_entry(first_date: Column) -> Column:
    """First month in the schedule of closes that start at ``first_date``; cycles end in later months."""
    month = F.trunc(first_date, "month")
    return F.when(third_friday(month) >= first_date, month).otherwise(F.add_months(month, 1))


def cycles_between(cycles: DataFrame, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cycles of many cuts of each ticker's closes, read off its whole-history ``cycles``.

    ``spans`` holds each cut's ``keys`` (the ticker among them), its first and
    last trading day and the last day's close. Every cycle equals the
    whole-history one, except that the last month's ends at the last day when
    that is before the month's third Friday.
    """
    month = F.make_date("cycle_year", "cycle_month", F.lit(1))
    ended = third_friday(month) <= F.col("last_date")
    return (
        cycles.drop("is_complete")
        .join(spans.select(*keys, "first_date", "last_date", "last_close"), "ticker")
        .where((month > first_entry(F.col("first_date"))) & (month <= F.col("last_date")))
        .select(
            *keys,
            "cycle_year",
            "cycle_month",
            "cycle_label",
            "start_date",
            F.when(ended, F.col("end_date")).otherwise(F.col("last_date")).alias("end_date"),
            "start_close",
            F.when(ended, F.col("end_close")).otherwise(F.col("last_close")).alias("end_close"),
            F.when(ended, F.col("return_pct"))
            .otherwise(pct_change(F.col("last_close"), F.col("start_close")))
            .alias("return_pct"),
            ended.alias("is_complete"),
        )
    )


def join_cycle_months(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, tasks: int | None = None
) -> DataFrame:
    """Join two frames on the series and its cycle months, split into ``tasks`` parts if given.

    Spark shuffles both sides of such a join, also when they are partitioned by
    the series. With the session's fixed number of partitions, a task's memory
    would grow with the number of series.
    """
    on = [*keys, "cycle_year", "cycle_month"]
    if tasks is not None:
        left, right = left.repartition(tasks, *on), right.repartition(tasks, *on)
    return left.join(right, on)


def completed_cycles(cycles: DataFrame) -> DataFrame:
    """Cycles whose expiry Friday has passed in the data."""
    return cycles.where(F.col("is_complete"))


def cycles_in_years(cycles: DataFrame, start_year: int | Column, end_year: int | Column) -> DataFrame:
    """Cycles whose ending year lies in [start_year, end_year]; apply after pairing, never before."""
    year = F.col("cycle_year")
    lower = start_year if isinstance(start_year, Column) else F.lit(start_year)
    upper = end_year if isinstance(end_year, Column) else F.lit(end_year)
    return cycles.where((year >= lower) & (year <= upper))
