"""Year-to-date paths: the current year against the mean of the prior years.

Years are calendar years of the daily-return dates. Day 1 of a year is measured
from the previous trading day's close, which may lie in the previous year, so
daily returns must be computed before any year filter.

Everything is derived in one flow of windows over the daily returns, all led
by the series key: rank the years, keep the current one and the N before it,
number and compound the days of each year. Daily returns partitioned by the
series are therefore never shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_KEYS = ("ticker",)


def year_path(keys: Sequence[str] = DEFAULT_KEYS) -> tuple[Column, Column]:
    """Number of each day within its series' ``year``, and the return compounded since the year began."""
    by_day = Window.partitionBy(*keys, "year").orderBy("trade_date")
    running = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = F.product(F.lit(1.0) + F.coalesce(F.col("daily_return"), F.lit(0.0))).over(running)
    return (
        F.row_number().over(by_day).alias("trading_day_of_year"),
        ((growth - F.lit(1.0)) * F.lit(100.0)).alias("cum_return_pct"),
    )


def ytd_frame(daily: DataFrame, lookback: int | Column, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Daily rows of the kept years with their path values and the span of prior years.

    The current year is a series' latest year with a daily-return row; the
    ``lookback`` most recent earlier years with rows are kept too, gaps
    allowed. A series without any earlier year keeps nothing.
    ``cum_return_pct`` on day k is (product of (1 + daily_return) over days
    1..k minus 1) * 100, a null daily return counting as 0.
    """
    keys = list(keys)
    per_series = Window.partitionBy(*keys)
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("year"))
    ranked = (
        daily.withColumn("year", F.year("trade_date"))
        .withColumn("_rank", F.dense_rank().over(newest_first))
        .withColumn("_years", F.max("_rank").over(per_series))
    )
    kept = ranked.where((F.col("_rank") <= lookback + 1) & (F.col("_years") >= 2)).withColumn(
        "is_current", F.col("_rank") == 1
    )
    day, path = year_path(keys)
    prior_year = F.when(~F.col("is_current"), F.col("year"))
    return kept.select(
        *keys,
        "year",
        "is_current",
        day,
        "trade_date",
        "daily_return",
        path,
        F.min(prior_year).over(per_series).alias("first_prior"),
        F.max(prior_year).over(per_series).alias("last_prior"),
    )


def ytd_years(frame: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per kept (series, year), with is_current."""
    return frame.select(*keys, "year", "is_current").distinct()


def ytd_paths(frame: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Cumulative return path of each kept year, by trading day of the year."""
    return frame.select(*keys, "year", "trading_day_of_year", "trade_date", "daily_return", "cum_return_pct")


def _prior_by_day(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    return frame.where(~F.col("is_current")).groupBy(*keys, "trading_day_of_year").agg(
        F.avg("cum_return_pct").alias("mean_cum_return_pct"),
        F.count(F.lit(1)).alias("years"),
        F.max("first_prior").alias("first_prior"),
        F.max("last_prior").alias("last_prior"),
    )


def ytd_prior_mean(frame: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Mean path of the prior years by trading-day ordinal, with how many years reach each day."""
    return _prior_by_day(frame, keys).select(*keys, "trading_day_of_year", "mean_cum_return_pct", "years")


def ytd_overlay(frame: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The current year's path stacked with the prior-year mean path, labelled with their year spans."""
    prior = _prior_by_day(frame, keys).select(
        *keys,
        F.lit("prior_mean").alias("series"),
        "trading_day_of_year",
        F.col("mean_cum_return_pct").alias("cum_return_pct"),
        F.col("first_prior").alias("first_year"),
        F.col("last_prior").alias("last_year"),
    )
    current = frame.where(F.col("is_current")).select(
        *keys,
        F.lit("current").alias("series"),
        "trading_day_of_year",
        "cum_return_pct",
        F.col("year").alias("first_year"),
        F.col("year").alias("last_year"),
    )
    return prior.unionByName(current)
