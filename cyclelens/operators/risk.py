"""Daily returns, their pooling into cycles, and the headline risk metrics of a month."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions.calendar import serving_month
from cyclelens.operators.cycles import join_cycle_months

DEFAULT_KEYS = ("ticker",)
TRADING_DAYS_PER_YEAR = 252


def closes_with_previous(closes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Closes with the previous trading day's date and close (null on a series' first day)."""
    keys = list(keys)
    by_date = Window.partitionBy(*keys).orderBy("trade_date")
    return closes.select(
        *keys,
        "trade_date",
        "close",
        F.lag("trade_date").over(by_date).alias("prev_date"),
        F.lag("close").over(by_date).alias("prev_close"),
    )


def daily_returns(closes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """close / previous close - 1 between consecutive trading days; the first day gives no row.

    Null when the previous close is 0.
    """
    return daily_from_previous(closes_with_previous(closes, keys), keys)


def daily_from_previous(closes_prev: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Daily returns from closes that already carry the previous close."""
    keys = list(keys)
    return (
        closes_prev.where(F.col("prev_date").isNotNull())
        .select(
            *keys,
            "trade_date",
            "close",
            "prev_close",
            (F.try_divide(F.col("close"), F.col("prev_close")) - F.lit(1.0)).alias("daily_return"),
        )
    )


def cycle_daily_returns(
    selected_cycles: DataFrame,
    daily: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    tasks: int | None = None,
) -> DataFrame:
    """Daily returns inside each selected cycle, start day excluded, end day included.

    The day ``d`` lies in (start_date, end_date] of exactly the cycle ending in
    the month ``d`` serves (see :func:`cyclelens.functions.calendar.serving_month`),
    so the interval join is an equi-join on (series, cycle_year, cycle_month);
    the interval test stays as the join's residual. ``tasks`` splits the join into
    that many parts.
    """
    keys = list(keys)
    served = serving_month(F.col("trade_date"))
    tagged = daily.select(
        *keys,
        F.year(served).alias("cycle_year"),
        F.month(served).alias("cycle_month"),
        "trade_date",
        "daily_return",
    )
    windows = selected_cycles.select(*keys, "cycle_year", "cycle_month", "start_date", "end_date")
    return (
        join_cycle_months(tagged, windows, keys, tasks)
        .where((F.col("trade_date") > F.col("start_date")) & (F.col("trade_date") <= F.col("end_date")))
        .select(*keys, "cycle_year", "cycle_month", "trade_date", "daily_return")
    )


def month_metrics(
    series: DataFrame,
    selected_cycles: DataFrame,
    pooled_days: DataFrame,
    months: Sequence[int],
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """One row per series and month in ``months``: cycle count, mean and deviation, daily volatility, Sharpe.

    Cycle statistics weigh each selected cycle once; the daily figures pool the
    days of all selected cycles, so each day weighs the same. A series without
    selected cycles gets 0 observations and nulls.
    """
    keys = list(keys)
    spine = series.select(*keys).distinct().select(
        *keys, F.explode(F.array(*[F.lit(m) for m in months])).alias("cycle_month")
    )
    cycle_stats = selected_cycles.groupBy(*keys, "cycle_month").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("return_pct").alias("mean_return_pct"),
        F.stddev_samp("return_pct").alias("std_return_pct"),
    )
    day_stats = pooled_days.groupBy(*keys, "cycle_month").agg(
        F.avg("daily_return").alias("_day_mean"),
        F.stddev_samp("daily_return").alias("_day_std"),
    )
    sharpe = F.try_divide(F.col("_day_mean"), F.col("_day_std")) * F.lit(math.sqrt(TRADING_DAYS_PER_YEAR))
    return (
        spine.join(cycle_stats, [*keys, "cycle_month"], "left")
        .join(day_stats, [*keys, "cycle_month"], "left")
        .select(
            *keys,
            "cycle_month",
            F.coalesce(F.col("observations"), F.lit(0)).cast("bigint").alias("observations"),
            "mean_return_pct",
            "std_return_pct",
            (F.col("_day_std") * F.lit(100.0)).alias("daily_vol_pct"),
            F.when(F.col("_day_std") == 0, F.lit(None).cast("double")).otherwise(sharpe).alias(
                "annualized_sharpe"
            ),
        )
    )
