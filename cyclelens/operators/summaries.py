"""Month-by-month statistics of cycle returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions.calendar import month_label

DEFAULT_KEYS = ("ticker",)


def win_rate(value: Column) -> Column:
    """100 times the share of non-null values strictly above 0; null when there are none."""
    won = F.when(value.isNull(), F.lit(None)).when(value > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return F.avg(won) * F.lit(100.0)


def seasonal_summary(
    cycles: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    approximate_median: bool = False,
    median_accuracy: int = 10000,
    further: Sequence[Column] = (),
) -> DataFrame:
    """Per series and calendar month: count, mean, median, win rate, best and worst return.

    The exact median buffers the returns of one group (one value per year);
    ``approximate_median`` swaps in a quantile sketch whose rank error is at
    most 1/``median_accuracy`` of the group size, for very wide groupings.
    ``further`` aggregates follow as columns of their own.
    """
    r = F.col("return_pct")
    median = F.percentile_approx(r, 0.5, median_accuracy) if approximate_median else F.median(r)
    return cycles.groupBy(*keys, "cycle_month").agg(
        month_label(F.col("cycle_month")).alias("cycle_label"),
        F.count(r).alias("observations"),
        F.avg(r).alias("avg_return_pct"),
        median.cast("double").alias("median_return_pct"),
        win_rate(r).alias("win_rate"),
        F.max(r).alias("best_return_pct"),
        F.min(r).alias("worst_return_pct"),
        *further,
    )


def seasonal_screener(summary: DataFrame, k: int = 10, min_observations: int = 5) -> DataFrame:
    """For each calendar month, the ``k`` tickers with the best average cycle return.

    Ties go to the smaller ticker. The ``row_number() <= k`` filter plans as a
    group limit that is also applied before the shuffle, so each task sends at
    most ``k`` rows per month however many tickers there are.
    """
    ranked = Window.partitionBy("cycle_month").orderBy(F.desc("avg_return_pct"), F.asc("ticker"))
    eligible = summary.where(
        (F.col("observations") >= min_observations) & F.col("avg_return_pct").isNotNull()
    )
    return (
        eligible.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("cycle_month", "rank", "ticker", "avg_return_pct", "win_rate", "observations")
    )
