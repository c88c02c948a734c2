"""Data behind the dashboard's views: grids, colour domains, intensities and export text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions.calendar import MONTH_LABELS
from cyclelens.functions.text import signed_two_decimals, two_decimals

DEFAULT_KEYS = ("ticker",)


def year_month_matrix(padded: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Year rows by twelve month columns of return_pct; all twelve columns always exist."""
    return padded.groupBy(*keys, "cycle_year").agg(
        *[
            F.max(F.when(F.col("cycle_month") == m, F.col("return_pct"))).alias(label)
            for m, label in enumerate(MONTH_LABELS, start=1)
        ]
    )


def return_domain(padded: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Zero-anchored colour range of each series' grid values, with the zero point when mixed."""
    bounds = padded.groupBy(*keys).agg(F.min("return_pct").alias("lo"), F.max("return_pct").alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    empty = lo.isNull()
    zmin = F.when(empty, F.lit(-1.0)).when(lo >= 0, F.lit(0.0)).otherwise(lo)
    zmax = (
        F.when(empty, F.lit(1.0))
        .when(lo >= 0, F.when(hi == 0, F.lit(1.0)).otherwise(hi))
        .when(hi <= 0, F.lit(0.0))
        .otherwise(hi)
    )
    mixed = ~empty & (lo < 0) & (hi > 0)
    zero_point = F.when(mixed, F.abs(lo) / (hi - lo))
    return bounds.select(*keys, zmin.alias("zmin"), zmax.alias("zmax"), zero_point.alias("zero_point"))


def signed_intensity(selected: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Each return scaled to 0..1 within its sign: gains by the largest gain, losses by the largest loss."""
    keys = list(keys)
    per_series = Window.partitionBy(*keys)
    r = F.col("return_pct")
    max_gain = F.max(F.when(r >= 0, r)).over(per_series)
    max_loss = F.min(F.when(r < 0, r)).over(per_series)
    sign = F.when(r.isNull(), F.lit(None)).when(r >= 0, F.lit("gain")).otherwise(F.lit("loss"))
    intensity = (
        F.when(r.isNull(), F.lit(None))
        .when(r >= 0, F.when(max_gain == 0, F.lit(0.0)).otherwise(r / max_gain))
        .otherwise(r / max_loss)
    )
    return selected.select(
        *keys, "cycle_year", "cycle_month", "return_pct", sign.alias("sign"), intensity.alias("intensity")
    )


def month_vs_mean(selected: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Each selected cycle's return beside the mean of the series' selected cycles."""
    keys = list(keys)
    mean = F.avg("return_pct").over(Window.partitionBy(*keys, "cycle_month"))
    return selected.select(*keys, "cycle_year", "cycle_month", "return_pct", mean.alias("mean_return_pct"))


def sign_class(value: Column) -> Column:
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(value > 0, F.lit("positive"))
        .when(value < 0, F.lit("negative"))
        .otherwise(F.lit("zero"))
    )


def cycle_report(selected: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Export-ready text for the selected cycles table: ISO dates, two decimals and a sign class."""
    def text(c: str) -> Column:
        return F.coalesce(two_decimals(F.col(c)), F.lit(""))

    return selected.select(
        *keys,
        "cycle_year",
        "cycle_month",
        F.coalesce(F.date_format("start_date", "yyyy-MM-dd"), F.lit("")).alias("start_date_text"),
        F.coalesce(F.date_format("end_date", "yyyy-MM-dd"), F.lit("")).alias("end_date_text"),
        text("start_close").alias("start_close_text"),
        text("end_close").alias("end_close_text"),
        F.coalesce(two_decimals(F.col("return_pct")), F.lit("—")).alias("return_text"),
        sign_class(F.col("return_pct")).alias("return_class"),
    )


def metrics_report(metrics: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Export-ready text of the headline metrics cards; a missing value reads 'N/A'."""
    def with_suffix(c: Column) -> Column:
        return F.coalesce(F.concat(two_decimals(c), F.lit("%")), F.lit("N/A"))

    return metrics.select(
        *keys,
        "cycle_month",
        F.coalesce(F.concat(signed_two_decimals(F.col("mean_return_pct")), F.lit("%")), F.lit("N/A")).alias(
            "mean_text"
        ),
        with_suffix(F.col("std_return_pct")).alias("std_text"),
        with_suffix(F.col("daily_vol_pct")).alias("vol_text"),
        F.coalesce(two_decimals(F.col("annualized_sharpe")), F.lit("N/A")).alias("sharpe_text"),
        sign_class(F.col("mean_return_pct")).alias("mean_class"),
    )
