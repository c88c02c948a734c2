"""What the calendar of a listing shows: paused months, and how lively its expiry weeks are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.operators.cycles import cycle_returns
from cyclelens.operators.expiry import expiry_schedule
from cyclelens.operators.risk import daily_returns

MONTH_KEYS = ["ticker", "cycle_year", "cycle_month"]


def calendar_gaps(closes: DataFrame) -> DataFrame:
    """Months in which a ticker did not trade from the first day through the third Friday.

    Their expiry lies in an earlier month. ``next_trading_date`` and
    ``pause_days`` tell how long the pause lasted; ``repeats_expiry`` marks
    months whose cycle spans no time, as the month before has the same expiry.
    """
    months = Window.partitionBy("ticker").orderBy("cycle_year", "cycle_month")
    days = Window.partitionBy("ticker").orderBy("trade_date")
    repeated = F.coalesce(F.lag("expiry_date").over(months) == F.col("expiry_date"), F.lit(False))
    carried = (
        expiry_schedule(closes)
        .withColumn("repeats_expiry", repeated)
        .where(F.col("expiry_date") < F.trunc("nominal_date", "month"))
    )
    following = closes.select(
        "ticker", F.col("trade_date").alias("expiry_date"), F.lead("trade_date").over(days).alias("next_trading_date")
    )
    return carried.join(following, ["ticker", "expiry_date"]).select(
        *MONTH_KEYS,
        "nominal_date",
        "expiry_date",
        "next_trading_date",
        F.datediff("next_trading_date", "expiry_date").alias("pause_days"),
        "repeats_expiry",
    )


def expiry_week_volatility(closes: DataFrame) -> DataFrame:
    """Per ticker, the sample deviation of daily returns inside and outside expiry weeks, in percent.

    A month counts if its cycle ends in it; its expiry week is the week, from
    Monday on, that holds the end date, as far as it lies in the month.
    """
    months = cycle_returns(expiry_schedule(closes)).where(
        (F.year("end_date") == F.col("cycle_year")) & (F.month("end_date") == F.col("cycle_month"))
    )
    returns = daily_returns(closes).where("daily_return IS NOT NULL").select(
        "ticker",
        F.year("trade_date").alias("cycle_year"),
        F.month("trade_date").alias("cycle_month"),
        "trade_date",
        "daily_return",
    )
    in_week = F.date_trunc("week", "trade_date") == F.date_trunc("week", "end_date")
    sides = months.select(*MONTH_KEYS, "end_date").join(returns, MONTH_KEYS, "left").select(
        "ticker",
        F.when(in_week, F.col("daily_return")).alias("expiry_week"),
        F.when(~in_week, F.col("daily_return")).alias("other_weeks"),
    )
    names = ("expiry_week", "other_weeks")
    measured = sides.groupBy("ticker").agg(
        *[F.count(name).alias(f"{name}_days") for name in names],
        *[(F.stddev_samp(name) * 100).alias(f"{name}_vol_pct") for name in names],
    )
    return measured.withColumn("vol_ratio", F.try_divide("expiry_week_vol_pct", "other_weeks_vol_pct"))
