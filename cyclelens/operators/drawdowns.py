"""The deepest fall inside each cycle, which its start-to-end return hides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions.calendar import serving_month
from cyclelens.operators.cycles import pct_change

CYCLE = ("ticker", "cycle_year", "cycle_month")


def cycle_drawdowns(closes: DataFrame, cycles: DataFrame) -> DataFrame:
    """Each cycle's return, its deepest fall from an earlier high, and the dates of that high and low.

    A cycle's days are its start day and the days that serve its month, so days
    meet cycles by equality. ``max_drawdown_pct`` is 0, without dates, when the
    closes never fall. Of equal falls the first counts, and of equal highs the
    first day.
    """
    served = serving_month(F.col("trade_date"))
    inside = closes.select("ticker", F.year(served).alias("cycle_year"), F.month(served).alias("cycle_month"), "trade_date", "close")
    inside = inside.join(cycles.select(*CYCLE), list(CYCLE), "left_semi")
    starts = cycles.select(*CYCLE, F.col("start_date").alias("trade_date"), F.col("start_close").alias("close"))
    so_far = Window.partitionBy(*CYCLE).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    # The highest close so far, and of its days the first one.
    high = F.max(F.struct("close", (-F.unix_date("trade_date")).alias("day"))).over(so_far)
    days = starts.unionByName(inside).withColumn("high", high).withColumn(
        "fall", F.when(F.col("high.close") > 0, pct_change(F.col("close"), F.col("high.close")))
    )
    peak = F.date_from_unix_date(-F.col("high.day"))
    lowest = days.where("fall < 0").groupBy(*CYCLE).agg(
        F.min(F.struct("fall", "trade_date", peak.alias("peak_date"))).alias("low")
    )
    return cycles.join(lowest, list(CYCLE), "left").select(
        *CYCLE,
        "return_pct",
        F.coalesce("low.fall", F.lit(0.0)).alias("max_drawdown_pct"),
        F.col("low.peak_date").alias("peak_date"),
        F.col("low.trade_date").alias("trough_date"),
    )
