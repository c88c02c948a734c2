"""Single-day price errors, found by how far a close lies from the days around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 5  # trading days on each side
SPREADS = 10.0  # a suspect close is further off than so many median distances of its neighbours,
SHARE = 0.1  # and than this share of their median


def _median(values: Column) -> Column:
    """The mean of the two middle values of an array of 2 * NEIGHBOURS numbers."""
    in_order = F.sort_array(values)
    return (F.get(in_order, F.lit(NEIGHBOURS - 1)) + F.get(in_order, F.lit(NEIGHBOURS))) / 2


def suspect_days(closes: DataFrame) -> DataFrame:
    """The days of ``closes`` whose close no neighbour supports, with ``neighbour_median``.

    A lasting jump is no error: half of the days around it lie on either level,
    which makes their spread as large as the jump. The first and last five days
    of a ticker are not judged.
    """
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    days = [*range(-NEIGHBOURS, 0), *range(1, NEIGHBOURS + 1)]
    around = closes.withColumn("around", F.array(*(F.lag("close", -day).over(by_date) for day in days)))
    judged = around.where(F.get("around", F.lit(0)).isNotNull() & F.get("around", F.lit(2 * NEIGHBOURS - 1)).isNotNull())
    middle = judged.withColumn("neighbour_median", _median(F.col("around")))
    off = F.abs(F.col("close") - F.col("neighbour_median"))
    spread = _median(F.transform("around", lambda close: F.abs(close - F.col("neighbour_median"))))
    # WHEN keeps the costly spread to the few days that are off by that share; AND may work out both sides.
    return middle.where(F.when(off > SHARE * F.abs("neighbour_median"), off > SPREADS * spread)).select(
        "ticker", "trade_date", "close", "neighbour_median"
    )


def with_cycles_hit(suspects: DataFrame, cycles: DataFrame) -> DataFrame:
    """``suspects`` with the number of cycles that start or end on the day."""
    ends = F.explode(F.array_distinct(F.array("start_date", "end_date"))).alias("trade_date")
    hits = cycles.select("ticker", ends).groupBy("ticker", "trade_date").agg(F.count("*").alias("hits"))
    found = suspects.join(hits, ["ticker", "trade_date"], "left")
    return found.select(*suspects.columns, F.coalesce("hits", F.lit(0)).cast("long").alias("cycles_hit"))


def without_days(closes: DataFrame, days: DataFrame) -> DataFrame:
    """``closes`` without those of ``days(ticker, trade_date)``."""
    return closes.join(days.select("ticker", "trade_date"), ["ticker", "trade_date"], "left_anti")
