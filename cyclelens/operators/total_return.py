"""Closes adjusted for dividends, where a vendor gives only prices and dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dividend_adjusted_closes(bars: DataFrame) -> DataFrame:
    """``bars(ticker, trade_date, close, dividends)`` with ``adj_close``, for every bar with a close.

    A dividend D lowers all earlier closes by the factor 1 - D / P, where P is
    the last close before its day; the factors of later dividends multiply. So
    returns between adjusted closes include the dividends, and closes from the
    last dividend day on stay as they are. A dividend that is not above 0 and
    below P, or has no close before it, changes nothing. Prices must already be
    adjusted for splits.
    """
    in_order = Window.partitionBy("ticker").orderBy("trade_date")
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    before = F.last("close", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    paid = (F.col("dividends") > 0) & (F.col("dividends") < F.col("before"))
    factor = F.when(paid, 1 - F.col("dividends") / F.col("before")).otherwise(F.lit(1.0))
    later = F.product("factor").over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    adjusted = bars.withColumn("before", before).withColumn("factor", factor).withColumn("later", later)
    return adjusted.where(F.col("close").isNotNull()).select(
        "ticker", "trade_date", "close", (F.col("close") * F.coalesce("later", F.lit(1.0))).alias("adj_close")
    )
