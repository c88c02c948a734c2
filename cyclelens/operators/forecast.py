"""Forecasts of month returns that temper a ticker's own record with the whole market's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def seasonal_forecast(cycles: DataFrame, year: int) -> DataFrame:
    """Each ticker's expected return in every month of ``year``, learnt from the years before it.

    The forecast lies between the ticker's own mean and the market's mean of
    the month. The own mean counts the more the longer its record is and the
    more tickers truly differ: the spread of returns inside the records, and how
    much further the tickers' means lie apart than that spread explains, are
    estimated over all months at once. Cycles without a return are left out.
    """
    r = F.col("return_pct")
    past = F.when(F.col("cycle_year") < year, r)
    records = cycles.where(r.isNotNull() & (F.col("cycle_year") <= year)).groupBy("ticker", "cycle_month").agg(
        F.count(past).alias("n"),
        F.avg(past).alias("mean"),
        F.coalesce(F.var_pop(past), F.lit(0.0)).alias("spread"),
        F.max(F.when(F.col("cycle_year") == year, r)).alias("actual_return_pct"),
    ).where("n > 0")
    months = records.groupBy("cycle_month").agg(
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("market"),
        F.sum("n").alias("returns"),
        F.count("*").alias("tickers"),
        F.sum(F.col("n") * F.col("spread")).alias("inside"),
        F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("squares"),
        F.sum(F.col("n") * F.col("n")).alias("weights"),
    )
    year_round = Window.partitionBy(F.lit(0))  # twelve rows

    def over_all(column: Column) -> Column:
        return F.sum(column).over(year_round)

    between = F.col("squares") - F.col("returns") * F.col("market") * F.col("market")
    noise = F.try_divide(over_all(F.col("inside")), over_all(F.col("returns") - F.col("tickers")).cast("double"))
    size = over_all(F.col("returns") - F.col("weights") / F.col("returns"))
    true = F.try_divide(F.col("between") - F.col("free") * F.col("noise"), F.col("size"))
    learnt = months.select(
        "cycle_month", "market", noise.alias("noise"), over_all(between).alias("between"), over_all(F.col("tickers") - 1).alias("free"), size.alias("size")
    ).withColumn("true", F.greatest(true, F.lit(0.0)))
    own = F.coalesce(F.try_divide(F.col("true"), F.col("true") + F.col("noise") / F.col("n")), F.lit(1.0))
    mixed = own * F.col("mean") + (1 - own) * F.col("market")
    return records.join(learnt, "cycle_month").select(
        "ticker",
        "cycle_month",
        F.col("n").alias("observations"),
        F.col("mean").alias("plain_mean_pct"),
        F.col("market").alias("market_mean_pct"),
        F.greatest(F.least(mixed, F.greatest("mean", "market")), F.least("mean", "market")).alias("forecast_pct"),
        "actual_return_pct",
    )
