"""Earlier years that ran like the current one so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.operators.cycles import pct_change


def similar_years(daily: DataFrame) -> DataFrame:
    """Rank each ticker's earlier years by the distance of their year-to-date paths from the current year's.

    ``daily`` has ticker, trade_date, close and daily_return. The current year
    is the ticker's latest; years with fewer trading days than it are not
    compared. ``distance`` is the root mean square difference of the cumulative
    returns, day by day; ``rest_return_pct`` tells how the compared year went on
    after as many days. A year's path is one array of at most 366 numbers, so
    everything after the daily rows happens on one row per year.
    """
    so_far = Window.partitionBy("ticker", "year").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.product(1 + F.coalesce("daily_return", F.lit(0.0))).over(so_far)
    paths = (
        daily.withColumn("year", F.year("trade_date"))
        .withColumn("gain", (growth - 1) * 100)
        .groupBy("ticker", "year")
        .agg(F.sort_array(F.collect_list(F.struct("trade_date", "gain", "close"))).alias("days"))
    )
    latest = Window.partitionBy("ticker").orderBy(F.desc("year"))
    beside = paths.select(
        "ticker",
        "year",
        "days",
        F.first("year").over(latest).alias("current_year"),
        F.first("days.gain").over(latest).alias("current"),
    ).withColumn("n", F.size("current"))
    compared = beside.where((F.col("year") < F.col("current_year")) & (F.size("days") >= F.col("n")))
    apart = F.zip_with(F.slice("days.gain", F.lit(1), F.col("n")), "current", lambda a, b: (a - b) * (a - b))
    total = F.aggregate(apart, F.lit(0.0), lambda sum_, square: sum_ + square)
    then, last = F.element_at("days.close", F.col("n")), F.element_at("days.close", F.lit(-1))
    closest = Window.partitionBy("ticker").orderBy("distance", F.desc("year"))
    return compared.withColumn("distance", F.sqrt(total / F.col("n"))).select(
        "ticker",
        "year",
        "current_year",
        F.col("n").cast("long").alias("days_compared"),
        "distance",
        F.row_number().over(closest).alias("rank"),
        F.when(F.size("days") == F.col("n"), F.lit(0.0)).otherwise(pct_change(last, then)).alias("rest_return_pct"),
    )
