"""How the whole market's cycles are distributed, kept as partial results that can be merged.

The returns of one cycle year and month make one partial result: counts, mean,
squared deviations and a quantile sketch. Years are merged when read, so new
cycles cost only their own year and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions.calendar import month_label
from cyclelens.sources.storage import shared_dir

SKETCH_SIZE = 2000  # keeps ranks within about 0.2% of the number of values, however often merged
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
PARTIALS = (
    "fingerprint long, observations long, mean double, squares double, wins long, sketch binary, "
    "cycle_year int, cycle_month int"
)
PERIOD = ["cycle_year", "cycle_month"]


def update_partials(cycles: DataFrame, path: str) -> DataFrame:
    """Bring the partial results stored at ``path`` up to date with ``cycles`` and return them.

    Only periods whose returns changed since they were stored are computed and
    replaced; a period that lost all its returns keeps an empty partial result.
    A fingerprint of the returns tells what changed, so a stopped update is
    simply run again.
    """
    spark = cycles.sparkSession
    shared_dir(spark)
    spark.createDataFrame([], PARTIALS).write.mode("ignore").partitionBy(*PERIOD).parquet(path)
    stored = spark.read.schema(PARTIALS).parquet(path)
    r = F.col("return_pct")
    returns = cycles.where(r.isNotNull()).select("ticker", *PERIOD, "return_pct")
    now = returns.groupBy(*PERIOD).agg(F.bit_xor(F.xxhash64("ticker", "return_pct")).alias("now"))
    both = now.join(stored.select(*PERIOD, "fingerprint"), PERIOD, "full")
    changed = both.where(~F.col("now").eqNullSafe(F.col("fingerprint"))).select(*PERIOD)
    partials = changed.join(returns, PERIOD, "left").groupBy(*PERIOD).agg(
        F.bit_xor(F.when(r.isNotNull(), F.xxhash64("ticker", "return_pct"))).alias("fingerprint"),
        F.count(r).alias("observations"),
        F.avg(r).alias("mean"),
        (F.var_pop(r) * F.count(r)).alias("squares"),
        F.count_if(r > 0).alias("wins"),
        F.kll_sketch_agg_double(r, SKETCH_SIZE).alias("sketch"),
    ).checkpoint()
    partials.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PERIOD).parquet(path)
    return spark.read.schema(PARTIALS).parquet(path)


def market_seasonality(partials: DataFrame) -> DataFrame:
    """Per calendar month, the market's returns over all years, from partial results alone.

    Counts, mean, sample deviation and win rate are exact; each quantile is one
    of the month's returns, with a rank close to the asked one.
    """
    n = F.col("observations")
    month = Window.partitionBy("cycle_month")
    filled = partials.where(n > 0).withColumn("centre", F.sum(n * F.col("mean")).over(month) / F.sum(n).over(month))
    apart = F.col("squares") + n * (F.col("mean") - F.col("centre")) * (F.col("mean") - F.col("centre"))
    merged = filled.groupBy("cycle_month").agg(
        F.count_distinct("cycle_year").alias("years"),
        F.sum(n).alias("observations"),
        F.first("centre").alias("avg_return_pct"),
        F.sum(apart).alias("apart"),
        (F.sum("wins") * 100 / F.sum(n)).alias("win_rate"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    return merged.select(
        "cycle_month",
        month_label(F.col("cycle_month")).alias("cycle_label"),
        "years",
        "observations",
        "avg_return_pct",
        F.when(n > 1, F.sqrt(F.col("apart") / (n - 1))).alias("std_return_pct"),
        "win_rate",
        *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"{name}_return_pct") for name, q in QUANTILES.items()),
    )
