"""How sure a month's typical return is, and whether its seasonality changed over the years."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions.calendar import month_label

MONTH = ("ticker", "cycle_month")


def poisson_weights(size: int = 256) -> list[int]:
    """``size`` equally likely whole numbers that follow the Poisson distribution with mean 1."""
    weights, weight, reached, chance = [], 0, math.exp(-1), math.exp(-1)
    for i in range(size):
        while (i + 0.5) / size > reached:
            weight += 1
            chance /= weight
            reached += chance
        weights.append(weight)
    return weights


def median_intervals(
    cycles: DataFrame, confidence: float = 0.9, resamples: int = 400, least_observations: int = 5
) -> DataFrame:
    """Per ticker and month, the median return and the range that holds the true median with ``confidence``.

    The range comes from medians of resampled records. How often a resample
    holds a cycle is drawn from a hash of the ticker, the cycle and the
    resample's number, so reruns agree and no draws are shared between tasks.
    Months with fewer than ``least_observations`` returns get no range; cycles
    without a return are left out.
    """
    r = F.col("return_pct")
    records = cycles.where(r.isNotNull()).groupBy(*MONTH).agg(
        F.sort_array(F.collect_list(F.struct(r, "cycle_year"))).alias("record"), F.median(r).alias("median_return_pct")
    )
    weights = poisson_weights()

    def resample(number: Column) -> Column:
        def copies(cycle: Column) -> Column:
            draw = F.pmod(F.xxhash64(*MONTH, cycle["cycle_year"], number), F.lit(len(weights)))
            return F.array_repeat(cycle["return_pct"], F.lit(weights)[draw])

        return F.flatten(F.transform("record", copies))

    def middle(values: Column) -> Column:
        last = F.size(values) - 1
        return (F.get(values, F.floor(last / 2).cast("int")) + F.get(values, F.ceil(last / 2).cast("int"))) / 2

    drawn = F.transform(F.sequence(F.lit(1), F.lit(resamples)), resample)
    medians = F.sort_array(F.transform(F.filter(drawn, lambda values: F.size(values) > 0), middle))
    tail = (1 - confidence) / 2
    enough = F.size("record") >= least_observations
    last = F.size("medians") - 1
    return records.withColumn("medians", F.when(enough, medians)).select(
        *MONTH,
        month_label(F.col("cycle_month")).alias("cycle_label"),
        F.size("record").cast("long").alias("observations"),
        "median_return_pct",
        F.when(enough, F.get("medians", F.floor(last * tail).cast("int"))).alias("low_return_pct"),
        F.when(enough, F.get("medians", F.ceil(last * (1 - tail)).cast("int"))).alias("high_return_pct"),
    )


def seasonal_stretches(cycles: DataFrame, strength: float = 3.0, least_years: int = 3) -> DataFrame:
    """Cut each month's yearly returns into stretches of years with a steady mean.

    Of all ways to cut a record into stretches of at least ``least_years``
    returns, the one with the least squared deviation from the stretches' means
    is taken, where each further stretch must save ``strength * ln(n)`` times the
    ticker's noise. The noise comes from differences between following years in
    all months, which a lasting change hardly moves. A record without a change,
    or too short for two stretches, is one stretch. A record has one value a
    year, so the search runs on one small array for each ticker and month.
    """
    r = F.col("return_pct")
    records = cycles.where(r.isNotNull()).groupBy(*MONTH).agg(
        F.sort_array(F.collect_list(F.struct("cycle_year", r))).alias("record"), F.avg(r).alias("mean")
    ).withColumn("n", F.size("record"))

    def running(power: int) -> Column:
        """Sums of the first 0, 1, ... n deviations from the record's mean, raised to ``power``."""

        def add(sums: Column, cycle: Column) -> Column:
            apart = cycle["return_pct"] - F.col("mean")
            return F.concat(sums, F.array(F.element_at(sums, -1) + (apart if power == 1 else apart * apart)))

        return F.aggregate("record", F.array(F.lit(0.0)), add)

    ticker = Window.partitionBy("ticker")
    steps = F.zip_with(
        F.slice("record", F.lit(1), F.col("n") - 1), F.slice("record", F.lit(2), F.col("n") - 1),
        lambda a, b: (b["return_pct"] - a["return_pct"]) * (b["return_pct"] - a["return_pct"]),
    )
    noise = F.sum(F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)).over(ticker)
    prepared = records.select(
        "*",
        running(1).alias("sums"),
        running(2).alias("squares"),
        F.coalesce(F.try_divide(noise, 2.0 * F.sum(F.col("n") - 1).over(ticker)), F.lit(0.0)).alias("noise"),
    ).withColumn("price", F.lit(strength) * F.log("n") * F.col("noise"))

    def cheapest(best: Column, end: Column) -> Column:
        """Append the least cost of cutting the first ``end`` returns, and where its last stretch begins."""

        def cost(start: Column) -> Column:
            total = F.get("sums", end) - F.get("sums", start)
            inside = F.get("squares", end) - F.get("squares", start) - total * total / (end - start)
            return F.struct((F.get(best, start)["cost"] + inside + F.col("price")).alias("cost"), start.alias("start"))

        whole = F.array(F.lit(0))  # what is too short for a stretch of its own can only be the whole record
        starts = F.when(end < 2 * least_years, whole).otherwise(
            F.concat(whole, F.sequence(F.lit(least_years), F.greatest(end - least_years, F.lit(least_years))))
        )
        return F.concat(best, F.array(F.array_min(F.transform(starts, cost))))

    nothing = F.array(F.struct(F.lit(0.0).alias("cost"), F.lit(0).alias("start")))
    ends = F.sequence(F.lit(1), F.col("n"))
    solved = prepared.withColumn("best", F.aggregate(ends, nothing, cheapest))

    def step_back(cuts: Column, _: Column) -> Column:
        first = F.get(cuts, F.lit(0))
        return F.when(first > 0, F.concat(F.array(F.get("best", first)["start"]), cuts)).otherwise(cuts)

    cuts = solved.withColumn("cuts", F.aggregate(ends, F.array("n"), step_back)).withColumn("stretches", F.size("cuts") - 1)
    each = cuts.select("*", F.explode(F.sequence(F.lit(1), F.col("stretches"))).alias("stretch"))
    start, end = F.get("cuts", F.col("stretch") - 1), F.get("cuts", F.col("stretch"))
    return each.select(
        *MONTH,
        month_label(F.col("cycle_month")).alias("cycle_label"),
        "stretches",
        "stretch",
        F.get("record", start)["cycle_year"].alias("first_year"),
        F.get("record", end - 1)["cycle_year"].alias("last_year"),
        (end - start).cast("long").alias("observations"),
        (F.col("mean") + (F.get("sums", end) - F.get("sums", start)) / (end - start)).alias("avg_return_pct"),
    )
