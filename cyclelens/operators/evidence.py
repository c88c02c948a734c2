"""Whether a month's seasonal record means anything: a walk-forward test and significance under many tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.operators.summaries import win_rate
from cyclelens.sources.storage import shared_dir

RECORD_CYCLES = 10
LEAST_RECORD = 3
CELLS_PER_OCTAVE = 256  # cells of the logarithmic grid on which p-values are ranked


def seasonal_backtest(
    cycles: DataFrame, record_cycles: int = RECORD_CYCLES, least_record: int = LEAST_RECORD
) -> DataFrame:
    """Per ticker, returns of cycles whose month had a positive record, against all cycles with a record.

    A cycle's record is the mean return of up to ``record_cycles`` earlier
    cycles of its month. Only those decide whether the cycle is picked, never
    its own return or a later one.
    """
    earlier = Window.partitionBy("ticker", "cycle_month").orderBy("cycle_year").rowsBetween(-record_cycles, -1)
    r = F.col("return_pct")
    judged = cycles.where(r.isNotNull()).select(
        "ticker", r, F.count(r).over(earlier).alias("record"), F.avg(r).over(earlier).alias("record_mean")
    )
    picked = F.when(F.col("record_mean") > 0, r)
    return judged.where(F.col("record") >= least_record).groupBy("ticker").agg(
        F.count(r).alias("tested"),
        F.count(picked).alias("picked"),
        F.avg(r).alias("tested_avg_return_pct"),
        F.avg(picked).alias("picked_avg_return_pct"),
        win_rate(r).alias("tested_win_rate"),
        win_rate(picked).alias("picked_win_rate"),
    )


def student_t_p_value(t: Column, freedom: Column) -> Column:
    """Two-sided p-value of ``t`` under Student's t distribution with a whole number of degrees of freedom.

    With cos² = n / (n + t²), the distribution is a finite sum over powers of
    cos below n, and the tail is the same series from n on. Small tails are
    summed directly, so they keep their precision.
    """
    cos2 = freedom / (freedom + t * t)
    odd = freedom % 2 == 1
    in_tail = cos2 <= 0.5
    # Powers below n belong to the finite sum; each of 60 more at least halves what is left of the tail.
    steps = F.sequence(F.lit(1), F.floor(freedom / 2).cast("int") + F.when(in_tail, 60).otherwise(1))
    first = F.when(odd, F.sqrt(cos2)).otherwise(F.lit(1.0))
    parity = F.when(odd, 1).otherwise(0)

    def add(state: Column, step: Column) -> Column:
        power = 2 * step + parity
        term = state["term"] * cos2 * (power - 1) / power
        return F.struct(
            term.alias("term"),
            (state["below"] + F.when(power < freedom, term).otherwise(0.0)).alias("below"),
            (state["tail"] + F.when(power >= freedom, term).otherwise(0.0)).alias("tail"),
        )

    alone = freedom == 1  # the first odd power is already in the tail
    start = F.struct(
        first.alias("term"), F.when(alone, 0.0).otherwise(first).alias("below"), F.when(alone, first).otherwise(0.0).alias("tail")
    )
    sums = F.aggregate(steps, start, add)
    sine = F.abs(t) / F.sqrt(freedom + t * t)
    scale = F.when(odd, F.lit(2.0) / F.pi()).otherwise(F.lit(1.0))
    angle = F.when(odd, F.atan(F.abs(t) / F.sqrt(freedom))).otherwise(F.lit(0.0))
    return F.when(in_tail, scale * sine * sums["tail"]).otherwise(1 - scale * (angle + sine * sums["below"]))


def false_discovery_rates(p_values: DataFrame) -> DataFrame:
    """(p_value, q_value) for every distinct non-null value of ``p_values(p_value)``, by Benjamini and Hochberg.

    Ranks over the whole table come from a logarithmic grid: values are ranked
    within their cell, and a cell starts where the cells before it end. The grid
    has a bounded number of cells, so no task sees all values.
    """
    p = F.col("p_value")
    cell = F.floor(F.log2(F.greatest(p, F.lit(1e-300))) * CELLS_PER_OCTAVE)
    distinct = p_values.where(p.isNotNull()).groupBy("p_value").agg(F.count("*").alias("copies")).withColumn("cell", cell)
    cells = Window.partitionBy(F.lit(0)).orderBy("cell")
    before = cells.rowsBetween(Window.unboundedPreceding, -1)
    starts = distinct.groupBy("cell").agg(F.sum("copies").alias("values")).select(
        "cell",
        F.coalesce(F.sum("values").over(before), F.lit(0)).alias("ahead"),
        F.sum("values").over(Window.partitionBy(F.lit(0))).alias("all_values"),
    )
    inside = Window.partitionBy("cell").orderBy("p_value")
    ranked = distinct.join(starts, "cell").withColumn("rank", F.col("ahead") + F.sum("copies").over(inside))
    ranked = ranked.withColumn("raw", p * F.col("all_values") / F.col("rank"))
    later = cells.rowsBetween(1, Window.unboundedFollowing)
    floors = ranked.groupBy("cell").agg(F.min("raw").alias("least")).select(
        "cell", F.min("least").over(later).alias("later")
    )
    onward = F.min("raw").over(inside.rowsBetween(0, Window.unboundedFollowing))
    return ranked.join(floors, "cell").select(
        "p_value", F.least(onward, "later", F.lit(1.0)).alias("q_value")
    )


def seasonal_significance(cycles: DataFrame) -> DataFrame:
    """Per ticker and calendar month, whether the mean return differs from zero by more than chance.

    ``p_value`` is a two-sided t test's; ``q_value`` corrects it for testing all
    tickers and months at once. Both are null for fewer than two returns or
    returns that are all equal.
    """
    r = F.col("return_pct")
    n = F.col("observations")
    months = cycles.groupBy("ticker", "cycle_month").agg(
        F.count(r).alias("observations"),
        F.avg(r).alias("avg_return_pct"),
        F.when(F.min(r) < F.max(r), F.stddev_samp(r)).alias("deviation"),
    )
    tests = months.withColumn("t_stat", F.col("avg_return_pct") / (F.col("deviation") / F.sqrt(n))).withColumn(
        "p_value", F.when(F.col("t_stat").isNotNull(), student_t_p_value(F.col("t_stat"), n - 1))
    )
    # Kept, as the join below needs both sides to have the very same numbers.
    shared_dir(cycles.sparkSession)
    tests = tests.checkpoint()
    return tests.join(false_discovery_rates(tests), "p_value", "left").select(
        "ticker", "cycle_month", "observations", "avg_return_pct", "t_stat", "p_value", "q_value"
    )
