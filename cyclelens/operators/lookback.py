"""The three lookbacks of the dashboard, each keyed by series.

- ``last_n_cycles``: the N most recent cycles of one ending month (N counts cycles).
- ``trailing_years``: every cycle of the last N calendar years up to the latest cycle year.
- ``pad_missing_years``: one placeholder January row for each trailing year without cycles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_KEYS = ("ticker",)


def last_n_cycles(
    cycles: DataFrame, month: int | None, lookback: int, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Per series, the ``lookback`` cycles with the greatest cycle_year ending in ``month``.

    With ``month=None`` every month is kept, ``lookback`` cycles each. The
    ``row_number() <= N`` filter plans as a group limit applied before the sort.
    """
    keys = list(keys)
    selected = cycles if month is None else cycles.where(F.col("cycle_month") == F.lit(month))
    newest_first = Window.partitionBy(*keys, "cycle_month").orderBy(F.desc("cycle_year"))
    return (
        selected.withColumn("_recency", F.row_number().over(newest_first))
        .where(F.col("_recency") <= lookback)
        .drop("_recency")
    )


def trailing_years(cycles: DataFrame, lookback: int, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Cycles of the ``lookback`` calendar years ending at each series' latest cycle year."""
    keys = list(keys)
    latest = F.max("cycle_year").over(Window.partitionBy(*keys))
    return (
        cycles.withColumn("_max_year", latest)
        .where(F.col("cycle_year") > F.col("_max_year") - F.lit(lookback))
        .drop("_max_year")
    )


def pad_missing_years(trailing: DataFrame, lookback: int, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Trailing cycles plus a January row of nulls for every window year that has no cycle.

    A series with no cycles gets no rows.
    """
    keys = list(keys)
    years = trailing.groupBy(*keys).agg(F.max("cycle_year").alias("max_year")).select(
        *keys,
        F.explode(
            F.sequence(F.col("max_year") - F.lit(lookback - 1), F.col("max_year"))
        ).alias("cycle_year"),
    )
    present = trailing.select(*keys, "cycle_year").distinct()
    missing = years.join(present, [*keys, "cycle_year"], "left_anti")
    padding = missing.select(
        *keys,
        F.col("cycle_year").cast("int").alias("cycle_year"),
        F.lit(1).alias("cycle_month"),
        F.lit("Jan").alias("cycle_label"),
        F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(None).cast("double").alias("start_close"),
        F.lit(None).cast("double").alias("end_close"),
        F.lit(None).cast("double").alias("return_pct"),
        F.lit(None).cast("boolean").alias("is_complete"),
    )
    return trailing.unionByName(padding)
