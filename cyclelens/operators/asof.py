"""As-of lookups of closes: the latest trading day on or before a date, or the first on or after.

Targets and closes of one series are stacked and scanned in date order with a
running ``last`` that ignores the target rows. Targets are de-duplicated per
(series, date) first, so a window partition holds at most one row per calendar
day and side, however many requests share a date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_KEYS = ("ticker",)


def asof_close(
    closes: DataFrame,
    targets: DataFrame,
    target_col: str,
    on_or_before: bool = True,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """For each distinct (keys, target) the matching trading day and close.

    ``on_or_before=True`` finds the latest trading day <= target; otherwise the
    first trading day >= target. Columns: keys, ``target_col``, match_date,
    match_close (both null when there is none).
    """
    keys = list(keys)
    wanted = targets.select(*keys, F.col(target_col).alias("_day")).where(F.col("_day").isNotNull()).distinct()
    stacked = closes.select(
        *keys,
        F.col("trade_date").alias("_day"),
        F.lit(0).alias("_side"),
        F.struct(F.col("trade_date").alias("d"), F.col("close").alias("c")).alias("_bar"),
    ).unionByName(
        wanted.select(*keys, "_day", F.lit(1).alias("_side"), F.lit(None).cast("struct<d:date,c:double>").alias("_bar"))
    )
    order = F.col("_day").asc() if on_or_before else F.col("_day").desc()
    scan = (
        Window.partitionBy(*keys)
        .orderBy(order, F.col("_side").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = stacked.withColumn("_hit", F.last("_bar", ignorenulls=True).over(scan))
    return found.where(F.col("_side") == 1).select(
        *keys,
        F.col("_day").alias(target_col),
        F.col("_hit.d").alias("match_date"),
        F.col("_hit.c").alias("match_close"),
    )
