"""Week buckets inside each cycle month: week 1, week 2, the expiry week and the week after.

Weeks run Monday to Sunday and are clipped to the calendar month, so the first
and last can be a single day, and a weekend bar counts. Buckets do not
partition a month: one segment can be both week 2 and the expiry week, and
later segments may have no bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclelens.functions.calendar import month_label
from cyclelens.operators.cycles import join_cycle_months, pct_change
from cyclelens.operators.summaries import win_rate

DEFAULT_KEYS = ("ticker",)

# Bucket keys with their display labels and order.
BUCKETS = (
    ("week_1", "Week 1", 1),
    ("week_2", "Week 2", 2),
    ("opex_week", "OPEX Week", 3),
    ("post_opex_week", "Post-OPEX Week", 4),
)


def cycle_months(trailing: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Real cycle months of the trailing window with their expiry; padding rows, if any, drop out."""
    cols = [*keys, "cycle_year", "cycle_month", "cycle_label", "end_date"]
    return trailing.select(*cols).dropna().distinct()


def week_segments_with_prices(
    months: DataFrame,
    closes_prev: DataFrame,
    keys: Sequence[str] = DEFAULT_KEYS,
    tasks: int | None = None,
) -> DataFrame:
    """Week segments of each cycle month, with the base close before the first day and the last close.

    ``closes_prev`` holds the series' closes with the previous trading day's
    close (:func:`cyclelens.operators.risk.closes_with_previous`). Only weeks
    holding a trading day exist, and they are numbered in date order.

    Days are summed up to weeks before they meet the months, so the join holds
    a quarter of the rows. ``tasks`` splits it into that many parts.
    """
    keys = list(keys)
    days = closes_prev.select(
        *keys,
        F.year("trade_date").alias("cycle_year"),
        F.month("trade_date").alias("cycle_month"),
        F.trunc("trade_date", "week").alias("week_start"),
        "trade_date",
        "close",
        "prev_close",
    )
    day_weeks = days.groupBy(*keys, "cycle_year", "cycle_month", "week_start").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.min_by("prev_close", "trade_date").alias("base_close"),
        F.max_by("close", "trade_date").alias("end_close"),
    )
    expiries = months.select(
        *keys, "cycle_year", "cycle_month", "cycle_label", F.col("end_date").alias("expiry_date")
    )
    weeks = join_cycle_months(day_weeks, expiries, keys, tasks)
    in_order = Window.partitionBy(*keys, "cycle_year", "cycle_month").orderBy("week_start")
    return weeks.withColumn("segment_no", F.row_number().over(in_order)).drop("week_start")


def week_segments(segments: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    return segments.select(*keys, "cycle_year", "cycle_month", "segment_no", "start_date", "end_date")


def label_buckets(segments: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One row per segment and bucket it carries; a segment may carry two buckets or none."""
    keys = list(keys)
    in_order = Window.partitionBy(*keys, "cycle_year", "cycle_month").orderBy("segment_no")
    is_opex = (F.col("start_date") <= F.col("expiry_date")) & (F.col("expiry_date") <= F.col("end_date"))
    flagged = segments.withColumn("_opex", is_opex).withColumn(
        "_after_opex", F.coalesce(F.lag("_opex").over(in_order), F.lit(False))
    )
    conditions = (
        F.col("segment_no") == 1,
        F.col("segment_no") == 2,
        F.col("_opex"),
        F.col("_after_opex"),
    )
    tags = F.array(
        *[
            F.when(cond, F.struct(F.lit(k).alias("key"), F.lit(lbl).alias("label"), F.lit(o).alias("order")))
            for cond, (k, lbl, o) in zip(conditions, BUCKETS)
        ]
    )
    return flagged.select("*", F.explode(F.array_compact(tags)).alias("_b")).select(
        *keys,
        "cycle_year",
        "cycle_month",
        "cycle_label",
        F.col("_b.key").alias("bucket_key"),
        F.col("_b.label").alias("bucket_label"),
        F.col("_b.order").alias("bucket_order"),
        "segment_no",
        "start_date",
        "end_date",
        "base_close",
        "end_close",
    )


def week_buckets(labelled: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    return labelled.select(
        *keys,
        "cycle_year",
        "cycle_month",
        "bucket_key",
        "bucket_label",
        "bucket_order",
        "segment_no",
        "start_date",
        "end_date",
    )


def week_bucket_returns(labelled: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Return of each bucket from the close before its first day to its last close.

    A bucket with no earlier trading day in the series is dropped.
    """
    return labelled.where(F.col("base_close").isNotNull()).select(
        *keys,
        "cycle_year",
        "cycle_month",
        "cycle_label",
        "bucket_key",
        "bucket_label",
        "bucket_order",
        "start_date",
        "end_date",
        pct_change(F.col("end_close"), F.col("base_close")).alias("return_pct"),
    )


def weekly_summary(bucket_returns: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per series and bucket across the trailing window: count, mean, deviation, win rate."""
    r = F.col("return_pct")
    return bucket_returns.groupBy(*keys, "bucket_key", "bucket_label", "bucket_order").agg(
        F.count(r).alias("observations"),
        F.avg(r).alias("mean_return_pct"),
        F.stddev_samp(r).alias("std_return_pct"),
        win_rate(r).alias("win_rate"),
    )


def weekly_by_month(bucket_returns: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per series, calendar month and bucket: count, mean and deviation."""
    r = F.col("return_pct")
    return bucket_returns.groupBy(
        *keys, "cycle_month", "cycle_label", "bucket_key", "bucket_label", "bucket_order"
    ).agg(
        F.count(r).alias("observations"),
        F.avg(r).alias("mean_return_pct"),
        F.stddev_samp(r).alias("std_return_pct"),
    )


def month_bucket_matrix(by_month: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Twelve month rows per series, with mean and deviation columns for all four buckets."""
    keys = list(keys)
    spine = by_month.select(*keys).distinct().select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("cycle_month")
    )
    cells = by_month.groupBy(*keys, "cycle_month").agg(
        *[
            F.max(F.when(F.col("bucket_key") == key, F.col("mean_return_pct"))).alias(f"{key}_mean")
            for key, _, _ in BUCKETS
        ],
        *[
            F.max(F.when(F.col("bucket_key") == key, F.col("std_return_pct"))).alias(f"{key}_std")
            for key, _, _ in BUCKETS
        ],
    )
    return spine.join(cells, [*keys, "cycle_month"], "left").select(
        *keys,
        "cycle_month",
        month_label(F.col("cycle_month")).alias("cycle_label"),
        *[f"{key}_mean" for key, _, _ in BUCKETS],
        *[f"{key}_std" for key, _, _ in BUCKETS],
    )
