"""Whether two vendors' prices describe the same securities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def vendor_agreement(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """One row for each ticker that has bars from both vendors, however few days they share.

    Both inputs have ticker, trade_date and close; only closes above 0 count.
    The correlation is that of the returns from one common day to the next, so
    a vendor quoting in another unit changes ``median_ratio`` only.
    """
    ours, theirs = (df.select("ticker", "trade_date", F.col("close").alias(name)) for df, name in ((primary, "ours"), (secondary, "theirs")))
    known = primary.select("ticker").distinct().join(secondary.select("ticker").distinct(), "ticker", "left_semi")
    days = ours.where("ours > 0").join(theirs.where("theirs > 0"), ["ticker", "trade_date"], "full")
    common = F.col("ours").isNotNull() & F.col("theirs").isNotNull()
    earlier = Window.partitionBy("ticker", "common").orderBy("trade_date")
    days = days.withColumn("common", common)
    for name in ("ours", "theirs"):
        change = F.col(name) / F.lag(name).over(earlier) - 1
        days = days.withColumn(f"{name}_return", F.when(F.col("common"), change))
    varied = (F.min("ours_return") < F.max("ours_return")) & (F.min("theirs_return") < F.max("theirs_return"))
    measured = days.groupBy("ticker").agg(
        F.count_if("common").alias("common_days"),
        F.count_if(F.col("theirs").isNull()).alias("primary_only_days"),
        F.count_if(F.col("ours").isNull()).alias("secondary_only_days"),
        F.median(F.col("theirs") / F.col("ours")).alias("median_ratio"),
        F.when(varied, F.corr("ours_return", "theirs_return")).alias("return_correlation"),
    )
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("common_days", "primary_only_days", "secondary_only_days")]
    return known.join(measured, "ticker", "left").select("ticker", *counts, "median_ratio", "return_correlation")
