"""Load validation: per ticker, how repeated, versioned, restated and suspect its fetch rows are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.sources.fetch_log import keyed_fetch_rows, nan_to_null
from cyclelens.sources.tables import read_table


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def quality_report(fetches: DataFrame) -> DataFrame:
    """One row per ticker key (empty keys left out) with counts of repeats, versions and suspect values.

    Rows equal in (fetch_id, trade_date) are copies of one another, so the
    distinct rows of a bar are its fetches. The work is staged: rows collapse
    to one per (ticker, trade_date, fetch_id), then to one per bar carrying
    the chosen (latest) version, and only then to one per ticker, so a ticker
    with very many fetch rows never meets a single task unreduced.
    """
    rows = keyed_fetch_rows(fetches).where(~F.col("empty_key"))
    versions = rows.groupBy("ticker", "trade_date", "fetch_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("fetched_at").alias("fetched_at"),
        F.max(nan_to_null(F.col("close"))).alias("close"),
        F.max(nan_to_null(F.col("adj_close"))).alias("adj_close"),
    )
    per_bar = versions.groupBy("ticker", "trade_date").agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("adj_close").alias("adj_values"),
        F.max_by(F.struct("close", "adj_close"), F.struct("fetched_at", "fetch_id")).alias("chosen"),
    )
    fetch_counts = versions.select("ticker", "fetch_id").distinct().groupBy("ticker").agg(
        F.count(F.lit(1)).alias("fetches")
    )
    per_ticker = per_bar.groupBy("ticker").agg(
        F.sum("raw_rows").cast("bigint").alias("raw_rows"),
        (F.sum("raw_rows") - F.sum("versions")).cast("bigint").alias("repeated_rows"),
        F.count(F.lit(1)).alias("bars"),
        _count_if(F.col("versions") >= 2).alias("multi_version_bars"),
        _count_if(F.col("adj_values") >= 2).alias("restated_bars"),
        _count_if(F.col("chosen.close").isNull()).alias("null_close_bars"),
        _count_if(F.col("chosen.adj_close").isNull()).alias("null_adj_close_bars"),
        _count_if(F.col("chosen.close") == 0).alias("zero_close_bars"),
        _count_if(F.weekday("trade_date") >= 5).alias("weekend_bars"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    return per_ticker.join(fetch_counts, "ticker").select(
        "ticker",
        "raw_rows",
        "repeated_rows",
        "fetches",
        "bars",
        "multi_version_bars",
        "restated_bars",
        "null_close_bars",
        "null_adj_close_bars",
        "zero_close_bars",
        "weekend_bars",
        "first_date",
        "last_date",
    )


def bar_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker quality counts of the primary fetch log."""
    return quality_report(read_table(spark, root, "price_fetches"))
