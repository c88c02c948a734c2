"""Watch lists: parse each list into tickers and show every listed ticker's seasonal summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.functions.text import parse_ticker_list
from cyclelens.operators import summaries
from cyclelens.plans.history import closes_from_bars, fallback_merge, history_cycles, load_closes, price_log_bytes
from cyclelens.sources.storage import new_run_dir, write_table
from cyclelens.sources.tables import read_table


def parsed_lists(lists: DataFrame) -> DataFrame:
    """Each list with its distinct normalized tickers (empty when raw is null or blank)."""
    return lists.select("list_id", "owner", "raw", parse_ticker_list(F.array(F.col("raw"))).alias("tickers"))


def list_tickers(parsed: DataFrame) -> DataFrame:
    """One row per (list_id, ticker)."""
    return parsed.select("list_id", F.explode("tickers").alias("ticker"))


def quarantined_lists(parsed: DataFrame) -> DataFrame:
    """Lists that yield no ticker: a study needs at least one."""
    return parsed.where(F.size("tickers") == 0).select(
        "list_id", "owner", "raw", F.lit("no_tickers").alias("reason")
    )


def ticker_universe(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Distinct normalized tickers of every watch list; lists that yield none are written to ``quarantine``."""
    parsed = parsed_lists(read_table(spark, root, "watchlists"))
    write_table(quarantined_lists(parsed), f"{out_dir or new_run_dir(spark, 'watchlists')}/quarantine")
    return list_tickers(parsed)


def watchlist_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal summary rows of every ticker on every watch list.

    The summary is computed once per ticker and then joined to the lists, so a
    ticker on many lists costs one computation.
    """
    members = list_tickers(parsed_lists(read_table(spark, root, "watchlists")))
    summary = summaries.seasonal_summary(history_cycles(load_closes(spark, root)))
    return members.join(summary, "ticker").select(
        "list_id",
        "ticker",
        "cycle_month",
        "cycle_label",
        "observations",
        "avg_return_pct",
        "median_return_pct",
        "win_rate",
        "best_return_pct",
        "worst_return_pct",
    )


def basket_returns(members: DataFrame, cycles: DataFrame) -> DataFrame:
    """Return of each list's equally weighted basket for every cycle: the mean over its tickers with a return."""
    priced = cycles.where("return_pct IS NOT NULL").select("ticker", "cycle_year", "cycle_month", "return_pct")
    return members.join(priced, "ticker").groupBy("list_id", "cycle_year", "cycle_month").agg(
        F.avg("return_pct").alias("return_pct"), F.count("*").alias("members")
    )


def watchlist_basket(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Seasonal summary of every watch list as one equally weighted basket.

    Writes the merged ``bars`` with their source and the lists without tickers
    (``quarantine``), then analyses the stored bars of listed tickers only.
    """
    target = out_dir or new_run_dir(spark, "watchlist-basket")
    parsed = parsed_lists(read_table(spark, root, "watchlists"))
    write_table(quarantined_lists(parsed), f"{target}/quarantine")
    members = list_tickers(parsed)
    closes = closes_from_bars(fallback_merge(spark, root, target), members, price_log_bytes(spark, root))
    return summaries.seasonal_summary(
        basket_returns(members, history_cycles(closes)),
        keys=("list_id",),
        further=(F.avg("members").alias("avg_members"),),
    )
