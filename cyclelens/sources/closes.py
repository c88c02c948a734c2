"""From bars to the close series every analysis reads.

A ticker takes either all of its primary bars or, when the primary log has
none, all of its secondary bars; sources are never mixed within a ticker. The
price is the adjusted close for primary rows and the close for secondary rows,
chosen by source, never by row: a primary bar without an adjusted close is
dropped and is no trading day.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.sources.fallback import normalize_fallback
from cyclelens.sources.fetch_log import adjusted_closes, keyed_fetch_rows


def merge_sources(primary_bars: DataFrame, fallback_bars: DataFrame) -> DataFrame:
    """Primary bars, plus secondary bars of tickers absent from the primary bars.

    The anti-join side is the distinct primary ticker list; adaptive execution
    broadcasts it when its measured size allows and shuffles otherwise.
    """
    primary = primary_bars.select(
        "ticker", "trade_date", "close", "adj_close", F.lit("primary").alias("source")
    )
    primary_tickers = primary_bars.select("ticker").distinct()
    secondary = fallback_bars.join(primary_tickers, "ticker", "left_anti").select(
        "ticker",
        "trade_date",
        "close",
        F.lit(None).cast("double").alias("adj_close"),
        F.lit("fallback").alias("source"),
    )
    return primary.unionByName(secondary)


def _priced(close: Column) -> Column:
    return close.isNotNull() & ~F.isnan(close)


def closes_from_logs(
    fetches: DataFrame,
    fallback_prices: DataFrame,
    tickers: Sequence[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """The close series straight from both vendors' logs, without building whole bars first.

    Which tickers the primary vendor has is read off its log's keys, so that
    list needs no de-duplicated bars. ``tickers`` (normalized) limits both logs
    before the first shuffle; ``tasks`` splits the primary one into that many parts.
    """
    primary = keyed_fetch_rows(fetches).where(~F.col("empty_key")).select("ticker")
    secondary = normalize_fallback(fallback_prices).select("ticker", "trade_date", "close")
    if tickers is not None:
        primary, secondary = (df.where(F.col("ticker").isin(list(tickers))) for df in (primary, secondary))
    secondary = secondary.join(primary.distinct(), "ticker", "left_anti")
    return adjusted_closes(fetches, tickers, tasks).unionByName(secondary).where(_priced(F.col("close")))


def close_series(merged_bars: DataFrame) -> DataFrame:
    """One usable price per (ticker, trade_date), in column ``close``; missing prices dropped."""
    price = F.when(F.col("source") == "primary", F.col("adj_close")).otherwise(F.col("close"))
    return merged_bars.select("ticker", "trade_date", price.alias("close")).where(_priced(F.col("close")))


def scan_window(start_year: int, end_year: int) -> tuple[dt.date, dt.date]:
    """Dates a batch study loads: from December 1 before ``start_year`` to before January 15 after ``end_year``."""
    return dt.date(start_year - 1, 12, 1), dt.date(end_year + 1, 1, 15)


def price_scan(closes: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Closes a batch study needs: its years plus a December margin before and a January margin after.

    The bounds are literals, so the filter reaches the Parquet scan.
    """
    lower, upper = scan_window(start_year, end_year)
    return closes.where((F.col("trade_date") >= F.lit(lower)) & (F.col("trade_date") < F.lit(upper)))


def horizon_start(as_of: dt.date, lookback: int) -> dt.date:
    """First day a dashboard request loads: December 1 before ``year(as_of) - max(lookback + 2, 12)``."""
    start_year = as_of.year - max(lookback + 2, 12)
    return dt.date(start_year - 1, 12, 1)


def history_horizon(closes: DataFrame, as_of: dt.date, lookback: int) -> DataFrame:
    """Closes a dashboard request needs for its lookback, ending at the request date, both ends included."""
    lower = horizon_start(as_of, lookback)
    return closes.where(F.col("trade_date").between(F.lit(lower), F.lit(as_of)))
