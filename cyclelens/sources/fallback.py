"""Secondary vendor: one snapshot per ticker, dated by instants, without an adjusted close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.calendar import local_date
from cyclelens.functions.text import normalize_ticker
from cyclelens.sources.fetch_log import nan_to_null

FALLBACK_BAR_COLUMNS = (
    "ticker",
    "trade_date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "dividends",
    "stock_splits",
)


def normalize_fallback(prices: DataFrame) -> DataFrame:
    """Secondary bars keyed like primary bars: (ticker, exchange-local trading date).

    The trading date is the calendar date of ``bar_time`` in the exchange's
    IANA zone, so an Asian bar stamped at local midnight moves one day after its
    UTC date. When different rows fall on one key the latest bar_time wins, then
    the latest fetched_at; exact repeats collapse. NaN becomes null and no row
    is dropped for a missing price.
    """
    trade_date = local_date(F.col("bar_time"), F.col("exchange_tz"))
    keyed = prices.select(
        normalize_ticker(F.col("ticker")).alias("ticker"),
        trade_date.alias("trade_date"),
        "bar_time",
        "fetched_at",
        "open",
        "high",
        "low",
        "close",
        "volume",
        "dividends",
        "stock_splits",
    ).where(F.length("ticker") > 0)
    payload = F.struct(*[F.col(c) for c in FALLBACK_BAR_COLUMNS[2:]])
    order = F.struct("bar_time", "fetched_at", *FALLBACK_BAR_COLUMNS[2:])
    chosen = keyed.groupBy("ticker", "trade_date").agg(F.max_by(payload, order).alias("v"))
    return chosen.select(
        "ticker",
        "trade_date",
        *[nan_to_null(F.col(f"v.{c}")).alias(c) for c in ("open", "high", "low", "close")],
        F.col("v.volume").alias("volume"),
        nan_to_null(F.col("v.dividends")).alias("dividends"),
        nan_to_null(F.col("v.stock_splits")).alias("stock_splits"),
    )
