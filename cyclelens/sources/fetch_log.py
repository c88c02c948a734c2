"""Primary vendor: the fetch log and the bars table built from it.

Each fetch returns one ticker's bars for a window of dates, so a bar arrives in
several versions. The bars table keeps, per ticker and trading date, the
version of the latest fetch (ties broken by the larger fetch id). Version
choice is a maximum, so it is independent of row order, ingestion order and
repeated landings, and can be applied incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclelens.functions.text import normalize_ticker

BAR_COLUMNS = (
    "ticker",
    "trade_date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "fetch_id",
    "fetched_at",
)
PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
BAR_KEY = ("ticker", "trade_date")


def nan_to_null(value: Column) -> Column:
    """NaN becomes null, so that statistics skip it instead of turning NaN."""
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def keyed_fetch_rows(fetches: DataFrame) -> DataFrame:
    """Fetch rows with the ticker key (trimmed, upper-cased) and a flag for an empty key."""
    key = normalize_ticker(F.col("ticker"))
    return fetches.withColumn("raw_ticker", F.col("ticker")).withColumn("ticker", key).withColumn(
        "empty_key", F.col("ticker").isNull() | (F.length("ticker") == 0)
    )


def quarantined_fetch_rows(fetches: DataFrame) -> DataFrame:
    """Fetch rows whose ticker is empty after trimming; they never reach the bars table."""
    return keyed_fetch_rows(fetches).where("empty_key").drop("empty_key", "ticker").withColumnRenamed(
        "raw_ticker", "ticker"
    )


def _version_order() -> Column:
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def _bar_payload() -> Column:
    return F.struct(*[F.col(c) for c in BAR_COLUMNS if c not in BAR_KEY])


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date): the version with the latest fetched_at, then larger fetch_id.

    ``rows`` carries bar columns with an already normalized ticker. The
    aggregate runs partially before the shuffle, so repeated versions of a bar
    collapse on the map side, and it is keyed by the bar (not the ticker), so a
    ticker holding a large share of the log does not make a hot partition.
    """
    chosen = rows.groupBy(*BAR_KEY).agg(F.max_by(_bar_payload(), _version_order()).alias("v"))
    return chosen.select(
        "ticker",
        "trade_date",
        *[nan_to_null(F.col(f"v.{c}")).alias(c) for c in PRICE_COLUMNS],
        F.col("v.volume").alias("volume"),
        F.col("v.fetch_id").alias("fetch_id"),
        F.col("v.fetched_at").alias("fetched_at"),
    )


def adjusted_closes(
    fetches: DataFrame, tickers: Sequence[str] | None = None, tasks: int | None = None
) -> DataFrame:
    """(ticker, trade_date, close) of every bar, ``close`` being its latest version's adjusted close.

    Equals that column of :func:`ingest_bars`, but reads and shuffles only the
    columns it needs. ``tickers`` (normalized) limits the work to a few
    securities before anything is shuffled. ``tasks`` splits the choice of
    versions by bar into that many parts, so that those of a large log stay small.
    """
    rows = keyed_fetch_rows(fetches).where(~F.col("empty_key"))
    if tickers is not None:
        rows = rows.where(F.col("ticker").isin(list(tickers)))
    if tasks is not None:
        rows = rows.repartition(tasks, *BAR_KEY)
    return rows.groupBy(*BAR_KEY).agg(F.max_by("adj_close", _version_order()).alias("close"))


def ingest_bars(fetches: DataFrame) -> DataFrame:
    """Bars table from the fetch log: non-empty ticker keys, latest version of each bar.

    Nothing else is dropped: zero prices, weekend dates and bars without any
    price stay, with the chosen version's values as they are.
    """
    keyed = keyed_fetch_rows(fetches).where(~F.col("empty_key"))
    return latest_versions(keyed.select(*BAR_COLUMNS))
