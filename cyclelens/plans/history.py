"""Whole-history jobs: from the stored vendor tables to cycles and their statistics.

Each job takes a SparkSession and the folder holding the stored tables, and
returns a lazy DataFrame; nothing runs until the caller acts on it. A
deployment that keeps the merged bars table (see ``fallback_merge``) starts from
it with ``closes_from_bars`` instead of reading the vendors' logs again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cyclelens.operators import cycles as cyc
from cyclelens.operators import evidence, expiry, pauses, restatements, summaries
from cyclelens.sources import closes as cls
from cyclelens.sources.fallback import normalize_fallback
from cyclelens.sources.fetch_log import ingest_bars, quarantined_fetch_rows
from cyclelens.sources.storage import new_run_dir, stored, write_table
from cyclelens.sources.tables import read_table, stored_bytes

# Stored price logs behind one task of work by ticker: about 400,000 fetched bars.
LOG_BYTES_PER_TASK = 8 * 1024 * 1024


def ticker_tasks(spark: SparkSession, log_bytes: int) -> int | None:
    """How many tasks to split work by ticker into; None leaves small logs to the session's settings.

    Windows and sorts hold their whole partition. With a fixed number of
    partitions, a task's memory would grow with the number of tickers.
    """
    tasks = -(-log_bytes // LOG_BYTES_PER_TASK)
    return tasks if tasks > spark.sparkContext.defaultParallelism else None


def by_ticker(closes: DataFrame, log_bytes: int = 0) -> DataFrame:
    """``closes`` hash-partitioned by ticker, into more partitions the larger the logs they come from."""
    tasks = ticker_tasks(closes.sparkSession, log_bytes)
    return closes.repartition("ticker") if tasks is None else closes.repartition(tasks, "ticker")


def closes_from(
    fetches: DataFrame, fallback_prices: DataFrame, tickers: Sequence[str] | None = None, log_bytes: int = 0
) -> DataFrame:
    """Close series of every ticker, or of ``tickers``, from the raw primary log and the secondary snapshot.

    The result is hash-partitioned by ticker. After de-duplication a ticker
    holds at most one close per calendar day, so this partitioning is bounded
    per key, and every later aggregate, join and window led by the ticker
    reuses it instead of shuffling again. ``log_bytes``, the stored size of both
    tables, sets the number of partitions.
    """
    tasks = ticker_tasks(fetches.sparkSession, log_bytes)
    return by_ticker(cls.closes_from_logs(fetches, fallback_prices, tickers, tasks), log_bytes)


def closes_from_bars(merged_bars: DataFrame, listed: DataFrame | None = None, log_bytes: int = 0) -> DataFrame:
    """Close series from a stored table of merged bars, of the tickers in ``listed(ticker)`` if given."""
    closes = cls.close_series(merged_bars)
    if listed is not None:
        closes = closes.join(listed.select("ticker").distinct(), "ticker", "left_semi")
    return by_ticker(closes, log_bytes)


def price_log_bytes(spark: SparkSession, root: str) -> int:
    return stored_bytes(spark, root, "price_fetches", "fallback_prices")


def load_closes(spark: SparkSession, root: str, tickers: Sequence[str] | None = None) -> DataFrame:
    return closes_from(
        read_table(spark, root, "price_fetches"),
        read_table(spark, root, "fallback_prices"),
        tickers,
        price_log_bytes(spark, root) if tickers is None else 0,
    )


def stored_closes(spark: SparkSession, root: str) -> DataFrame:
    """The close series, written to the shared folder so that jobs reading it often build it once."""
    logs = (read_table(spark, root, name) for name in ("price_fetches", "fallback_prices"))
    log_bytes = price_log_bytes(spark, root)
    closes = cls.closes_from_logs(*logs, tasks=ticker_tasks(spark, log_bytes))
    return by_ticker(stored(spark, new_run_dir(spark, "closes"), closes), log_bytes)


def bar_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the bars table, the latest fetched version of each (ticker, trade_date), and return it.

    Rows without a ticker go to ``quarantine`` beside it.
    """
    target = out_dir or new_run_dir(spark, "bar-ingest")
    fetches = read_table(spark, root, "price_fetches")
    write_table(quarantined_fetch_rows(fetches), f"{target}/quarantine")
    return stored(spark, f"{target}/bars", ingest_bars(fetches))


def fallback_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Secondary-vendor bars on exchange-local trading dates."""
    return normalize_fallback(read_table(spark, root, "fallback_prices"))


def fallback_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged bars with each row's source; the secondary vendor only fills absent tickers."""
    merged = cls.merge_sources(
        ingest_bars(read_table(spark, root, "price_fetches")),
        normalize_fallback(read_table(spark, root, "fallback_prices")),
    )
    return stored(spark, f"{out_dir or new_run_dir(spark, 'merged-bars')}/bars", merged)


def close_series(spark: SparkSession, root: str) -> DataFrame:
    """One usable price per ticker and trading day."""
    return load_closes(spark, root)


def series_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last trading day, and trading-day count, of every ticker."""
    return expiry.series_bounds(load_closes(spark, root))


def expiry_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every month of each ticker's history with its third Friday."""
    cal = expiry.expiry_calendar(expiry.series_bounds(load_closes(spark, root)))
    return cal.select("ticker", "cycle_year", "cycle_month", "nominal_date")


def expiry_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Each month's expiry resolved against the ticker's own trading days."""
    return expiry.expiry_schedule(load_closes(spark, root))


def rolled_expiries(spark: SparkSession, root: str) -> DataFrame:
    """Months whose expiry rolled back from a non-trading third Friday."""
    return expiry.rolled_expiries(expiry.expiry_schedule(load_closes(spark, root)))


def history_cycles(closes: DataFrame) -> DataFrame:
    return cyc.cycle_returns(expiry.expiry_schedule(closes))


def cycle_returns(spark: SparkSession, root: str) -> DataFrame:
    """Every expiry-to-expiry cycle of every ticker over its whole history."""
    return history_cycles(load_closes(spark, root))


def completed_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Cycles whose expiry Friday has passed in the data."""
    return cyc.completed_cycles(history_cycles(load_closes(spark, root)))


def seasonal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and calendar month, how its expiry cycles performed over the whole history."""
    return summaries.seasonal_summary(history_cycles(load_closes(spark, root)))


def completed_summary(spark: SparkSession, root: str) -> DataFrame:
    """The seasonal summary over completed cycles only."""
    return summaries.seasonal_summary(cyc.completed_cycles(history_cycles(load_closes(spark, root))))


def seasonal_summary_approx(spark: SparkSession, root: str) -> DataFrame:
    """The seasonal summary with a sketch-based median, for very many tickers."""
    return summaries.seasonal_summary(history_cycles(load_closes(spark, root)), approximate_median=True)


def seasonal_screener(spark: SparkSession, root: str, k: int = 10, min_observations: int = 5) -> DataFrame:
    """Per calendar month, the k tickers with the best average cycle return."""
    summary = summaries.seasonal_summary(history_cycles(load_closes(spark, root)))
    return summaries.seasonal_screener(summary, k=k, min_observations=min_observations)


def cycle_calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months whose expiry was carried over from an earlier month, to flag paused listings."""
    return pauses.calendar_gaps(load_closes(spark, root))


def expiry_week_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Daily-return deviation of the expiry weeks against all other weeks, per ticker."""
    return pauses.expiry_week_volatility(load_closes(spark, root))


def seasonal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, how cycles did whose month had a positive record, against all cycles with a record."""
    return evidence.seasonal_backtest(cyc.completed_cycles(history_cycles(load_closes(spark, root))))


def seasonal_significance(spark: SparkSession, root: str) -> DataFrame:
    """Which average month returns differ from zero by more than chance, over all tickers and months at once."""
    return evidence.seasonal_significance(cyc.completed_cycles(history_cycles(load_closes(spark, root))))


def cycle_restatement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each cycle's return beside the one a single fetch gives, to find jumps made by restated prices."""
    return restatements.cycle_restatement_audit(
        history_cycles(load_closes(spark, root)), read_table(spark, root, "price_fetches")
    )
