"""Jobs that look behind the seasonal averages: total returns, market-wide spread, falls, price errors, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclelens.operators import cycles as cyc
from cyclelens.operators import drawdowns, forecast, market, peers, price_errors, stretches, vendors
from cyclelens.operators import similar_years as years
from cyclelens.operators.risk import daily_returns
from cyclelens.operators.total_return import dividend_adjusted_closes
from cyclelens.plans.history import completed_summary, history_cycles, load_closes
from cyclelens.sources.fallback import normalize_fallback
from cyclelens.sources.fetch_log import ingest_bars
from cyclelens.sources.storage import new_run_dir, stored
from cyclelens.sources.tables import read_table


def fallback_total_return(spark: SparkSession, root: str) -> DataFrame:
    """The secondary vendor's closes adjusted for dividends, comparable with the primary vendor's."""
    return dividend_adjusted_closes(normalize_fallback(read_table(spark, root, "fallback_prices")))


def market_seasonality(spark: SparkSession, root: str, partials: str | None = None) -> DataFrame:
    """Distribution of all tickers' completed cycles by calendar month.

    ``partials`` is where partial results are kept between runs; by default a
    new place, so everything is computed.
    """
    path = partials or f"{new_run_dir(spark, 'market-seasonality')}/partials"
    completed = cyc.completed_cycles(history_cycles(load_closes(spark, root)))
    return market.market_seasonality(market.update_partials(completed, path))


def similar_years(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's earlier years, those most like its current year so far first."""
    return years.similar_years(daily_returns(load_closes(spark, root)))


def cycle_drawdowns(spark: SparkSession, root: str) -> DataFrame:
    """The deepest fall inside every expiry cycle."""
    closes = load_closes(spark, root)
    return drawdowns.cycle_drawdowns(closes, history_cycles(closes))


def suspect_prices(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Closes that look like single-day errors; the series without them is written to ``closes`` in ``out_dir``."""
    target = out_dir or new_run_dir(spark, "suspect-prices")
    closes = stored(spark, f"{target}/all", load_closes(spark, root))
    suspects = stored(spark, f"{target}/suspects", price_errors.suspect_days(closes))
    stored(spark, f"{target}/closes", price_errors.without_days(closes, suspects))
    return price_errors.with_cycles_hit(suspects, history_cycles(closes))


def seasonal_forecast(spark: SparkSession, root: str, year: int = 2026) -> DataFrame:
    """Each ticker's expected return for every month of ``year``, beside what came."""
    return forecast.seasonal_forecast(cyc.completed_cycles(history_cycles(load_closes(spark, root))), year)


def seasonal_peers(spark: SparkSession, root: str) -> DataFrame:
    """For each ticker, the ten tickers whose calendar months rise and fall most alike."""
    return peers.seasonal_peers(peers.month_profiles(completed_summary(spark, root)))


def median_intervals(spark: SparkSession, root: str) -> DataFrame:
    """How sure each month's median return is, given the length and spread of its record."""
    return stretches.median_intervals(cyc.completed_cycles(history_cycles(load_closes(spark, root))))


def seasonal_stretches(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of years in which a month's mean return held, to tell faded seasonality from current."""
    return stretches.seasonal_stretches(cyc.completed_cycles(history_cycles(load_closes(spark, root))))


def vendor_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far the two vendors agree on each ticker that both cover."""
    return vendors.vendor_agreement(
        ingest_bars(read_table(spark, root, "price_fetches")), normalize_fallback(read_table(spark, root, "fallback_prices"))
    )
