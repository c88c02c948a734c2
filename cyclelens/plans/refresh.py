"""Incremental maintenance of the stored bars and cycles tables.

Bars keep the latest fetched version of each (ticker, trade_date). Because
the version order is a maximum, merging new fetch rows into the stored bars
equals a full rebuild, whatever the landing order, and merging the same rows
again changes nothing. Cycles are recomputed only for tickers whose closes
changed, and replace all stored cycles of those tickers, so cycles that no
longer exist disappear.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.plans.history import history_cycles
from cyclelens.sources import closes as cls
from cyclelens.sources.bucketed import BUCKET, BucketedTable
from cyclelens.sources.fallback import normalize_fallback
from cyclelens.sources.fetch_log import (
    BAR_COLUMNS,
    BAR_KEY,
    keyed_fetch_rows,
    latest_versions,
    quarantined_fetch_rows,
)
from cyclelens.sources.storage import new_run_dir, shared_dir
from cyclelens.sources.tables import read_table

# Landing time splitting the fetch log into an initial load and a later increment.
DEFAULT_CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def keyed_rows(fetches: DataFrame) -> DataFrame:
    """Fetch rows with a non-empty ticker key, as bar columns."""
    return keyed_fetch_rows(fetches).where(~F.col("empty_key")).select(*BAR_COLUMNS)


def build_bars(store: BucketedTable, fetches: DataFrame, quarantine: str | None = None) -> None:
    """Initial load: the latest version of every bar in ``fetches``; unusable rows go to ``quarantine``."""
    _quarantine(fetches, quarantine)
    store.write_all(latest_versions(keyed_rows(fetches)))


def _quarantine(fetches: DataFrame, path: str | None) -> None:
    if path is not None:
        quarantined_fetch_rows(fetches).write.mode("overwrite").parquet(path)


def outdated_buckets(store: BucketedTable, rows: DataFrame) -> list[int]:
    """Buckets where ``rows`` hold a bar that is missing from the stored ones or newer than there.

    Only keys and versions are compared, which costs far less than a rewrite.
    """
    version = F.struct("fetched_at", "fetch_id")
    landed = rows.select(*BAR_KEY, version.alias("landed"))
    stored = store.read_rows().select(*BAR_KEY, version.alias("stored"))
    both = landed.join(stored, list(BAR_KEY), "left")
    return store.touched_buckets(both.where(F.col("stored").isNull() | (F.col("landed") > F.col("stored"))))


def merge_bars(store: BucketedTable, fetches: DataFrame, quarantine: str | None = None) -> list[int]:
    """Merge new fetch rows into the stored bars; returns the bucket numbers rewritten.

    Only buckets that the rows change are read whole and rewritten, so merging
    the same rows again writes nothing; a missing table is created. Rows with an empty ticker key are written to
    ``quarantine`` when given (overwriting it, so a replay writes them once).
    """
    if not store.exists():
        build_bars(store, fetches, quarantine)
        return list(range(store.buckets))
    _quarantine(fetches, quarantine)
    rows = keyed_rows(fetches)
    buckets = outdated_buckets(store, rows)
    if buckets:
        rows = store.with_bucket(rows).where(F.col(BUCKET).isin(buckets)).drop(BUCKET)
        merged = latest_versions(store.read_rows(buckets).select(*BAR_COLUMNS).unionByName(rows))
        store.replace_buckets(merged, buckets)
    return buckets


def closes_of(bars: DataFrame, fallback_bars: DataFrame) -> DataFrame:
    return cls.close_series(cls.merge_sources(bars, fallback_bars))


def build_cycles(cycles: BucketedTable, bars: BucketedTable, fallback_bars: DataFrame) -> None:
    """Cycles of every ticker, noting the version of the bars they come from."""
    source = bars.snapshot()
    fresh = history_cycles(closes_of(bars.read_rows(at=source), fallback_bars))
    cycles.write_all(fresh, bars_version=source.version)


def refresh_cycles(cycles: BucketedTable, bars: BucketedTable, fallback_bars: DataFrame) -> DataFrame:
    """Bring the stored cycles up to the latest bars; returns the tickers whose closes changed.

    The cycles table notes which version of the bars it was made from. Buckets
    of bars rewritten since then are compared in both versions, so changes
    merged by a run that stopped before its cycles were written are found by
    the next one. A missing cycles table is built whole.
    """
    if not cycles.exists():
        build_cycles(cycles, bars, fallback_bars)
        return cycles.read_rows().select("ticker").distinct()
    shared_dir(bars.spark)
    after, before = bars.snapshot(), bars.snapshot(cycles.snapshot().notes["bars_version"])
    buckets = [b for b in range(bars.buckets) if after.folders.get(b) != before.folders.get(b)]
    fallback = bars.with_bucket(fallback_bars).where(F.col(BUCKET).isin(buckets)).drop(BUCKET)
    old, new = (closes_of(bars.read_rows(buckets, at=v).select(*BAR_COLUMNS), fallback) for v in (before, after))
    diff = old.alias("o").join(new.alias("n"), ["ticker", "trade_date"], "full_outer").where(
        ~F.col("o.close").eqNullSafe(F.col("n.close"))
    )
    changed = diff.select("ticker").distinct().checkpoint(eager=True)
    touched = cycles.touched_buckets(changed)
    kept = cycles.read_rows(touched).join(changed, "ticker", "left_anti")
    fresh = history_cycles(new.join(changed, "ticker", "left_semi"))
    cycles.replace_buckets(kept.unionByName(fresh), touched, bars_version=after.version)
    return changed


def bar_upsert(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Load bars landed before ``cutoff``, merge the rest, and return the stored table.

    The merge is run twice to show that a rerun leaves the table unchanged.
    """
    target = out_dir or new_run_dir(spark, "bar-upsert")
    fetches = read_table(spark, root, "price_fetches")
    store = BucketedTable(spark, f"{target}/bars")
    build_bars(store, fetches.where(F.col("ingested_at") < F.lit(cutoff)), quarantine=f"{target}/quarantine/first")
    later = fetches.where(F.col("ingested_at") >= F.lit(cutoff))
    merge_bars(store, later, quarantine=f"{target}/quarantine/later")
    merge_bars(store, later)
    return store.read_rows().select(*BAR_COLUMNS)


def cycle_table_refresh(
    spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """Build the cycles table from data landed before ``cutoff``, refresh it with the rest, return it."""
    target = out_dir or new_run_dir(spark, "cycle-refresh")
    fetches = read_table(spark, root, "price_fetches")
    fallback_bars = normalize_fallback(read_table(spark, root, "fallback_prices"))
    bars = BucketedTable(spark, f"{target}/bars")
    cycles = BucketedTable(spark, f"{target}/cycles")
    build_bars(bars, fetches.where(F.col("ingested_at") < F.lit(cutoff)))
    build_cycles(cycles, bars, fallback_bars)
    later = fetches.where(F.col("ingested_at") >= F.lit(cutoff))
    for _ in range(2):
        refresh_from_rows(bars, cycles, fallback_bars, later)
    return cycles.read_rows()


def refresh_from_rows(
    bars: BucketedTable, cycles: BucketedTable, fallback_bars: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Merge new fetch rows into the bars and refresh the cycles of tickers whose closes changed."""
    merge_bars(bars, fetches)
    return refresh_cycles(cycles, bars, fallback_bars)
