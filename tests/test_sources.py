"""Bars from the fetch log, the secondary vendor, the merge, and ticker and request parsing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from cyclelens.plans.study import validate_runs
from cyclelens.plans.watchlists import list_tickers, parsed_lists, quarantined_lists
from cyclelens.sources import closes as cls
from cyclelens.sources.fallback import normalize_fallback
from cyclelens.sources.fetch_log import ingest_bars, quarantined_fetch_rows
from cyclelens.sources.tables import FALLBACK_PRICES_SCHEMA, PRICE_FETCHES_SCHEMA

D = dt.date
UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def fetch(fid, ticker, day, close, adj, fetched, ingested=None):
    return (fid, ticker, day, close, close, close, close, adj, 100, fetched, ingested or fetched)


def fetch_rows():
    nan = float("nan")
    return [
        fetch(1, "abc", D(2024, 1, 2), 10.0, 9.0, ts(2024, 1, 3)),
        fetch(1, "abc", D(2024, 1, 3), 11.0, 10.0, ts(2024, 1, 3)),
        # A later fetch restates the adjusted close and corrects the close.
        fetch(2, " ABC\t", D(2024, 1, 3), 11.5, 10.4, ts(2024, 1, 5), ts(2024, 3, 1)),
        # Landed twice, and late, with an older fetch time: never wins.
        fetch(3, "ABC", D(2024, 1, 3), 99.0, 99.0, ts(2024, 1, 4), ts(2024, 6, 1)),
        fetch(3, "ABC", D(2024, 1, 3), 99.0, 99.0, ts(2024, 1, 4), ts(2024, 6, 1)),
        # The newest version wins whole, even with a null adjusted close.
        fetch(4, "abc　", D(2024, 1, 2), nan, None, ts(2024, 2, 1)),
        fetch(5, "  ", D(2024, 1, 2), 1.0, 1.0, ts(2024, 2, 1)),
    ]


def bars_of(spark, rows):
    return {(r.ticker, r.trade_date): r for r in ingest_bars(spark.createDataFrame(rows, PRICE_FETCHES_SCHEMA)).collect()}


def test_latest_version_wins(spark):
    bars = bars_of(spark, fetch_rows())
    assert set(bars) == {("ABC", D(2024, 1, 2)), ("ABC", D(2024, 1, 3))}
    assert bars[("ABC", D(2024, 1, 3))].close == 11.5 and bars[("ABC", D(2024, 1, 3))].fetch_id == 2
    jan2 = bars[("ABC", D(2024, 1, 2))]
    assert jan2.close is None and jan2.adj_close is None and jan2.fetch_id == 4


def test_result_ignores_row_order_and_repeats(spark):
    rows = fetch_rows()
    base = bars_of(spark, rows)
    assert bars_of(spark, list(reversed(rows)) + rows[:3]) == base


def test_empty_ticker_is_quarantined(spark):
    q = quarantined_fetch_rows(spark.createDataFrame(fetch_rows(), PRICE_FETCHES_SCHEMA)).collect()
    assert [r.fetch_id for r in q] == [5]


def test_fallback_local_dates_and_merge(spark):
    rows = [
        # Local midnight in Tokyo is 15:00 UTC the day before.
        ("JP1", ts(2024, 1, 3, 15), "Asia/Tokyo", 1.0, 1.0, 1.0, 5.0, 10, 0.0, 0.0, ts(2024, 2, 1)),
        ("NY1", ts(2024, 1, 4, 5), "America/New_York", 1.0, 1.0, 1.0, float("nan"), 10, 0.0, 0.0, ts(2024, 2, 1)),
        ("ABC", ts(2024, 1, 4, 5), "America/New_York", 1.0, 1.0, 1.0, 7.0, 10, 0.0, 0.0, ts(2024, 2, 1)),
    ]
    fb = normalize_fallback(spark.createDataFrame(rows + rows[:1], FALLBACK_PRICES_SCHEMA))
    got = {r.ticker: r for r in fb.collect()}
    assert got["JP1"].trade_date == D(2024, 1, 4) and got["NY1"].trade_date == D(2024, 1, 4)
    assert got["NY1"].close is None and fb.count() == 3
    primary = ingest_bars(spark.createDataFrame(fetch_rows(), PRICE_FETCHES_SCHEMA))
    merged = cls.merge_sources(primary, fb)
    sources = {r.ticker: r.source for r in merged.select("ticker", "source").distinct().collect()}
    assert sources == {"ABC": "primary", "JP1": "fallback", "NY1": "fallback"}
    closes = {(r.ticker, r.trade_date): r.close for r in cls.close_series(merged).collect()}
    assert closes == {("ABC", D(2024, 1, 3)): 10.4, ("JP1", D(2024, 1, 4)): 5.0}


def test_watchlist_parsing(spark):
    # Made-up lists with odd spacing, repeats, junk items and a full-width ticker.
    lists = spark.createDataFrame(
        [(1, "u1", " zmkt,\tabc ,, ZMKT,$abc ,ａｂｃ", ts(2024, 1, 1)), (2, "u2", None, ts(2024, 1, 1)),
         (3, None, " , 　,", ts(2024, 1, 1))],
        "list_id bigint, owner string, raw string, updated_at timestamp",
    )
    parsed = parsed_lists(lists)
    got = sorted((r.list_id, r.ticker) for r in list_tickers(parsed).collect())
    assert got == [(1, "$ABC"), (1, "ABC"), (1, "ZMKT"), (1, "ＡＢＣ")]
    assert sorted(r.list_id for r in quarantined_lists(parsed).collect()) == [2, 3]


def test_run_validation(spark):
    runs = spark.createDataFrame(
        [(1, [" b,a ", "A", None], 2015, 2016, ts(2024, 1, 1)), (2, ["x"], 2016, 2015, ts(2024, 1, 1)),
         (3, [",", " "], 2015, 2015, ts(2024, 1, 1)), (4, [], 2016, 2015, ts(2024, 1, 1))],
        "run_id bigint, ticker_args array<string>, start_year int, end_year int, submitted_at timestamp",
    )
    got = {r.run_id: r for r in validate_runs(runs).collect()}
    assert got[1].valid and got[1].tickers == ["B", "A"]
    assert (got[2].valid, got[2].reason) == (False, "end_before_start")
    assert (got[3].valid, got[3].reason) == (False, "no_tickers")
    assert got[4].reason == "end_before_start"
