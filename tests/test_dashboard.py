"""Dashboard datasets on the ramp series: risk metrics, lookbacks, week buckets, year-to-date paths."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cyclelens.plans.dashboard import Dashboard
from tests.conftest import closes_df, ramp_rows

D = dt.date
RAMP_AS_OF = D(2022, 6, 8)


@pytest.fixture()
def board(ramp):
    return Dashboard(ramp, as_of=RAMP_AS_OF, month=1, lookback_n=10)


def test_january_metrics(board):
    m = board.month_metrics.collect()
    assert len(m) == 1
    r = m[0]
    assert r.observations == 2
    assert r.mean_return_pct == pytest.approx(15.604066, abs=1e-6)
    assert r.std_return_pct == pytest.approx(11.776946, abs=1e-6)
    assert r.daily_vol_pct == pytest.approx(0.669537, abs=1e-6)
    assert r.annualized_sharpe == pytest.approx(15.447465, abs=1e-6)
    assert board.cycle_daily_returns.count() == 44


def test_pooled_days_compound_to_cycle_return(board):
    days = board.cycle_daily_returns.groupBy("cycle_year").agg(
        F.product(F.lit(1.0) + F.col("daily_return")).alias("g")
    )
    cycles = board.last_n_cycles.select("cycle_year", "return_pct")
    for r in days.join(cycles, "cycle_year").collect():
        assert (r.g - 1) * 100 == pytest.approx(r.return_pct, rel=1e-9)


def test_all_month_metrics_has_twelve_rows(board):
    rows = board.month_metrics_all.collect()
    assert sorted(r.cycle_month for r in rows) == list(range(1, 13))
    jan = [r for r in rows if r.cycle_month == 1][0]
    assert jan.daily_vol_pct == pytest.approx(0.669537, abs=1e-6)


def test_week_buckets(board):
    got = {
        (r.cycle_year, r.cycle_month, r.bucket_key): r
        for r in board.week_bucket_returns.collect()
    }
    jan = [k for k in got if k[:2] == (2021, 1)]
    assert sorted(k[2] for k in jan) == ["opex_week", "post_opex_week", "week_1", "week_2"]
    assert got[(2021, 1, "week_1")].return_pct == pytest.approx(6.153846, abs=1e-6)
    assert got[(2021, 1, "week_2")].start_date == got[(2021, 1, "opex_week")].start_date == D(2021, 1, 11)
    assert got[(2021, 1, "opex_week")].return_pct == pytest.approx(5.072464, abs=1e-6)
    assert got[(2021, 1, "post_opex_week")].return_pct == pytest.approx(4.827586, abs=1e-6)
    oct1 = got[(2021, 10, "week_1")]
    assert oct1.start_date == oct1.end_date == D(2021, 10, 1)
    assert oct1.return_pct == pytest.approx(0.248139, abs=1e-6)
    assert got[(2021, 10, "post_opex_week")].return_pct == pytest.approx(1.674641, abs=1e-6)
    assert (2022, 6, "post_opex_week") not in got
    assert got[(2022, 6, "opex_week")].return_pct == pytest.approx(0.770416, abs=1e-6)
    assert not [k for k in got if k[:2] == (2020, 12)]


def test_month_bucket_matrix_shape(board):
    rows = board.month_bucket_matrix.collect()
    assert len(rows) == 12
    assert {"week_1_mean", "post_opex_week_std"} <= set(board.month_bucket_matrix.columns)


def test_ytd_paths_and_prior_mean(board):
    paths = board.ytd_paths.collect()
    by_year = {}
    for r in paths:
        by_year.setdefault(r.year, []).append(r)
    for y in by_year:
        by_year[y].sort(key=lambda r: r.trading_day_of_year)
    assert [len(by_year[y]) for y in (2020, 2021, 2022)] == [22, 259, 112]
    assert by_year[2020][0].cum_return_pct == pytest.approx(1.0, abs=1e-6)
    assert by_year[2020][-1].cum_return_pct == pytest.approx(30.0, abs=1e-6)
    assert by_year[2021][0].cum_return_pct == pytest.approx(3.076923, abs=1e-6)
    assert by_year[2021][-1].cum_return_pct == pytest.approx(280.769231, abs=1e-6)
    assert by_year[2022][-1].cum_return_pct == pytest.approx(32.121212, abs=1e-6)
    prior = {r.trading_day_of_year: r for r in board.ytd_prior_mean.collect()}
    assert prior[1].mean_cum_return_pct == pytest.approx(2.038462, abs=1e-6) and prior[1].years == 2
    assert prior[22].mean_cum_return_pct == pytest.approx(28.076923, abs=1e-6)
    assert prior[23].mean_cum_return_pct == pytest.approx(26.923077, abs=1e-6) and prior[23].years == 1
    overlay = board.ytd_overlay.collect()
    current = [r for r in overlay if r.series == "current"]
    assert len(current) == 112 and {(r.first_year, r.last_year) for r in current} == {(2022, 2022)}
    assert {(r.first_year, r.last_year) for r in overlay if r.series == "prior_mean"} == {(2020, 2021)}


def test_three_lookbacks(spark):
    # Flat price of 100 from 2016 to the ramp's start, then the ramp.
    early = ramp_rows(start=D(2016, 1, 4), end=D(2020, 11, 30), holidays=set(), price=lambda d: 100.0)
    df = closes_df(spark, early + ramp_rows())
    board = Dashboard(df, as_of=RAMP_AS_OF, month=7, lookback_n=3)
    assert sorted(r.cycle_year for r in board.last_n_cycles.collect()) == [2019, 2020, 2021]
    trailing = {(r.cycle_year, r.cycle_month) for r in board.trailing_years.collect()}
    assert {y for y, m in trailing if m == 7} == {2020, 2021}
    assert sorted(r.year for r in board.ytd_years.collect()) == [2019, 2020, 2021, 2022]


def test_padding_rows(ramp):
    board = Dashboard(ramp, as_of=RAMP_AS_OF, month=1, lookback_n=3)
    padded = board.pad_missing_years.collect()
    pads = [r for r in padded if r.return_pct is None and r.start_date is None]
    assert [(r.cycle_year, r.cycle_month, r.cycle_label) for r in pads] == [(2020, 1, "Jan")]
    comparison = {r.cycle_month: r for r in board.monthly_comparison.collect()}
    assert comparison[1].observations == 2
    matrix = {r.cycle_year: r for r in board.year_month_matrix.collect()}
    assert all(matrix[2020][m] is None for m in ("Jan", "Jun", "Dec"))


def test_constant_price_gives_zero_returns_and_no_sharpe(spark):
    df = closes_df(spark, ramp_rows(price=lambda d: 50.0))
    r = Dashboard(df, as_of=RAMP_AS_OF, month=1, lookback_n=10).month_metrics.collect()[0]
    assert r.mean_return_pct == 0.0 and r.daily_vol_pct == 0.0 and r.annualized_sharpe is None
    s = Dashboard(df, as_of=RAMP_AS_OF, month=1, lookback_n=10).weekly_summary.collect()
    assert all(x.win_rate == 0.0 for x in s)


def test_only_current_year_has_no_overlay(spark):
    df = closes_df(spark, ramp_rows(start=D(2022, 1, 3)))
    assert Dashboard(df, as_of=RAMP_AS_OF, month=1, lookback_n=10).ytd_overlay.count() == 0


def test_report_text(spark):
    from cyclelens.operators.reports import cycle_report, metrics_report

    cycles = spark.createDataFrame(
        [("A", 2020, 1, D(2020, 1, 2), D(2020, 1, 17), 2.675, 3.0, -0.001),
         ("A", 2021, 1, None, None, None, None, None)],
        "ticker string, cycle_year int, cycle_month int, start_date date, end_date date, "
        "start_close double, end_close double, return_pct double",
    )
    got = {r.cycle_year: r for r in cycle_report(cycles).collect()}
    assert got[2020].start_close_text == "2.67" and got[2020].return_text == "-0.00"
    assert got[2020].start_date_text == "2020-01-02" and got[2020].return_class == "negative"
    assert got[2021].return_text == "—" and got[2021].start_date_text == "" and got[2021].return_class == "missing"
    metrics = spark.createDataFrame(
        [("A", 1, 1.234, 0.4, None, 1.005), ("B", 1, 0.0, None, 2.0, None)],
        "ticker string, cycle_month int, mean_return_pct double, std_return_pct double, "
        "daily_vol_pct double, annualized_sharpe double",
    )
    m = {r.ticker: r for r in metrics_report(metrics).collect()}
    assert (m["A"].mean_text, m["A"].std_text, m["A"].vol_text, m["A"].sharpe_text) == ("+1.23%", "0.40%", "N/A", "1.00")
    assert (m["B"].mean_text, m["B"].mean_class, m["B"].sharpe_text) == ("+0.00%", "zero", "N/A")


def test_stored_frames_stay_split_by_series(spark, scratch, monkeypatch):
    """Large logs are split into more tasks by ticker, also after frames were stored."""
    from cyclelens.plans import dashboard, history
    from cyclelens.sources.tables import FALLBACK_PRICES_SCHEMA, PRICE_FETCHES_SCHEMA

    seen = dt.datetime(2026, 1, 1)
    rows = [(1, t, d, c, c, c, c, c, 1, seen, seen) for t, d, c in ramp_rows()]
    spark.createDataFrame(rows, PRICE_FETCHES_SCHEMA).write.parquet(f"{scratch}/price_fetches.parquet")
    spark.createDataFrame([], FALLBACK_PRICES_SCHEMA).write.parquet(f"{scratch}/fallback_prices.parquet")
    size = history.price_log_bytes(spark, scratch)
    assert history.ticker_tasks(spark, size) is None
    monkeypatch.setattr(history, "LOG_BYTES_PER_TASK", size // 200)
    tasks = history.ticker_tasks(spark, size)
    assert tasks >= 200
    assert dashboard.load_dashboard(spark, scratch).horizon.rdd.getNumPartitions() == tasks


def test_joins_of_days_with_months_are_split_as_asked(ramp, board):
    """Their parts follow the size of the logs, not the session's number of shuffle partitions."""
    split = Dashboard(ramp, as_of=RAMP_AS_OF, month=1, lookback_n=10, tasks=11)
    for name in ("week_bucket_returns", "cycle_daily_returns"):
        assert split.dataset(name).rdd.getNumPartitions() == 11
        assert sorted(split.dataset(name).collect()) == sorted(board.dataset(name).collect())


def test_versions_of_a_large_log_are_chosen_in_more_parts(spark):
    from cyclelens.sources.fetch_log import adjusted_closes
    from cyclelens.sources.tables import PRICE_FETCHES_SCHEMA

    day = D(2026, 1, 5)
    rows = [(k, "A", day, c, c, c, c, c, 1, *[dt.datetime(2026, 1, 5 + k)] * 2) for k, c in ((1, 10.0), (2, 11.0))]
    closes = adjusted_closes(spark.createDataFrame(rows, PRICE_FETCHES_SCHEMA), tasks=11)
    assert closes.rdd.getNumPartitions() == 11
    assert [tuple(r) for r in closes.collect()] == [("A", day, 11.0)]


def test_bundle_works_out_shared_datasets_once(ramp, scratch):
    """Datasets derived from the padded years or the week returns read their stored tables."""
    from cyclelens.plans.dashboard import write_bundle

    split = Dashboard(ramp, as_of=RAMP_AS_OF, month=1, lookback_n=10, tasks=3)
    paths = write_bundle(split, scratch)
    sources = {"pad_missing_years": "year_month_matrix", "week_bucket_returns": "weekly_by_month"}
    for source, derived in sources.items():
        files = split.dataset(derived).inputFiles()
        assert files and all(paths[source] in file for file in files)
