"""Small examples worked out by hand: week segments, cycle months, stored dashboard tables, load quality, demand."""

from __future__ import annotations

import datetime as dt

import pytest

from cyclelens.plans.dashboard import BUNDLE_DATASETS, Dashboard, write_bundle
from cyclelens.plans.quality import quality_report
from cyclelens.sources.tables import PRICE_FETCHES_SCHEMA

D = dt.date


@pytest.fixture()
def board(ramp):
    return Dashboard(ramp, as_of=D(2022, 6, 8), month=1, lookback_n=10)


def test_cycle_months_end_on_the_last_trading_day_by_the_third_friday(board):
    ends = [(r.cycle_label, r.end_date) for r in board.cycle_months.orderBy("cycle_year", "cycle_month").collect()]
    assert ends == [
        ("Jan", D(2021, 1, 15)), ("Feb", D(2021, 2, 19)), ("Mar", D(2021, 3, 19)), ("Apr", D(2021, 4, 16)),
        ("May", D(2021, 5, 21)), ("Jun", D(2021, 6, 18)), ("Jul", D(2021, 7, 16)), ("Aug", D(2021, 8, 20)),
        ("Sep", D(2021, 9, 17)), ("Oct", D(2021, 10, 15)), ("Nov", D(2021, 11, 19)), ("Dec", D(2021, 12, 17)),
        ("Jan", D(2022, 1, 21)), ("Feb", D(2022, 2, 18)), ("Mar", D(2022, 3, 18)),
        ("Apr", D(2022, 4, 14)),  # Good Friday is no trading day
        ("May", D(2022, 5, 20)), ("Jun", D(2022, 6, 8)),  # unfinished
    ]


def test_week_segments_are_clipped_to_month_and_trading_days(board):
    found = {}
    for r in board.week_segments.orderBy("segment_no").collect():
        found.setdefault((r.cycle_year, r.cycle_month), []).append((r.segment_no, r.start_date.day, r.end_date.day))
    # New Year and Martin Luther King Day are no trading days.
    assert found[2021, 1] == [(1, 4, 8), (2, 11, 15), (3, 19, 22), (4, 25, 29)]
    assert found[2021, 10] == [(1, 1, 1), (2, 4, 8), (3, 11, 15), (4, 18, 22), (5, 25, 29)]
    assert found[2022, 5] == [(1, 2, 6), (2, 9, 13), (3, 16, 20), (4, 23, 27), (5, 30, 31)]
    assert found[2022, 6] == [(1, 1, 3), (2, 6, 8)]
    assert len(found) == 18


def test_stored_dashboard_tables(spark, board, scratch):
    paths = write_bundle(board, scratch)
    assert set(paths) == set(BUNDLE_DATASETS)
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    # The close is 100 plus the days since 1 December 2020.
    cycles = {r.cycle_year: r.return_pct for r in tables["last_n_cycles"].collect()}
    first, second = (145 / 117 - 1) * 100, (516 / 481 - 1) * 100
    assert cycles == pytest.approx({2021: first, 2022: second})
    (metrics,) = tables["month_metrics"].collect()
    assert metrics.mean_return_pct == pytest.approx((first + second) / 2)
    assert metrics.std_return_pct == pytest.approx((first - second) / 2**0.5)
    assert tables["pad_missing_years"].count() == 18 + 8  # 2013 to 2020 have no cycles
    weeks = {1: (138 / 130 - 1, 502 / 495 - 1), 4: (152 / 145 - 1, 523 / 516 - 1)}  # first week, and that after expiry
    january = next(r for r in tables["month_bucket_matrix"].collect() if r.cycle_month == 1)
    for name, (before, after) in zip(("week_1", "post_opex_week"), weeks.values()):
        assert january[f"{name}_mean"] == pytest.approx(50 * (before + after))
        assert january[f"{name}_std"] == pytest.approx(100 * abs(before - after) / 2**0.5)
    assert {name: tables[name].count() for name in ("monthly_comparison", "weekly_summary", "weekly_by_month")} == {
        "monthly_comparison": 12, "weekly_summary": 4, "weekly_by_month": 48,
    }


def test_load_quality_counts(spark):
    def fetched(number: int, ticker: str, day: int, close: float | None, adjusted: float | None) -> tuple:
        at = dt.datetime(2024, 2, number, tzinfo=dt.timezone.utc)
        return (number, ticker, D(2024, 1, day), close, close, close, close, adjusted, 100, at, at)

    rows = [
        fetched(1, "abc", 4, 10.0, 9.0), fetched(1, "abc", 4, 10.0, 9.0),  # landed twice
        fetched(2, "ABC", 4, 10.0, 8.5),  # restated
        fetched(1, "abc", 5, 11.0, 10.0), fetched(2, "ABC", 5, 12.0, 10.0),  # fetched again, adjusted close unchanged
        fetched(1, "abc", 6, 0.0, None),  # a Saturday without a price
        fetched(3, "abc", 8, float("nan"), 7.0),
        fetched(3, "  ", 8, 1.0, 1.0),
    ]
    (found,) = quality_report(spark.createDataFrame(rows, PRICE_FETCHES_SCHEMA)).collect()
    assert found.asDict() == {
        "ticker": "ABC", "raw_rows": 7, "repeated_rows": 1, "fetches": 3, "bars": 4, "multi_version_bars": 2,
        "restated_bars": 1, "null_close_bars": 1, "null_adj_close_bars": 1, "zero_close_bars": 1, "weekend_bars": 1,
        "first_date": D(2024, 1, 4), "last_date": D(2024, 1, 8),
    }
