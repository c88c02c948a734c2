"""Total returns, market spread, similar years, falls, price errors, forecasts and vendors, against direct searches."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from cyclelens.operators import drawdowns, forecast, market, price_errors, similar_years, vendors
from cyclelens.operators.risk import daily_returns
from cyclelens.operators.total_return import dividend_adjusted_closes
from cyclelens.plans import insights
from cyclelens.plans.history import history_cycles
from tests.conftest import closes_df, ramp_rows

DAY = dt.date(2020, 1, 1)
CYCLES = "ticker string, cycle_year int, cycle_month int, return_pct double"


def walk(seed: int, days: int, ticker: str = "A", gap: tuple[int, int] = (0, 0)) -> list[tuple[str, dt.date, float]]:
    """A made-up price series on weekdays, without the days from ``gap[0]`` to ``gap[1]``."""
    rng, price, rows = random.Random(seed), 100.0, []
    for i in range(days):
        price *= 1 + rng.choice([-0.03, -0.01, 0.0, 0.01, 0.035])
        day = DAY + dt.timedelta(days=i)
        if day.weekday() < 5 and not gap[0] <= i < gap[1]:
            rows.append((ticker, day, round(price, 2)))
    return rows


def test_dividends_lower_earlier_closes(spark):
    bars = [(100.0, 0.0), (100.0, 10.0), (None, 9.0), (80.0, 0.0), (80.0, 90.0), (80.0, -1.0), (88.0, 8.0), (90.0, 0.0)]
    rows = [("A", DAY + dt.timedelta(days=i), close, paid) for i, (close, paid) in enumerate(bars)]
    rows += [("B", DAY, 5.0, 5.0), ("B", DAY + dt.timedelta(days=1), 6.0, None)]
    found = dividend_adjusted_closes(spark.createDataFrame(rows, "ticker string, trade_date date, close double, dividends double"))
    got = {(r.ticker, (r.trade_date - DAY).days): r.adj_close for r in found.collect()}
    first, second, third = 1 - 10 / 100, 1 - 9 / 100, 1 - 8 / 80  # 90 exceeds the close before it, -1 is none
    assert got == pytest.approx({
        ("A", 0): 100 * first * second * third, ("A", 1): 100 * second * third, ("A", 3): 80 * third,
        ("A", 4): 80 * third, ("A", 5): 80 * third, ("A", 6): 88, ("A", 7): 90, ("B", 0): 5, ("B", 1): 6,
    })


def test_market_partials_merge_and_only_changed_ones_are_replaced(spark, scratch):
    rng = random.Random(1)
    rows = [(f"T{t}", y, m, rng.gauss(m, 5)) for t in range(700) for y in range(2015, 2023) for m in (1, 2)]
    rows += [("T1", 2030, 7, 3.0), ("T1", 2030, 8, None)]
    path = f"{scratch}/partials"

    def files() -> set[str]:
        return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}

    market.update_partials(spark.createDataFrame(rows, CYCLES), path)
    before = files()
    changed = [(t, y, m, r + 50 if (y, m) == (2016, 1) and r else r) for t, y, m, r in rows if (y, m) != (2030, 7)]
    changed += [("T1", 2023, 2, 1.0)]
    partials = market.update_partials(spark.createDataFrame(changed, CYCLES), path)
    replaced = {f.split("cycle_year=")[1].rsplit("/", 1)[0] for f in before ^ files()}
    assert replaced == {"2016/cycle_month=1", "2023/cycle_month=2", "2030/cycle_month=7"}
    found = {r.cycle_month: r for r in market.market_seasonality(partials).collect()}
    assert set(found) == {1, 2}
    for month, row in found.items():
        values = sorted(r for _, _, m, r in changed if m == month and r is not None)
        assert (row.observations, row.years) == (len(values), 8 + (month == 2))
        assert row.avg_return_pct == pytest.approx(statistics.fmean(values))
        assert row.std_return_pct == pytest.approx(statistics.stdev(values))
        assert row.win_rate == pytest.approx(100 * sum(v > 0 for v in values) / len(values))
        for name, q in market.QUANTILES.items():
            assert abs(values.index(row[f"{name}_return_pct"]) + 1 - q * len(values)) <= max(1, 0.01 * len(values))


def test_similar_years_match_a_direct_search(spark):
    rows = walk(3, 1700) + walk(4, 1500, "B", (400, 900)) + walk(5, 30, "C")
    found = similar_years.similar_years(daily_returns(closes_df(spark, rows))).collect()
    expected = {}
    for ticker in "ABC":
        years, last = {}, None
        for name, day, close in rows:
            if name == ticker:
                if last is not None:
                    path = years.setdefault(day.year, [])
                    path.append(((path[-1][0] if path else 1.0) * close / last, close))
                last = close
        now = max(years)
        n = len(years[now])
        for year, path in years.items():
            if year < now and len(path) >= n:
                apart = sum(((a - b) * 100) ** 2 for (a, _), (b, _) in zip(path, years[now]))
                rest = (path[-1][1] / path[n - 1][1] - 1) * 100
                expected[ticker, year] = (now, n, (apart / n) ** 0.5, rest)
    assert {(r.ticker, r.year) for r in found} == set(expected) and len(found) >= 4
    for r in found:
        assert (r.current_year, r.days_compared, r.distance, r.rest_return_pct) == pytest.approx(expected[r.ticker, r.year], abs=1e-9)
        closer = sum(e[2] < r.distance - 1e-9 for (t, _), e in expected.items() if t == r.ticker)
        assert r.rank == closer + 1


def test_drawdowns_match_a_direct_search(spark):
    rows = walk(7, 500) + walk(8, 400, "B", (100, 210)) + [("C", d, c) for _, d, c in walk(9, 90) if c] + [("D", DAY, 0.0)]
    closes = closes_df(spark, rows)
    cycles = history_cycles(closes).collect()
    found = {(r.ticker, r.cycle_year, r.cycle_month): r for r in drawdowns.cycle_drawdowns(closes, history_cycles(closes)).collect()}
    assert len(found) == len(cycles) > 20
    for cycle in cycles:
        days = [(d, c) for t, d, c in rows if t == cycle.ticker and cycle.start_date <= d <= cycle.end_date]
        falls = [((c / max(x for _, x in days[: i + 1]) - 1) * 100, d, i) for i, (d, c) in enumerate(days)]
        least, trough, i = min(falls)
        row = found[cycle.ticker, cycle.cycle_year, cycle.cycle_month]
        assert row.max_drawdown_pct == pytest.approx(least) and row.return_pct == cycle.return_pct
        high = max(c for _, c in days[: i + 1])
        expected = (next(d for d, c in days if c == high), trough) if least < 0 else (None, None)
        assert (row.peak_date, row.trough_date) == expected


def test_spikes_are_suspect_and_lasting_jumps_are_not(spark):
    prices = [100.0] * 12 + [111.0] + [100.0] * 8 + [150.0] * 20 + [140.0] + [150.0] * 5 + [0.0] + [150.0] * 4
    rows = [("A", DAY + dt.timedelta(days=i), p) for i, p in enumerate(prices)]
    found = price_errors.suspect_days(closes_df(spark, rows))
    assert [((r.trade_date - DAY).days, r.close, r.neighbour_median) for r in found.collect()] == [(12, 111.0, 100.0)]
    cycles = spark.createDataFrame(
        [("A", DAY, DAY + dt.timedelta(days=12)), ("A", DAY + dt.timedelta(days=12), DAY + dt.timedelta(days=12))],
        "ticker string, start_date date, end_date date",
    )
    assert [r.cycles_hit for r in price_errors.with_cycles_hit(found, cycles).collect()] == [2]
    assert price_errors.without_days(closes_df(spark, rows), found).count() == len(rows) - 1


def test_forecasts_use_the_past_and_beat_plain_means(spark):
    rng = random.Random(6)
    rows = [
        (f"T{t}", year, month, rng.gauss(month / 4 + own, 8))
        for t in range(150) for month in range(1, 13) for own in [rng.gauss(0, 1)] for year in range(2014, 2022)
    ]
    rows += [("NEW", 2021, 1, 4.0), ("OLD", 2015, 1, 99.0), ("OLD", 2016, 1, None)]
    found = forecast.seasonal_forecast(spark.createDataFrame(rows, CYCLES), 2021).collect()
    assert len(found) == 150 * 12 + 1
    tested = [r for r in found if r.actual_return_pct is not None]
    plain = statistics.fmean((r.plain_mean_pct - r.actual_return_pct) ** 2 for r in tested)
    assert statistics.fmean((r.forecast_pct - r.actual_return_pct) ** 2 for r in tested) < 0.95 * plain
    assert all(min(r.plain_mean_pct, r.market_mean_pct) <= r.forecast_pct <= max(r.plain_mean_pct, r.market_mean_pct) for r in found)
    later = [(t, y, m, r * 3 if y >= 2021 and r else r) for t, y, m, r in rows]
    again = forecast.seasonal_forecast(spark.createDataFrame(later, CYCLES), 2021).collect()
    forecasts = [{(r.ticker, r.cycle_month): r.forecast_pct for r in result} for result in (found, again)]
    assert forecasts[0] == pytest.approx(forecasts[1])
    (alone,) = forecast.seasonal_forecast(spark.createDataFrame([("A", 2020, 1, 2.0)], CYCLES), 2021).collect()
    assert alone.forecast_pct == 2.0


def test_vendors_are_compared_on_common_days(spark):
    ours = [("A", 0, 10.0), ("A", 1, 11.0), ("A", 2, 12.0), ("A", 3, None), ("A", 4, 9.0), ("B", 0, 1.0), ("C", 0, 1.0)]
    theirs = [("A", 0, 20.0), ("A", 1, 0.0), ("A", 2, 30.0), ("A", 3, 1.0), ("A", 4, 18.0), ("B", 1, 1.0), ("D", 0, 1.0)]
    frames = [closes_df(spark, [(t, DAY + dt.timedelta(days=d), c) for t, d, c in rows]) for rows in (ours, theirs)]
    found = {r.ticker: r for r in vendors.vendor_agreement(*frames).collect()}
    assert set(found) == {"A", "B"}
    assert tuple(found["A"])[1:5] == (3, 1, 1, 2.0) and found["A"].return_correlation == pytest.approx(1.0)
    assert tuple(found["B"])[1:] == (0, 1, 1, None, None)


def test_jobs_run_on_stored_tables(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    suspects = insights.suspect_prices(spark, root, scratch)
    kept, everything = (spark.read.parquet(f"{scratch}/{name}").count() for name in ("closes", "all"))
    assert kept + suspects.count() == everything
    assert insights.cycle_drawdowns(spark, root).where(F.col("max_drawdown_pct") > 0).count() == 0
    assert insights.market_seasonality(spark, root).count() == 12
    assert insights.fallback_total_return(spark, root).where("adj_close > close").count() == 0


def test_spread_is_only_worked_out_for_days_that_are_far_off(spark, capsys):
    price_errors.suspect_days(closes_df(spark, ramp_rows())).explain()
    plan = capsys.readouterr().out
    assert "CASE WHEN" in plan and "collect_list" not in plan
