"""Seasonal peers, median intervals and stretches of years, against direct searches on made-up returns."""

from __future__ import annotations

import itertools
import math
import random
import statistics

import numpy as np
import pytest

from cyclelens.operators import peers, stretches

CYCLES = "ticker string, cycle_year int, cycle_month int, return_pct double"
SUMMARY = "ticker string, cycle_month int, observations long, avg_return_pct double"


def summary_rows(means: dict[str, list[float]], observations: int = 5) -> list[tuple]:
    return [(t, m + 1, observations, float(v)) for t, values in means.items() for m, v in enumerate(values)]


def test_peers_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(peers, "BLOCK", 60)  # crowded cells are cut into several blocks
    monkeypatch.setattr(peers, "TRIAL_TICKERS", 200)
    rng = np.random.default_rng(5)
    kinds = rng.normal(0, 3, (8, 12))
    means = {f"T{i}": kinds[i % 8] + rng.normal(0, 2, 12) for i in range(700)}
    means |= {f"COPY{i:03}": kinds[0] + i % 3 for i in range(300)}  # one profile, whatever is added to it
    rows = summary_rows(means) + summary_rows({"FLAT": [1.0] * 12}) + summary_rows({"SHORT": range(12)}, 4)
    rows += summary_rows({"PART": range(11)})
    found = peers.seasonal_peers(peers.month_profiles(spark.createDataFrame(rows, SUMMARY))).collect()
    names = list(means)
    at = {name: i for i, name in enumerate(names)}
    likeness = np.corrcoef(np.stack([means[n] for n in names]))
    np.fill_diagonal(likeness, -2)
    tenth = np.sort(likeness, axis=1)[:, -10]
    by_ticker = {}
    for r in found:
        assert r.similarity == pytest.approx(likeness[at[r.ticker], at[r.peer]], abs=1e-9)
        by_ticker.setdefault(r.ticker, []).append(r)
    assert set(by_ticker) == set(names)
    for rows in by_ticker.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, 11)) and len({r.peer for r in rows}) == 10
        assert all(a.similarity >= b.similarity for a, b in zip(rows, rows[1:]))
    assert statistics.fmean(r.similarity >= tenth[at[r.ticker]] - 1e-9 for r in found) >= 0.9


def test_few_tickers_are_all_peers_and_none_have_none(spark):
    few = {"A": range(12), "B": [2 * v for v in range(12)], "C": [-v for v in range(12)]}
    found = peers.seasonal_peers(peers.month_profiles(spark.createDataFrame(summary_rows(few), SUMMARY))).collect()
    got = {(r.ticker, r.rank): (r.peer, round(r.similarity, 9)) for r in found}
    assert got[("A", 1)] == ("B", 1.0) and got[("A", 2)] == ("C", -1.0) and len(got) == 6
    for rows in ([], summary_rows({"A": range(12)})):
        assert peers.seasonal_peers(peers.month_profiles(spark.createDataFrame(rows, SUMMARY))).collect() == []


def test_median_ranges_hold_the_true_median_as_often_as_stated(spark):
    rng = random.Random(2)
    rows = [(f"T{t}", 2000 + y, m, rng.gauss(m, 4)) for t in range(150) for m in range(1, 7) for y in range(17)]
    rows += [("NEW", 2020, 1, 3.0), ("NEW", 2021, 1, 5.0), ("NEW", 2022, 1, None), ("NONE", 2022, 1, None)]
    rows += [("SAME", 2000 + y, 1, 2.5) for y in range(5)]
    cycles = spark.createDataFrame(rows, CYCLES)
    found = stretches.median_intervals(cycles).collect()
    assert sorted(found) == sorted(stretches.median_intervals(cycles.repartition(5)).collect())
    tested = [r for r in found if r.ticker.startswith("T")]
    assert len(tested) == 900
    assert 0.86 <= statistics.fmean(r.low_return_pct <= r.cycle_month <= r.high_return_pct for r in tested) <= 0.96
    assert all(r.low_return_pct <= r.median_return_pct <= r.high_return_pct for r in tested)
    others = {r.ticker: tuple(r)[3:] for r in found if not r.ticker.startswith("T")}
    assert others == {"NEW": (2, 4.0, None, None), "SAME": (5, 2.5, 2.5, 2.5)}


def test_resampling_weights_have_mean_and_variance_one():
    weights = stretches.poisson_weights()
    assert statistics.fmean(weights) == pytest.approx(1, abs=0.01)
    assert statistics.pvariance(weights) == pytest.approx(1, abs=0.05)


def best_cut(values: list[float], price: float) -> list[int]:
    """The cheapest of all ways to cut ``values`` into stretches of at least three, as their ends."""
    n, options = len(values), []
    for further in range(max(1, n // 3)):
        for cuts in itertools.combinations(range(3, n - 2), further):
            ends = [0, *cuts, n]
            parts = [values[a:b] for a, b in zip(ends, ends[1:])]
            if further == 0 or min(map(len, parts)) >= 3:
                options.append((sum(statistics.pvariance(p) * len(p) for p in parts) + price * len(parts), ends[1:]))
    return min(options)[1]


def test_stretches_equal_an_exhaustive_search(spark):
    rng = random.Random(8)
    records = {}
    for t in range(25):
        for month in range(1, 4):
            n, level = rng.randint(1, 12), 0.0
            records[f"T{t}", month] = [(level := level + rng.choice([0, 0, 0, 9])) + rng.gauss(0, 1.5) for _ in range(n)]
    rows = [(t, 2000 + 2 * i, m, v) for (t, m), values in records.items() for i, v in enumerate(values)]
    rows += [(t, 1990, m, None) for t, m in records]
    found = {}
    for r in stretches.seasonal_stretches(spark.createDataFrame(rows, CYCLES)).collect():
        found.setdefault((r.ticker, r.cycle_month), []).append(r)
    assert set(found) == set(records)
    for (ticker, month), values in records.items():
        mine = [v for (t, _), v in records.items() if t == ticker]
        pairs = [(b - a) ** 2 for v in mine for a, b in zip(v, v[1:])]
        noise = sum(pairs) / (2 * len(pairs)) if pairs else 0.0
        ends = best_cut(values, 3.0 * math.log(len(values)) * noise)
        got = sorted(found[ticker, month], key=lambda r: r.stretch)
        assert [r.last_year for r in got] == [2000 + 2 * (end - 1) for end in ends]
        for r, start, end in zip(got, [0, *ends], ends):
            assert (r.stretches, r.observations, r.first_year) == (len(ends), end - start, 2000 + 2 * start)
            assert r.avg_return_pct == pytest.approx(statistics.fmean(values[start:end]))
    assert any(len(rows) > 1 for rows in found.values())


def test_a_planted_change_is_found_and_steady_months_stay_whole(spark):
    rng = random.Random(4)
    rows = [
        (f"T{t}", year, month, rng.gauss(12 if month == 3 and year >= 2012 else 0, 3))
        for t in range(60) for month in range(1, 13) for year in range(2004, 2021)
    ]
    found = stretches.seasonal_stretches(spark.createDataFrame(rows, CYCLES)).collect()
    changed = [r for r in found if r.cycle_month == 3 and r.first_year > 2004]
    assert sum(r.first_year in (2011, 2012, 2013) for r in changed) >= 57
    steady = [r for r in found if r.cycle_month != 3 and r.stretch == 1]
    assert sum(r.stretches > 1 for r in steady) <= 0.06 * len(steady)
