"""Summaries without an exact SQL statement: the approximate median and the screener, by brute force."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cyclelens.operators import summaries
from cyclelens.plans.history import closes_from, history_cycles
from cyclelens.sources.tables import read_table


def odd_cycles(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    return history_cycles(closes_from(read_table(spark, root, "price_fetches"), read_table(spark, root, "fallback_prices")))


def test_approximate_median_rank_bound(spark, data_dir):
    cycles = odd_cycles(spark, data_dir)
    approx = {(r.ticker, r.cycle_month): r for r in summaries.seasonal_summary(cycles, approximate_median=True).collect()}
    exact = {(r.ticker, r.cycle_month): r for r in summaries.seasonal_summary(cycles).collect()}
    values = {}
    for r in cycles.where(F.col("return_pct").isNotNull()).select("ticker", "cycle_month", "return_pct").collect():
        values.setdefault((r.ticker, r.cycle_month), []).append(r.return_pct)
    assert approx.keys() == exact.keys()
    for key, a in approx.items():
        e = exact[key]
        for col in ("observations", "avg_return_pct", "win_rate", "best_return_pct", "worst_return_pct", "cycle_label"):
            assert getattr(a, col) == getattr(e, col)
        vals = sorted(values.get(key, []))
        n = len(vals)
        if n == 0:
            assert a.median_return_pct is None
            continue
        ranks = [i + 1 for i, v in enumerate(vals) if v == a.median_return_pct]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= max(1, 0.01 * n), key


def test_screener_matches_brute_force(spark, data_dir):
    summary = summaries.seasonal_summary(odd_cycles(spark, data_dir))
    rows = summary.collect()
    got = {(r.cycle_month, r.rank): r for r in summaries.seasonal_screener(summary, k=3, min_observations=5).collect()}
    for month in range(1, 13):
        eligible = [r for r in rows if r.cycle_month == month and r.observations >= 5 and r.avg_return_pct is not None]
        eligible.sort(key=lambda r: (-r.avg_return_pct, r.ticker.encode("utf-8")))
        for rank, r in enumerate(eligible[:3], start=1):
            g = got.pop((month, rank))
            # Sums of doubles may differ in the last bits between evaluations.
            assert (g.ticker, g.observations) == (r.ticker, r.observations)
            assert g.avg_return_pct == pytest.approx(r.avg_return_pct, rel=1e-12)
            assert g.win_rate == pytest.approx(r.win_rate, rel=1e-12)
    assert not got
