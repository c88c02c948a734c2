"""Expiry schedule and cycles on a ramp series whose values can be checked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cyclelens.operators import cycles as cyc
from cyclelens.operators import expiry, summaries
from tests.conftest import closes_df, ramp_rows

D = dt.date


def cycles_of(df):
    return {(r.cycle_year, r.cycle_month): r for r in cyc.cycle_returns(expiry.expiry_schedule(df)).collect()}


def test_third_friday_every_month(spark):
    from cyclelens.functions.calendar import third_friday

    months = spark.range(0, 12 * 201).select(F.add_months(F.lit(D(1900, 1, 1)), F.col("id").cast("int")).alias("m"))
    got = months.select("m", third_friday(F.col("m")).alias("tf")).collect()
    for r in got:
        first = r.m
        offset = (4 - first.weekday()) % 7
        assert r.tf == first + dt.timedelta(days=offset + 14)


def test_ramp_cycles(ramp):
    got = cycles_of(ramp)
    assert len(got) == 18
    jan21 = got[(2021, 1)]
    assert (jan21.start_date, jan21.end_date, jan21.start_close, jan21.end_close) == (D(2020, 12, 18), D(2021, 1, 15), 117, 145)
    assert jan21.return_pct == pytest.approx(23.931624, abs=1e-6)
    assert jan21.cycle_label == "Jan"
    assert got[(2022, 1)].return_pct == pytest.approx(7.276507, abs=1e-6)
    apr = got[(2022, 4)]
    assert apr.end_date == D(2022, 4, 14) and apr.return_pct == pytest.approx(4.720280, abs=1e-6)
    may = got[(2022, 5)]
    assert may.start_date == D(2022, 4, 14) and may.return_pct == pytest.approx(6.010017, abs=1e-6)
    jun = got[(2022, 6)]
    assert jun.end_date == D(2022, 6, 8) and jun.is_complete is False
    assert jun.return_pct == pytest.approx(2.992126, abs=1e-6)


def test_cycles_chain_and_scale_invariance(spark):
    rows = ramp_rows()
    base = cycles_of(closes_df(spark, rows))
    scaled = cycles_of(closes_df(spark, [(t, d, c * 3.5) for t, d, c in rows]))
    ordered = sorted(base)
    for prev, cur in zip(ordered, ordered[1:]):
        assert base[cur].start_date == base[prev].end_date
    for k in base:
        assert scaled[k].return_pct == pytest.approx(base[k].return_pct, rel=1e-12)


def test_january_statistics(ramp):
    summary = {r.cycle_month: r for r in summaries.seasonal_summary(cyc.cycle_returns(expiry.expiry_schedule(ramp))).collect()}
    jan = summary[1]
    assert jan.observations == 2
    assert jan.avg_return_pct == pytest.approx(15.604066, abs=1e-6)
    assert jan.median_return_pct == pytest.approx(15.604066, abs=1e-6)
    assert jan.win_rate == 100.0


def test_completed_only_drops_unfinished_june(ramp):
    done = cyc.completed_cycles(cyc.cycle_returns(expiry.expiry_schedule(ramp)))
    assert done.count() == 17
    assert done.where((F.col("cycle_year") == 2022) & (F.col("cycle_month") == 6)).count() == 0


def test_late_first_bar_drops_its_month(spark):
    got = cycles_of(closes_df(spark, ramp_rows(start=D(2020, 12, 21))))
    assert min(got) == (2021, 2)


def test_gap_gives_shared_expiry_and_zero_return(spark):
    rows = [r for r in ramp_rows() if not (D(2021, 2, 20) <= r[1] <= D(2021, 3, 31))]
    got = cycles_of(closes_df(spark, rows))
    mar = got[(2021, 3)]
    assert mar.start_date == mar.end_date == D(2021, 2, 19)
    assert mar.return_pct == 0.0


def test_zero_base_price_gives_null(spark):
    rows = [(t, d, 0.0 if d == D(2021, 2, 19) else c) for t, d, c in ramp_rows()]
    got = cycles_of(closes_df(spark, rows))
    assert got[(2021, 2)].return_pct == pytest.approx(-100.0)
    assert got[(2021, 3)].return_pct is None


def test_rolled_expiries(ramp):
    rolled = expiry.rolled_expiries(expiry.expiry_schedule(ramp)).collect()
    apr = [r for r in rolled if (r.cycle_year, r.cycle_month) == (2022, 4)]
    assert len(apr) == 1 and apr[0].days_back == 1 and apr[0].into_prior_month is False


def test_empty_input_is_typed(spark):
    empty = closes_df(spark, [])
    out = cyc.cycle_returns(expiry.expiry_schedule(empty))
    assert out.count() == 0
    assert out.columns == ["ticker", *cyc.CYCLE_COLUMNS]
