"""Laws of schedules and cycles on random series with gaps, against a direct search."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cyclelens.operators import cycles as cyc
from cyclelens.operators import expiry, risk
from tests.conftest import closes_df

START = dt.date(2020, 11, 2)


def third_friday(year: int, month: int) -> dt.date:
    first = dt.date(year, month, 1)
    return first + dt.timedelta(days=(4 - first.weekday()) % 7 + 14)


@st.composite
def series(draw):
    n_days = draw(st.integers(min_value=40, max_value=420))
    keep = draw(st.lists(st.booleans(), min_size=n_days, max_size=n_days))
    prices = draw(st.lists(st.floats(min_value=1.0, max_value=500.0), min_size=n_days, max_size=n_days))
    rows = [
        ("S", START + dt.timedelta(days=i), p)
        for i, (k, p) in enumerate(zip(keep, prices))
        if k and (START + dt.timedelta(days=i)).weekday() < 6
    ]
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series())
def test_schedule_cycles_and_days(spark, rows):
    if not rows:
        return
    closes = closes_df(spark, rows)
    schedule = {(r.cycle_year, r.cycle_month): r for r in expiry.expiry_schedule(closes).collect()}
    dates = sorted(d for _, d, _ in rows)
    price = {d: p for _, d, p in rows}
    first, last = dates[0], dates[-1]
    m = dt.date(first.year, first.month, 1)
    expected = {}
    while m <= dt.date(last.year, last.month, 1):
        nominal = third_friday(m.year, m.month)
        hits = [d for d in dates if d <= nominal]
        if hits:
            expected[(m.year, m.month)] = (nominal, hits[-1], price[hits[-1]], nominal <= last)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    got = {k: (r.nominal_date, r.expiry_date, r.close, r.is_complete) for k, r in schedule.items()}
    assert got == expected

    cycle_df = cyc.cycle_returns(expiry.expiry_schedule(closes))
    cycles = sorted(cycle_df.collect(), key=lambda r: (r.cycle_year, r.cycle_month))
    assert len(cycles) == max(len(expected) - 1, 0)
    for prev, cur in zip(cycles, cycles[1:]):
        assert cur.start_date == prev.end_date

    days = risk.cycle_daily_returns(cycle_df, risk.daily_returns(closes))
    growth = {
        (r.cycle_year, r.cycle_month): r.g
        for r in days.groupBy("cycle_year", "cycle_month").agg(
            F.product(F.lit(1.0) + F.col("daily_return")).alias("g")
        ).collect()
    }
    for c in cycles:
        g = growth.get((c.cycle_year, c.cycle_month), 1.0)
        assert abs(g - c.end_close / c.start_close) <= 1e-9 * max(1.0, c.end_close / c.start_close)
