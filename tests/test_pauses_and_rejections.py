"""Paused listings, expiry-week volatility and rejected inputs, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from cyclelens.operators import pauses
from cyclelens.plans.rejections import INPUTS, rejected_inputs
from cyclelens.plans.history import bar_ingest
from cyclelens.sources.tables import read_table
from tests.conftest import closes_df

D = dt.date


def test_pause_carries_the_expiry(spark):
    days = [D(2022, 1, 20), D(2022, 1, 21), D(2022, 4, 18), D(2022, 4, 19), D(2022, 5, 20)]
    rows = pauses.calendar_gaps(closes_df(spark, [("P", d, 10.0) for d in days])).orderBy("cycle_month").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (2, D(2022, 2, 18), D(2022, 1, 21), D(2022, 4, 18), 87, True),
        (3, D(2022, 3, 18), D(2022, 1, 21), D(2022, 4, 18), 87, True),
        (4, D(2022, 4, 15), D(2022, 1, 21), D(2022, 4, 18), 87, True),
    ]


def test_expiry_week_is_set_apart(spark):
    # January 2022 has no earlier expiry; February's cycle ends on Friday the 18th, in the week from the 14th.
    prices = {D(2022, 1, 21): 100.0, D(2022, 2, 8): 110.0, D(2022, 2, 9): 99.0, D(2022, 2, 15): 99.0, D(2022, 2, 18): 118.8}
    row = pauses.expiry_week_volatility(closes_df(spark, [("V", d, p) for d, p in prices.items()])).first()
    assert (row.expiry_week_days, row.other_weeks_days) == (2, 2)
    expected = statistics.stdev([0.0, 0.2]) * 100, statistics.stdev([0.1, -0.1]) * 100
    assert (row.expiry_week_vol_pct, row.other_weeks_vol_pct) == pytest.approx(expected)
    assert row.vol_ratio == pytest.approx(expected[0] / expected[1])


def test_every_rejected_input_is_written_and_reported(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    report = rejected_inputs(spark, root, scratch).collect()
    assert len({(r.source, r.input_id) for r in report}) == len(report) > 0
    for name, *_ in INPUTS:
        whole = spark.read.parquet(f"{scratch}/{name}")
        assert set(whole.columns) == {*read_table(spark, root, name).columns, "reason"}
        assert whole.count() == sum(r.source == name for r in report)


def test_ingest_writes_bars_and_quarantine(spark, data_dir, scratch):
    bars = bar_ingest(spark, f"{data_dir}/sf0.001", scratch)
    assert spark.read.parquet(f"{scratch}/bars").count() == bars.count() > 0
    assert spark.read.parquet(f"{scratch}/quarantine").columns
