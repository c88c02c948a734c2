"""Study windows keep the ends of their closes only, and have the cycles that their own closes give."""

from __future__ import annotations

import datetime as dt

from cyclelens.operators import cycles as cyc
from cyclelens.operators import expiry
from cyclelens.plans.study import WINDOW_KEYS, window_closes, window_cycles, window_spans
from tests.conftest import closes_df, ramp_rows

D = dt.date


def test_window_cycles_equal_those_of_the_scanned_closes(spark):
    pause = (D(2017, 11, 20), D(2018, 2, 20))
    rows = [r for r in ramp_rows(D(2015, 3, 2), D(2020, 6, 9)) if not pause[0] <= r[1] <= pause[1]]
    closes = closes_df(spark, rows).localCheckpoint()
    windows = spark.createDataFrame(
        [("RAMP", 2016, 2017), ("RAMP", 2018, 2018), ("RAMP", 2020, 2020), ("RAMP", 1990, 2050), ("RAMP", 2030, 2031)],
        "ticker string, start_year int, end_year int",
    )
    scanned = window_closes(closes, windows)
    spans = window_spans(scanned)
    assert spans.count() == 4
    cycles = cyc.cycle_returns(expiry.expiry_schedule(scanned, WINDOW_KEYS), WINDOW_KEYS)
    want = cyc.cycles_in_years(cycles, cycles.start_year, cycles.end_year)
    got = window_cycles(closes, spans).select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
