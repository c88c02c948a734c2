"""As-of lookups and the per-ticker day calendar against a direct search."""

from __future__ import annotations

import datetime as dt

from cyclelens.operators.asof import asof_close
from tests.conftest import closes_df, ramp_rows

D = dt.date


def brute(rows, ticker, day, before):
    dates = sorted((d, c) for t, d, c in rows if t == ticker)
    hits = [x for x in dates if (x[0] <= day if before else x[0] >= day)]
    if not hits:
        return (None, None)
    return hits[-1] if before else hits[0]


def test_asof_both_directions(spark):
    rows = ramp_rows() + [("OTHER", D(2021, 3, 1), 5.0), ("OTHER", D(2021, 3, 8), 6.0)]
    closes = closes_df(spark, rows)
    days = [D(2020, 11, 1), D(2021, 1, 1), D(2021, 1, 18), D(2021, 3, 4), D(2022, 4, 15), D(2030, 1, 1)]
    targets = spark.createDataFrame(
        [(t, d) for t in ("RAMP", "OTHER", "NONE") for d in days] * 2, "ticker string, day date"
    )
    for before in (True, False):
        got = {(r.ticker, r.day): (r.match_date, r.match_close) for r in asof_close(closes, targets, "day", before).collect()}
        assert len(got) == 18
        for (t, d), v in got.items():
            assert v == brute(rows, t, d, before), (t, d, before)
