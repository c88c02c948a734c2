"""Colour domains, intensities, comparisons and week statistics, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cyclelens.operators import cycles, expiry, reports, weeks
from cyclelens.sources import closes as cls
from tests.conftest import closes_df

D = dt.date
CYCLES = "ticker string, cycle_year int, cycle_month int, return_pct double"
BUCKETS = (
    "ticker string, cycle_month int, cycle_label string, bucket_key string, bucket_label string, "
    "bucket_order int, return_pct double"
)


@pytest.mark.parametrize(
    ("returns", "domain"),
    [
        ([None, None], (-1.0, 1.0, None)),
        ([0.0, None], (0.0, 1.0, None)),
        ([2.0, 5.0], (0.0, 5.0, None)),
        ([-4.0, -1.0], (-4.0, 0.0, None)),
        ([-4.0, 0.0], (-4.0, 0.0, None)),
        ([-1.0, 3.0], (-1.0, 3.0, 0.25)),
    ],
)
def test_return_domain(spark, returns, domain):
    grid = spark.createDataFrame([("A", 2020 + i, 1, r) for i, r in enumerate(returns)], CYCLES)
    assert tuple(reports.return_domain(grid).first()) == ("A", *domain)


def test_signed_intensity_scales_gains_and_losses_apart(spark):
    returns = [4.0, 1.0, 0.0, -2.0, -0.5, None]
    rows = [("A", 2015 + i, 1, r) for i, r in enumerate(returns)] + [("B", 2015, 1, 0.0)]
    found = reports.signed_intensity(spark.createDataFrame(rows, CYCLES)).orderBy("ticker", "cycle_year").collect()
    assert [(r.sign, r.intensity) for r in found] == [
        ("gain", 1.0), ("gain", 0.25), ("gain", 0.0), ("loss", 1.0), ("loss", 0.25), (None, None), ("gain", 0.0)
    ]


def test_month_vs_mean(spark):
    rows = [("A", 2020, 1, 3.0), ("A", 2021, 1, -1.0), ("A", 2022, 1, None), ("B", 2020, 1, 9.0)]
    found = reports.month_vs_mean(spark.createDataFrame(rows, CYCLES)).orderBy("ticker", "cycle_year").collect()
    assert [r.mean_return_pct for r in found] == [1.0, 1.0, 1.0, 9.0]


def test_week_statistics(spark):
    (first_key, first_label, first_order), (other_key, other_label, other_order) = weeks.BUCKETS[:2]
    rows = [("A", 1, "Jan", first_key, first_label, first_order, r) for r in (1.0, 3.0)]
    rows += [("A", 2, "Feb", first_key, first_label, first_order, -1.0)]
    rows += [("A", 2, "Feb", other_key, other_label, other_order, 0.0)]
    returns = spark.createDataFrame(rows, BUCKETS)
    summary = {r.bucket_key: tuple(r)[4:] for r in weeks.weekly_summary(returns).collect()}
    assert summary[first_key] == pytest.approx((3, 1.0, 2.0, 200 / 3))
    assert summary[other_key] == (1, 0.0, None, 0.0)
    by_month = weeks.weekly_by_month(returns)
    found = {(r.cycle_month, r.bucket_key): tuple(r)[6:] for r in by_month.collect()}
    assert found == {
        (1, first_key): (2, 2.0, pytest.approx(2**0.5)), (2, first_key): (1, -1.0, None), (2, other_key): (1, 0.0, None)
    }
    matrix = weeks.month_bucket_matrix(by_month).orderBy("cycle_month").collect()
    assert [r.cycle_month for r in matrix] == list(range(1, 13))
    assert [(r[f"{first_key}_mean"], r[f"{other_key}_mean"]) for r in matrix[:3]] == [(2.0, None), (-1.0, 0.0), (None, None)]


def test_price_scan_keeps_its_margins(spark):
    days = [D(2019, 11, 30), D(2019, 12, 1), D(2020, 6, 1), D(2022, 1, 14), D(2022, 1, 15)]
    kept = cls.price_scan(closes_df(spark, [("A", day, 1.0) for day in days]), 2020, 2021).orderBy("trade_date").collect()
    assert [r.trade_date for r in kept] == days[1:4]


def test_cycles_in_years_and_series_bounds(spark):
    rows = spark.createDataFrame([("A", year, 1, 1.0) for year in range(2018, 2024)], CYCLES)
    assert sorted(r.cycle_year for r in cycles.cycles_in_years(rows, 2019, 2021).collect()) == [2019, 2020, 2021]
    bounds = expiry.series_bounds(closes_df(spark, [("A", D(2020, 1, day), 1.0) for day in (9, 2, 7)]))
    assert tuple(bounds.first()) == ("A", D(2020, 1, 2), D(2020, 1, 9), 3)
