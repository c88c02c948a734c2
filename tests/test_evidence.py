"""Backtest, significance, restatement audit and baskets against small cases worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclelens.operators import evidence
from cyclelens.operators.restatements import cycle_restatement_audit
from cyclelens.plans import history, watchlists
from cyclelens.sources.tables import FALLBACK_PRICES_SCHEMA, PRICE_FETCHES_SCHEMA

D = dt.date
CYCLES = "ticker string, cycle_year int, cycle_month int, return_pct double"


def test_backtest_uses_only_earlier_cycles(spark):
    # The records before 2013, 2014, 2016 and 2017 average 1, -1.25, -1.0 and 3.2; 2015 has no return.
    returns = {2010: 1.0, 2011: 4.0, 2012: -2.0, 2013: -8.0, 2014: 0.25, 2015: None, 2016: 24.0, 2017: -3.0}
    rows = [("A", year, 5, r) for year, r in returns.items()] + [("B", year, 5, 1.0) for year in range(2010, 2013)]
    (row,) = evidence.seasonal_backtest(spark.createDataFrame(rows, CYCLES)).collect()
    assert tuple(row) == pytest.approx(("A", 4, 2, 13.25 / 4, -5.5, 50.0, 0.0))


def test_backtest_record_is_limited_to_its_latest_cycles(spark):
    rows = [("A", year, 5, 100.0 if year == 2000 else -1.0) for year in range(2000, 2012)]
    (row,) = evidence.seasonal_backtest(spark.createDataFrame(rows, CYCLES)).collect()
    assert (row.tested, row.picked) == (9, 8)  # in 2011 the gain of 2000 is no longer in the record


def tail_share(t: float, freedom: int) -> float:
    """The two-sided p-value by numerical integration over the angle whose tangent is t / sqrt(freedom)."""
    def area(low: float) -> float:
        edges = np.linspace(low, np.pi / 2, 200_001)
        middle = (edges[1:] + edges[:-1]) / 2
        return float((np.cos(middle) ** (freedom - 1)).sum() * (edges[1] - edges[0]))

    return area(float(np.arctan(abs(t) / np.sqrt(freedom)))) / area(0.0)


def test_p_values_match_integration(spark):
    cases = [(t, n) for t in (0.0, 0.3, -1.0, 2.5, 40.0) for n in (1, 2, 3, 4, 9, 16, 75)]
    df = spark.createDataFrame(cases, "t double, n long")
    for t, n, p in df.select("t", "n", evidence.student_t_p_value(F.col("t"), F.col("n"))).collect():
        assert p == pytest.approx(tail_share(t, n), rel=1e-6), (t, n)


def test_false_discovery_rates_match_the_definition(spark):
    rng = random.Random(3)
    values = [rng.random() ** rng.choice([1, 4, 30]) for _ in range(400)] + [0.0, 1.0]
    values += values[:40]  # ties
    df = spark.createDataFrame([(p,) for p in [*values, None]], "p_value double")
    got = {r.p_value: r.q_value for r in evidence.false_discovery_rates(df).collect()}
    raw = {p: p * len(values) / sum(v <= p for v in values) for p in set(values)}
    assert got == pytest.approx({p: min(1.0, *(raw[v] for v in raw if v >= p)) for p in raw})


def test_significance_of_short_and_constant_records(spark):
    rows = [("A", 2010 + i, 1, r) for i, r in enumerate([1.0, 2.0, 6.0])]
    rows += [("A", 2010, 2, 5.0), ("A", 2010, 3, 0.1), ("A", 2011, 3, 0.1), ("A", 2012, 3, 0.1), ("A", 2012, 4, None)]
    found = {r.cycle_month: r for r in evidence.seasonal_significance(spark.createDataFrame(rows, CYCLES)).collect()}
    t = 3.0 / (statistics.stdev([1.0, 2.0, 6.0]) / 3**0.5)
    assert (found[1].t_stat, found[1].p_value) == pytest.approx((t, tail_share(t, 2)), rel=1e-6)
    assert found[1].q_value == found[1].p_value
    assert [(found[m].observations, found[m].t_stat, found[m].q_value) for m in (2, 3, 4)] == [
        (1, None, None), (3, None, None), (0, None, None)
    ]


def test_audit_finds_the_jump_between_fetches(spark):
    def bar(fetch, day, adjusted, fetched):
        return (fetch, "a ", day, 1.0, 1.0, 1.0, 1.0, adjusted, 1, fetched, fetched)

    early, late = dt.datetime(2024, 4, 1), dt.datetime(2024, 5, 1)
    january, february, march, april = D(2024, 1, 19), D(2024, 2, 16), D(2024, 3, 15), D(2024, 4, 19)
    rows = [bar(1, day, price, early) for day, price in ((january, 10.0), (february, 11.0), (march, 12.1))]
    rows += [bar(2, march, 6.05, late), bar(2, march, 6.05, late), bar(2, april, 12.1, late)]  # restated by a half
    fetches = spark.createDataFrame(rows, PRICE_FETCHES_SCHEMA)
    cycles = history.history_cycles(history.closes_from(fetches, spark.createDataFrame([], FALLBACK_PRICES_SCHEMA)))
    found = {r.cycle_month: tuple(r)[3:] for r in cycle_restatement_audit(cycles, fetches).collect()}
    assert found == {
        2: (pytest.approx(10.0), 1, pytest.approx(10.0), True),
        3: (pytest.approx(-45.0), 1, pytest.approx(10.0), False),
        4: (pytest.approx(100.0), 2, pytest.approx(100.0), True),
    }


def test_one_fetch_gives_the_cycle_return(spark, data_dir):
    rows = history.cycle_restatement_audit(spark, f"{data_dir}/sf0.01").collect()
    same = [r for r in rows if r.one_fetch]
    assert same
    assert [r.fetch_return_pct for r in same] == pytest.approx([r.return_pct for r in same])


def test_basket_averages_its_members(spark):
    cycles = [("A", 2020, 1, 2.0), ("B", 2020, 1, 4.0), ("A", 2021, 1, -1.0), ("B", 2021, 1, None), ("C", 2021, 1, 9.0)]
    members = spark.createDataFrame([(1, "A"), (1, "B"), (2, "X")], "list_id long, ticker string")
    baskets = watchlists.basket_returns(members, spark.createDataFrame(cycles, CYCLES))
    assert sorted(map(tuple, baskets.collect())) == [(1, 2020, 1, 3.0, 2), (1, 2021, 1, -1.0, 1)]


def test_baskets_match_brute_force(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    got = {(r.list_id, r.cycle_month): r for r in watchlists.watchlist_basket(spark, root, scratch).collect()}
    returns = {}
    for r in history.cycle_returns(spark, root).where("return_pct IS NOT NULL").collect():
        returns.setdefault(r.ticker, []).append(((r.cycle_year, r.cycle_month), r.return_pct))
    values = {}
    for r in watchlists.ticker_universe(spark, root).collect():
        for cycle, value in returns.get(r.ticker, []):
            values.setdefault((r.list_id, *cycle), []).append(value)
    months = {}
    for (list_id, _, month), found in values.items():
        months.setdefault((list_id, month), []).append(found)
    assert got.keys() == months.keys() and got
    for key, baskets in months.items():
        means = [statistics.fmean(b) for b in baskets]
        row = got[key]
        assert row.observations == len(means)
        assert (row.avg_return_pct, row.median_return_pct, row.best_return_pct, row.avg_members) == pytest.approx(
            (statistics.fmean(means), statistics.median(means), max(means), statistics.fmean(map(len, baskets)))
        )
    assert {"ticker", "trade_date", "source"} <= set(spark.read.parquet(f"{scratch}/bars").columns)


def test_closes_read_five_columns_and_chosen_tickers_only(spark, data_dir):
    closes = history.load_closes(spark, f"{data_dir}/sf0.001", tickers=["ZMKT"])
    plan = closes._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema: struct<")[1].rstrip(">") for line in plan.splitlines() if "adj_close" in line and "ReadSchema" in line]
    assert schemas and all(s.count(":") == 5 for s in schemas)
    first_shuffle = plan.rindex("Exchange hashpartitioning")
    assert "= ZMKT" in plan[first_shuffle:] or "IN (ZMKT)" in plan[first_shuffle:]
    everything = history.load_closes(spark, f"{data_dir}/sf0.001").where("ticker = 'ZMKT'")
    assert sorted(closes.collect()) == sorted(everything.collect())
