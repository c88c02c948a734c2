"""Stored tables, streams, served requests and written files, each against a direct computation."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cyclelens.plans.dashboard import Dashboard
from cyclelens.plans.history import closes_from, history_cycles
from cyclelens.plans.study import plan_batch_study, read_details_csv, read_summary_csv, write_batch_study
from cyclelens.sources.fetch_log import BAR_COLUMNS, ingest_bars
from cyclelens.sources.tables import read_table
from cyclelens.streaming import jobs
from tests.conftest import closes_df, ramp_rows

D = dt.date


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def odd_fetches(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "odd"), "price_fetches")


@pytest.fixture(scope="module")
def odd_fallback(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "odd"), "fallback_prices")


def slices_in_order(df, slices=3):
    """``df`` cut into ``slices`` parts by ingestion time, earliest first."""
    t = F.unix_micros("ingested_at")
    cuts = df.select(t.alias("t")).approxQuantile("t", [i / slices for i in range(1, slices)], 0.0)
    bounds = [None, *cuts, None]
    parts = []
    for i in range(slices):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond &= t > F.lit(int(bounds[i]))
        if bounds[i + 1] is not None:
            cond &= t <= F.lit(int(bounds[i + 1]))
        parts.append(df.where(cond))
    return parts


def land(parts, folder, first=0):
    """Write each part as one file in its own sub-folder of ``folder``, in order."""
    for i, part in enumerate(parts, start=first):
        part.coalesce(1).write.parquet(f"{folder}/slice_{i:03d}")


def test_bar_stream_resumes_without_loss_or_repeats(spark, scratch, odd_fetches):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    parts = slices_in_order(odd_fetches)
    land(parts[:1], landing)
    first = jobs.bar_stream_upsert(spark, f"{landing}/slice_*", out_dir=out, files_per_batch=1)
    assert rows_of(first, BAR_COLUMNS) == rows_of(ingest_bars(parts[0]), BAR_COLUMNS)
    # More files land; the restarted stream picks up only the new ones.
    land(parts[1:], landing, first=1)
    full = jobs.bar_stream_upsert(spark, f"{landing}/slice_*", out_dir=out, files_per_batch=1)
    expected = rows_of(ingest_bars(odd_fetches), BAR_COLUMNS)
    assert rows_of(full, BAR_COLUMNS) == expected
    commits = os.listdir(f"{out}/checkpoint/commits")
    assert sorted(c for c in commits if not c.startswith(".")) == ["0", "1", "2"]
    again = jobs.bar_stream_upsert(spark, f"{landing}/slice_*", out_dir=out, files_per_batch=1)
    assert rows_of(again, BAR_COLUMNS) == expected


def test_cycle_stream_ends_equal_to_full_computation(spark, scratch, odd_fetches, odd_fallback):
    landing = f"{scratch}/landing"
    land(slices_in_order(odd_fetches), landing)
    got = jobs.stream_cycle_returns(spark, f"{landing}/slice_*", odd_fallback, out_dir=f"{scratch}/o", files_per_batch=1)
    want = history_cycles(closes_from(odd_fetches, odd_fallback))
    assert rows_of(got, want.columns) == rows_of(want)


def test_cycle_stream_prepares_secondary_bars_once(spark, scratch, monkeypatch, capsys):
    """Batches read stored bars of the secondary vendor instead of choosing among its rows again."""
    from cyclelens.sources.tables import FALLBACK_PRICES_SCHEMA, PRICE_FETCHES_SCHEMA

    seen = dt.datetime(2026, 1, 1)
    rows = [(1, t, d, c, c, c, c, c, 1, seen, seen) for t, d, c in ramp_rows()[:5]]
    land([spark.createDataFrame(rows, PRICE_FETCHES_SCHEMA)], f"{scratch}/landing")
    secondary = spark.createDataFrame([("B", seen, "UTC", 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0, seen)], FALLBACK_PRICES_SCHEMA)
    given = []
    monkeypatch.setattr(jobs, "refresh_from_rows", lambda bars, cycles, fallback, batch: given.append(fallback))
    with pytest.raises(FileNotFoundError):  # no batch has written cycles
        jobs.stream_cycle_returns(spark, f"{scratch}/landing/slice_*", secondary, out_dir=f"{scratch}/o")
    assert given and "Aggregate" not in plan_text(given[0], capsys)


def brute_force_metrics(spark, closes, req):
    board = Dashboard(closes, as_of=req[4], month=req[2], lookback_n=req[3])
    rows = board.month_metrics.where(F.col("ticker") == req[1]).collect()
    if not rows:
        return (req[0], req[1], req[2], req[3], 0, None, None, None, None)
    r = rows[0]
    return (req[0], req[1], req[2], req[3], r.observations, r.mean_return_pct, r.std_return_pct,
            r.daily_vol_pct, r.annualized_sharpe)


def test_batch_study_csv_round_trip(spark, scratch):
    closes = closes_df(spark, ramp_rows())
    runs = spark.createDataFrame(
        [(1, ["ramp", " RAMP"], 2021, 2021, None), (2, ["ramp,nope"], 2021, 2022, None), (3, ["x"], 2022, 2021, None)],
        "run_id bigint, ticker_args array<string>, start_year int, end_year int, submitted_at timestamp",
    )
    study = plan_batch_study(runs, closes)
    paths = write_batch_study(study, scratch)
    assert rows_of(read_details_csv(spark, paths["details"])) == rows_of(study.details)
    assert rows_of(read_summary_csv(spark, paths["summary"])) == rows_of(study.summary)
    assert sorted(p for p in os.listdir(paths["details"]) if p.startswith("run_id=")) == ["run_id=1", "run_id=2"]
    assert rows_of(study.missing) == [(2, "NOPE")]
    jan = [r for r in study.details.collect() if r.run_id == 1 and r.cycle_month == 1]
    assert len(jan) == 1 and jan[0].start_date == D(2020, 12, 18)
    assert rows_of(study.rejected.select("run_id", "reason")) == [(3, "end_before_start")]


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


class Stopped(Exception):
    """Stands for a job ended from outside."""


def stop_once(monkeypatch, owner, name):
    """The first call of ``owner.name`` ends the job; later ones work."""
    original, calls = getattr(owner, name), []

    def stopping(*args, **kwargs):
        calls.append(name)
        if len(calls) == 1:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(owner, name, stopping)


def test_extreme_years_and_line_breaks_in_a_study(spark, scratch):
    closes = closes_df(spark, ramp_rows() + [("A\nB", d, c) for _, d, c in ramp_rows()])
    low, high = -2147483648, 2147483647
    runs = [(1, ["ramp"], low, high), (2, ["ramp"], 2021, 9999999), (3, ["a\nb"], 2021, 2022), (4, ["ramp"], high, high), (5, ["ramp"], low, low)]
    df = spark.createDataFrame([(*r, None) for r in runs], "run_id bigint, ticker_args array<string>, start_year int, end_year int, submitted_at timestamp")
    study = plan_batch_study(df, closes)
    details = read_details_csv(spark, write_batch_study(study, scratch)["details"])
    counts = {r.run_id: r["count"] for r in details.groupBy("run_id").count().collect()}
    assert counts[1] == counts[2] == counts[3] and set(counts) == {1, 2, 3}
    assert rows_of(details) == rows_of(study.details)
    assert rows_of(study.missing) == [(4, "RAMP"), (5, "RAMP")]
