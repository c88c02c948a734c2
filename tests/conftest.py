"""Shared fixtures: one local Spark session, the table folders, and small hand-built series."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cyclelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


RAMP_START = dt.date(2020, 12, 1)
RAMP_END = dt.date(2022, 6, 8)
RAMP_HOLIDAYS = {dt.date(2021, 1, 1), dt.date(2021, 1, 18), dt.date(2022, 4, 15)}


def ramp_rows(
    start: dt.date = RAMP_START,
    end: dt.date = RAMP_END,
    holidays: set[dt.date] = RAMP_HOLIDAYS,
    price=None,
) -> list[tuple[str, dt.date, float]]:
    """A ticker RAMP trading every weekday but the holidays, close = 100 + days since 2020-12-01."""
    price = price or (lambda d: 100.0 + (d - RAMP_START).days)
    rows = []
    d = start
    while d <= end:
        if d.weekday() < 5 and d not in holidays:
            rows.append(("RAMP", d, float(price(d))))
        d += dt.timedelta(days=1)
    return rows


def closes_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "ticker string, trade_date date, close double")


@pytest.fixture()
def ramp(spark) -> DataFrame:
    return closes_df(spark, ramp_rows())
