"""Declared schemas of the stored input tables and a reader for a folder of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE_FETCHES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

FALLBACK_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_time", T.TimestampType()),
        T.StructField("exchange_tz", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

WATCHLISTS_SCHEMA = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

STUDY_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("ticker_args", T.ArrayType(T.StringType())),
        T.StructField("start_year", T.IntegerType()),
        T.StructField("end_year", T.IntegerType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

DASHBOARD_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("query", T.StringType()),
    ]
)

SCHEMAS = {
    "price_fetches": PRICE_FETCHES_SCHEMA,
    "fallback_prices": FALLBACK_PRICES_SCHEMA,
    "watchlists": WATCHLISTS_SCHEMA,
    "study_runs": STUDY_RUNS_SCHEMA,
    "dashboard_requests": DASHBOARD_REQUESTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema, so a drifted file fails loudly."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stored_bytes(spark: SparkSession, root: str, *names: str) -> int:
    """Size of stored tables, to split the work on them into tasks that stay small."""
    total = 0
    for name in names:
        location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        total += files.getContentSummary(location).getLength()
    return total
