"""Streaming maintenance of bars and cycles, and streaming service of dashboard requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cyclelens.functions.calendar import utc_date
from cyclelens.plans.refresh import merge_bars, refresh_from_rows
from cyclelens.plans.requests import validate_requests
from cyclelens.plans.serving import HistoryIndex, request_metrics
from cyclelens.sources.bucketed import BucketedTable
from cyclelens.sources.fallback import normalize_fallback
from cyclelens.sources.fetch_log import BAR_COLUMNS
from cyclelens.sources.storage import new_run_dir, shared_dir
from cyclelens.sources.tables import DASHBOARD_REQUESTS_SCHEMA, PRICE_FETCHES_SCHEMA

SERVED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("lookback", T.IntegerType()),
        T.StructField("observations", T.LongType()),
        T.StructField("mean_return_pct", T.DoubleType()),
        T.StructField("std_return_pct", T.DoubleType()),
        T.StructField("daily_vol_pct", T.DoubleType()),
        T.StructField("annualized_sharpe", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_fetch_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The fetch log as a stream of Parquet files, with its declared schema, in landing order."""
    reader = spark.readStream.schema(PRICE_FETCHES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DASHBOARD_REQUESTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_bar_stream(
    fetch_stream: DataFrame, bars_path: str, checkpoint: str, quarantine_path: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert every micro-batch of fetch rows into the bars table; progress is kept in ``checkpoint``."""
    spark = fetch_stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        store = BucketedTable(spark, bars_path)
        merge_bars(store, batch, quarantine=f"{quarantine_path}/batch_id={batch_id}")

    writer = fetch_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_cycle_stream(
    fetch_stream: DataFrame,
    fallback_bars: DataFrame,
    bars_path: str,
    cycles_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep bars and cycles current: each batch merges its rows and refreshes the cycles they change.

    The first batch builds the cycles of every ticker, fallback-only tickers
    included. A batch replayed after a stop merges the same rows again and
    refreshes whatever the stopped attempt left behind.
    """
    spark = fetch_stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        refresh_from_rows(BucketedTable(spark, bars_path), BucketedTable(spark, cycles_path), fallback_bars, batch)

    writer = fetch_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_request_stream(
    request_stream: DataFrame, index: HistoryIndex, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Serve each micro-batch of requests with its metrics; batch ``n`` writes ``out_path/batch_id=n``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The parsed requests are read several times by the metrics plan; keep
        # them for the duration of the batch (a lost copy is rebuilt from the
        # batch's own files).
        valid = (
            validate_requests(batch)
            .where("valid")
            .select("request_id", "ticker", "month", "lookback", utc_date(F.col("requested_at")).alias("as_of"))
            .persist()
        )
        try:
            request_metrics(valid, index).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        finally:
            valid.unpersist()

    writer = request_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def bar_stream_upsert(
    spark: SparkSession, fetch_dir: str, out_dir: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Run the bars stream over the fetch files landed in ``fetch_dir`` and return the bars table.

    Files are read in landing order, ``files_per_batch`` at a time. Progress
    is saved under ``out_dir``; running again with the same ``out_dir``
    resumes after the last committed batch.
    """
    target = out_dir or new_run_dir(spark, "bar-stream")
    query = start_bar_stream(
        read_fetch_stream(spark, fetch_dir, files_per_batch),
        f"{target}/bars",
        f"{target}/checkpoint",
        f"{target}/quarantine",
    )
    query.awaitTermination()
    return BucketedTable(spark, f"{target}/bars").read_rows().select(*BAR_COLUMNS)


def stream_cycle_returns(
    spark: SparkSession,
    fetch_dir: str,
    fallback_prices: DataFrame,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the cycles stream over the fetch files in ``fetch_dir`` and return the cycles table.

    The secondary vendor's bars are prepared once, as every batch reads them several times.
    """
    target = out_dir or new_run_dir(spark, "cycle-stream")
    shared_dir(spark)
    query = start_cycle_stream(
        read_fetch_stream(spark, fetch_dir, files_per_batch),
        normalize_fallback(fallback_prices).select("ticker", "trade_date", "close").checkpoint(eager=True),
        f"{target}/bars",
        f"{target}/cycles",
        f"{target}/checkpoint",
    )
    query.awaitTermination()
    return BucketedTable(spark, f"{target}/cycles").read_rows()


def request_metrics_stream(
    spark: SparkSession,
    request_dir: str,
    closes: DataFrame,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Serve the request files in ``request_dir`` as a stream against static closes; return all served rows."""
    target = out_dir or new_run_dir(spark, "request-metrics")
    index = HistoryIndex(closes).persisted()
    query = start_request_stream(
        read_request_stream(spark, request_dir, files_per_batch),
        index,
        f"{target}/served",
        f"{target}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.schema(SERVED_SCHEMA).parquet(f"{target}/served").drop("batch_id")
