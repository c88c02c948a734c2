"""Batch studies: tickers and a year range in, cycle details and month summaries out.

Every valid run is resolved to its distinct tickers. A study window
(ticker, start_year, end_year) is its own close series, scanned from December 1
before the first year to before January 15 after the last; identical windows
requested by many runs are computed once and joined back to the runs. Of the
scanned closes only the ends are kept: the cycles between them are those of the
ticker's whole history.
Closes are matched to windows through an equi-join on (ticker, year) rather
than a range join on the ticker alone, which keeps a popular ticker's work
spread over its years.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cyclelens.functions.text import parse_ticker_list
from cyclelens.operators import cycles as cyc
from cyclelens.operators import expiry, summaries
from cyclelens.plans.history import load_closes, stored_closes
from cyclelens.sources import closes as cls
from cyclelens.sources.storage import new_run_dir, stored, write_table
from cyclelens.sources.tables import read_table

WINDOW_KEYS = ("ticker", "start_year", "end_year")

# Parameters of the fixed-range study over all tickers.
STUDY_START_YEAR = 2015
STUDY_END_YEAR = 2020

DETAIL_COLUMNS = (
    "ticker",
    "cycle_year",
    "cycle_month",
    "start_date",
    "end_date",
    "start_close",
    "end_close",
    "return_pct",
)
SUMMARY_COLUMNS = (
    "ticker",
    "cycle_month",
    "cycle_label",
    "observations",
    "avg_return_pct",
    "median_return_pct",
    "win_rate",
    "best_return_pct",
    "worst_return_pct",
)
DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("cycle_year", T.IntegerType()),
        T.StructField("cycle_month", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("start_close", T.DoubleType()),
        T.StructField("end_close", T.DoubleType()),
        T.StructField("return_pct", T.DoubleType()),
        T.StructField("run_id", T.LongType()),
    ]
)
SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("cycle_month", T.IntegerType()),
        T.StructField("cycle_label", T.StringType()),
        T.StructField("observations", T.LongType()),
        T.StructField("avg_return_pct", T.DoubleType()),
        T.StructField("median_return_pct", T.DoubleType()),
        T.StructField("win_rate", T.DoubleType()),
        T.StructField("best_return_pct", T.DoubleType()),
        T.StructField("worst_return_pct", T.DoubleType()),
        T.StructField("run_id", T.LongType()),
    ]
)


# Tickers are free text: quotes and line breaks in them must survive the files.
CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"'}


def validate_runs(runs: DataFrame) -> DataFrame:
    """Each run with its distinct tickers (first-appearance order), validity and rejection reason."""
    tickers = parse_ticker_list(F.col("ticker_args"))
    reason = F.when(F.col("end_year") < F.col("start_year"), F.lit("end_before_start")).when(
        F.size("tickers") == 0, F.lit("no_tickers")
    )
    return (
        runs.select("run_id", tickers.alias("tickers"), "start_year", "end_year")
        .withColumn("reason", reason)
        .select("run_id", F.col("reason").isNull().alias("valid"), "reason", "tickers", "start_year", "end_year")
    )


def run_tickers(checked: DataFrame) -> DataFrame:
    """(run_id, ticker, start_year, end_year) for every distinct ticker of every valid run."""
    return checked.where("valid").select(
        "run_id", F.explode("tickers").alias("ticker"), "start_year", "end_year"
    )


def window_closes(closes: DataFrame, windows: DataFrame) -> DataFrame:
    """Closes of each study window (ticker, start_year, end_year), keyed by the window.

    Each window is cut to its ticker's own years first, so absurd year ranges
    cost nothing, then exploded into the years it touches and joined on
    (ticker, year); the exact date bounds are the residual filter.
    """
    years = closes.groupBy("ticker").agg(
        F.year(F.min("trade_date")).alias("first_year"), F.year(F.max("trade_date")).alias("last_year")
    )
    # Any int is a valid year of a run: bring both near the ticker's own years before calculating with them.
    start = F.least(F.greatest("start_year", "first_year"), F.col("last_year") + 2)
    end = F.greatest(F.least("end_year", "last_year"), F.col("first_year") - 2)
    low = F.greatest(F.col("start") - 1, F.col("first_year"))
    high = F.least(F.col("end") + 1, F.col("last_year"))
    touched = (
        windows.select(*WINDOW_KEYS)
        .distinct()
        .join(years, "ticker")
        .withColumns({"start": start, "end": end})
        .select(
            *WINDOW_KEYS,
            F.make_date(F.col("start") - 1, F.lit(12), F.lit(1)).alias("lower"),
            F.make_date(F.col("end") + 1, F.lit(1), F.lit(15)).alias("upper"),
            F.explode(F.when(low <= high, F.sequence(low, high))).alias("year"),
        )
    )
    return (
        closes.withColumn("year", F.year("trade_date"))
        .join(touched, ["ticker", "year"])
        .where((F.col("trade_date") >= F.col("lower")) & (F.col("trade_date") < F.col("upper")))
        .select(*WINDOW_KEYS, "trade_date", "close")
    )


def window_spans(scanned: DataFrame) -> DataFrame:
    """First and last trading day of each study window that holds closes, with the last close."""
    return scanned.groupBy(*WINDOW_KEYS).agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max_by("close", "trade_date").alias("last_close"),
    )


def window_cycles(closes: DataFrame, spans: DataFrame) -> DataFrame:
    """Cycles of each study window, kept when their ending year lies in the window's range.

    A ticker's cycles are built once, however many windows it is studied in.
    """
    history = cyc.cycle_returns(expiry.expiry_schedule(closes))
    cycles = cyc.cycles_between(history, spans, WINDOW_KEYS)
    return cyc.cycles_in_years(cycles, F.col("start_year"), F.col("end_year"))


@dataclass
class BatchStudy:
    """All outputs of a batch of study runs, as lazy DataFrames."""

    checked: DataFrame
    details: DataFrame
    summary: DataFrame
    missing: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return self.checked.where(~F.col("valid"))


def plan_batch_study(runs: DataFrame, closes: DataFrame, materialize: bool = False) -> BatchStudy:
    """Details, summaries and missing tickers of every valid run; invalid runs carry their reason.

    A ticker without data produces no rows and never stops its run or others.
    With ``materialize`` the shared intermediate tables are checkpointed once,
    which pays off when several outputs are written.
    """
    checked = validate_runs(runs)
    members = run_tickers(checked)
    if materialize:
        # Details, summaries and missing tickers all read these; keep one copy
        # in the shared checkpoint folder instead of recomputing per output.
        members = members.checkpoint(eager=True)
        spans = window_spans(window_closes(closes, members)).checkpoint(eager=True)
        cycles = window_cycles(closes, spans).checkpoint(eager=True)
    else:
        spans = window_spans(window_closes(closes, members))
        cycles = window_cycles(closes, spans)
    window_summary = summaries.seasonal_summary(cycles, WINDOW_KEYS)
    details = members.join(cycles, list(WINDOW_KEYS)).select("run_id", *DETAIL_COLUMNS)
    summary = members.join(window_summary, list(WINDOW_KEYS)).select("run_id", *SUMMARY_COLUMNS)
    missing = members.join(spans, list(WINDOW_KEYS), "left_anti").select("run_id", "ticker")
    return BatchStudy(checked=checked, details=details, summary=summary, missing=missing)


def write_batch_study(study: BatchStudy, out_dir: str) -> dict[str, str]:
    """Write each run's details and summary CSV (header, no index, unrounded), rejections and missing tickers.

    CSV outputs are partitioned by run, so each run gets its own folder
    ``run_id=<id>`` holding its file, or several if it is very large.
    """
    paths = {
        "details": f"{out_dir}/details",
        "summary": f"{out_dir}/summary",
        "rejected": f"{out_dir}/rejected",
        "missing": f"{out_dir}/missing",
    }
    (
        study.details.hint("rebalance", "run_id")
        .write.mode("overwrite")
        .partitionBy("run_id")
        .options(**CSV_OPTIONS)
        .csv(paths["details"])
    )
    (
        study.summary.hint("rebalance", "run_id")
        .write.mode("overwrite")
        .partitionBy("run_id")
        .options(**CSV_OPTIONS)
        .csv(paths["summary"])
    )
    study.rejected.select("run_id", "reason", "start_year", "end_year").write.mode("overwrite").parquet(
        paths["rejected"]
    )
    study.missing.write.mode("overwrite").parquet(paths["missing"])
    return paths


def read_details_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read written detail files back with their declared types."""
    return spark.read.schema(DETAIL_SCHEMA).options(**CSV_OPTIONS).csv(path).select("run_id", *DETAIL_COLUMNS)


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read written summary files back with their declared types."""
    return spark.read.schema(SUMMARY_SCHEMA).options(**CSV_OPTIONS).csv(path).select("run_id", *SUMMARY_COLUMNS)


def _study(spark: SparkSession, root: str, materialize: bool = False) -> BatchStudy:
    closes = stored_closes(spark, root) if materialize else load_closes(spark, root)
    return plan_batch_study(read_table(spark, root, "study_runs"), closes, materialize)


def run_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each study run validated: distinct tickers, validity and reason; invalid runs are written to ``quarantine``.

    All checked runs are kept beside it, so every ticker list is parsed once.
    """
    target = out_dir or new_run_dir(spark, "study-runs")
    checked = stored(spark, f"{target}/checked", validate_runs(read_table(spark, root, "study_runs")))
    write_table(checked.where("NOT valid"), f"{target}/quarantine")
    return checked


def batch_study(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run every valid study: write its files, then return the summaries read back from them."""
    target = out_dir or new_run_dir(spark, "batch-study")
    paths = write_batch_study(_study(spark, root, materialize=True), target)
    return read_summary_csv(spark, paths["summary"])


def batch_study_details(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cycle-by-cycle rows of every valid run, read back from the written detail files."""
    target = out_dir or new_run_dir(spark, "batch-study")
    paths = write_batch_study(_study(spark, root, materialize=True), target)
    return read_details_csv(spark, paths["details"])


def missing_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Requested tickers of each valid run with no usable price in the run's window."""
    return _study(spark, root).missing


def price_scan(spark: SparkSession, root: str) -> DataFrame:
    """Closes of every ticker for the fixed study range, with its December and January margins."""
    return cls.price_scan(load_closes(spark, root), STUDY_START_YEAR, STUDY_END_YEAR)


def cycles_in_years(spark: SparkSession, root: str) -> DataFrame:
    """Cycles of the fixed study range computed from the scanned closes only."""
    scanned = cls.price_scan(load_closes(spark, root), STUDY_START_YEAR, STUDY_END_YEAR)
    cycles = cyc.cycle_returns(expiry.expiry_schedule(scanned))
    return cyc.cycles_in_years(cycles, STUDY_START_YEAR, STUDY_END_YEAR)
