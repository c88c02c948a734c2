"""Every input that a validation turned down, so that its sender can correct it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.plans.requests import validate_requests
from cyclelens.plans.study import validate_runs
from cyclelens.plans.watchlists import parsed_lists
from cyclelens.sources.storage import new_run_dir, write_table
from cyclelens.sources.tables import read_table

# Table, its id, its sender (None: it has no such column) and its time of arrival.
INPUTS = (
    ("watchlists", "list_id", "owner", "updated_at"),
    ("study_runs", "run_id", None, "submitted_at"),
    ("dashboard_requests", "request_id", "client", "requested_at"),
)


def rejections(lists: DataFrame, runs: DataFrame, requests: DataFrame) -> dict[str, DataFrame]:
    """The rejected rows of each table, whole, with their ``reason``."""
    no_ticker = parsed_lists(lists).where(F.size("tickers") == 0).select("list_id", F.lit("no_tickers").alias("reason"))
    bad_runs = validate_runs(runs).where("NOT valid").select("run_id", "reason")
    bad_requests = validate_requests(requests).where("NOT valid").select("request_id", "reason")
    return {
        "watchlists": lists.join(no_ticker, "list_id"),
        "study_runs": runs.join(bad_runs, "run_id"),
        "dashboard_requests": requests.join(bad_requests, "request_id"),
    }


def rejected_inputs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the rejected rows of every input table, and return one report over all of them."""
    target = out_dir or new_run_dir(spark, "rejected-inputs")
    rejected = rejections(*(read_table(spark, root, name) for name, *_ in INPUTS))
    report = None
    for name, key, sender, arrived in INPUTS:
        write_table(rejected[name], f"{target}/{name}")
        rows = spark.read.schema(rejected[name].schema).parquet(f"{target}/{name}").select(
            F.lit(name).alias("source"),
            F.col(key).alias("input_id"),
            "reason",
            (F.col(sender) if sender else F.lit(None).cast("string")).alias("submitter"),
            F.col(arrived).alias("received_at"),
        )
        report = rows if report is None else report.unionByName(rows)
    return report
