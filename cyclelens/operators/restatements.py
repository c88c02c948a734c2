"""False jumps in cycle returns where prices of differently adjusted fetches meet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.operators.cycles import pct_change
from cyclelens.sources.fetch_log import keyed_fetch_rows

CYCLE_KEYS = ["ticker", "cycle_year", "cycle_month"]


def cycle_restatement_audit(cycles: DataFrame, fetches: DataFrame) -> DataFrame:
    """Each primary-vendor cycle's return beside the one that the latest fetch covering both its ends gives.

    ``one_fetch`` tells whether the cycle's own two prices come from one fetch;
    if so, both returns are equal. Cycles that no single fetch covers have a
    null ``fetch_id``. Only log rows dated on a cycle's end are compared, joined
    by ticker and date, so a ticker with much of the log is no hot key.
    """
    days = cycles.select("ticker", F.explode(F.array("start_date", "end_date")).alias("trade_date")).distinct()
    rows = keyed_fetch_rows(fetches).where(~F.col("empty_key")).select(
        "ticker", "trade_date", "fetch_id", "fetched_at", "adj_close"
    )
    versions = rows.join(days, ["ticker", "trade_date"]).groupBy("ticker", "trade_date", "fetch_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max(F.when(~F.isnan("adj_close"), F.col("adj_close"))).alias("adj_close"),
    )
    latest = versions.groupBy("ticker", "trade_date").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id")
    )
    usable = versions.where("adj_close IS NOT NULL")
    start = usable.select(
        "ticker", F.col("trade_date").alias("start_date"), "fetch_id", F.col("adj_close").alias("start_value")
    )
    end = usable.select(
        "ticker", F.col("trade_date").alias("end_date"), "fetch_id", "fetched_at", F.col("adj_close").alias("end_value")
    )
    ends = cycles.select(*CYCLE_KEYS, "start_date", "end_date")
    covering = ends.join(end, ["ticker", "end_date"]).join(start, ["ticker", "start_date", "fetch_id"])
    chosen = covering.groupBy(*CYCLE_KEYS).agg(
        F.max_by(F.struct("fetch_id", "start_value", "end_value"), F.struct("fetched_at", "fetch_id")).alias("fetch")
    )
    of_start = latest.select("ticker", F.col("trade_date").alias("start_date"), F.col("fetch_id").alias("start_fetch"))
    of_end = latest.select("ticker", F.col("trade_date").alias("end_date"), F.col("fetch_id").alias("end_fetch"))
    sourced = cycles.join(of_start, ["ticker", "start_date"]).join(of_end, ["ticker", "end_date"])
    return sourced.join(chosen, CYCLE_KEYS, "left").select(
        *CYCLE_KEYS,
        "return_pct",
        F.col("fetch.fetch_id").alias("fetch_id"),
        pct_change(F.col("fetch.end_value"), F.col("fetch.start_value")).alias("fetch_return_pct"),
        (F.col("start_fetch") == F.col("end_fetch")).alias("one_fetch"),
    )
