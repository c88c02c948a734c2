"""Dashboard datasets for every ticker at once, as of a date, for one month and lookback.

``Dashboard`` builds each dataset lazily from shared frames (horizon closes,
cycles, the selected month's cycles, daily returns), so one Spark plan can
compute several of them and reuse its exchanges. The job functions below read
the stored tables and return one dataset each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclelens.functions.calendar import month_label
from cyclelens.operators import cycles as cyc
from cyclelens.operators import expiry, lookback, reports, risk, weeks, ytd
from cyclelens.plans.history import load_closes, price_log_bytes, ticker_tasks
from cyclelens.sources import closes as cls
from cyclelens.sources.storage import new_run_dir, stored

# As-of date of the stored price history, and the dashboard's month and lookback defaults for it.
HISTORY_AS_OF = dt.date(2026, 12, 11)
DEFAULT_MONTH = 12
DEFAULT_LOOKBACK = 10

BUNDLE_DATASETS = (
    "last_n_cycles",
    "month_metrics",
    "pad_missing_years",
    "monthly_comparison",
    "year_month_matrix",
    "week_bucket_returns",
    "weekly_summary",
    "weekly_by_month",
    "month_bucket_matrix",
    "ytd_overlay",
)
# Written tables that later datasets are derived from.
SHARED_DATASETS = ("pad_missing_years", "week_bucket_returns")


class Dashboard:
    """Every dataset behind the dashboard for all series of ``closes``."""

    def __init__(
        self,
        closes: DataFrame,
        as_of: dt.date = HISTORY_AS_OF,
        month: int | None = DEFAULT_MONTH,
        lookback_n: int | Column = DEFAULT_LOOKBACK,
        keys: Sequence[str] = ("ticker",),
        completed_only: bool = False,
        horizon: DataFrame | None = None,
        tasks: int | None = None,
    ) -> None:
        """``month=None`` selects every month; ``horizon`` (closes already cut per series key)
        replaces the cut of ``closes`` at ``as_of``, and ``lookback_n`` may then be a column.
        ``tasks`` splits the work on stored frames, and joins of days with months, into that many parts."""
        self.all_closes = closes
        self.as_of = as_of
        self.month = month
        self.lookback = lookback_n
        self.keys = list(keys)
        self.completed_only = completed_only
        self._horizon = horizon
        self.tasks = tasks

    @cached_property
    def horizon(self) -> DataFrame:
        if self._horizon is not None:
            return self._horizon
        return cls.history_horizon(self.all_closes, self.as_of, self.lookback)

    @property
    def months(self) -> list[int]:
        return list(range(1, 13)) if self.month is None else [self.month]

    @cached_property
    def cycles(self) -> DataFrame:
        return cyc.cycle_returns(expiry.expiry_schedule(self.horizon, self.keys), self.keys)

    @cached_property
    def eligible_cycles(self) -> DataFrame:
        return cyc.completed_cycles(self.cycles) if self.completed_only else self.cycles

    @cached_property
    def last_n_cycles(self) -> DataFrame:
        return lookback.last_n_cycles(self.eligible_cycles, self.month, self.lookback, self.keys)

    @cached_property
    def closes_prev(self) -> DataFrame:
        return risk.closes_with_previous(self.horizon, self.keys)

    @cached_property
    def daily_returns(self) -> DataFrame:
        return risk.daily_from_previous(self.closes_prev, self.keys)

    @cached_property
    def cycle_daily_returns(self) -> DataFrame:
        return risk.cycle_daily_returns(self.last_n_cycles, self.daily_returns, self.keys, self.tasks)

    @cached_property
    def series(self) -> DataFrame:
        return self.horizon.select(*self.keys).distinct()

    @cached_property
    def month_metrics(self) -> DataFrame:
        return risk.month_metrics(
            self.series, self.last_n_cycles, self.cycle_daily_returns, self.months, self.keys
        )

    @cached_property
    def month_metrics_all(self) -> DataFrame:
        selected = lookback.last_n_cycles(self.eligible_cycles, None, self.lookback, self.keys)
        pooled = risk.cycle_daily_returns(selected, self.daily_returns, self.keys, self.tasks)
        return risk.month_metrics(self.series, selected, pooled, list(range(1, 13)), self.keys)

    @cached_property
    def trailing_years(self) -> DataFrame:
        return lookback.trailing_years(self.cycles, self.lookback, self.keys)

    @cached_property
    def pad_missing_years(self) -> DataFrame:
        return lookback.pad_missing_years(self.trailing_years, self.lookback, self.keys)

    @cached_property
    def monthly_comparison(self) -> DataFrame:
        r = F.col("return_pct")
        return self.pad_missing_years.groupBy(*self.keys, "cycle_month").agg(
            month_label(F.col("cycle_month")).alias("cycle_label"),
            F.count(r).alias("observations"),
            F.avg(r).alias("mean_return_pct"),
            F.stddev_samp(r).alias("std_return_pct"),
        )

    @cached_property
    def year_month_matrix(self) -> DataFrame:
        return reports.year_month_matrix(self.pad_missing_years, self.keys)

    @cached_property
    def return_domain(self) -> DataFrame:
        return reports.return_domain(self.pad_missing_years, self.keys)

    @cached_property
    def cycle_months(self) -> DataFrame:
        return weeks.cycle_months(self.trailing_years, self.keys)

    @cached_property
    def segments(self) -> DataFrame:
        return weeks.week_segments_with_prices(self.cycle_months, self.closes_prev, self.keys, self.tasks)

    @cached_property
    def week_segments(self) -> DataFrame:
        return weeks.week_segments(self.segments, self.keys)

    @cached_property
    def labelled_buckets(self) -> DataFrame:
        return weeks.label_buckets(self.segments, self.keys)

    @cached_property
    def week_buckets(self) -> DataFrame:
        return weeks.week_buckets(self.labelled_buckets, self.keys)

    @cached_property
    def week_bucket_returns(self) -> DataFrame:
        return weeks.week_bucket_returns(self.labelled_buckets, self.keys)

    @cached_property
    def weekly_summary(self) -> DataFrame:
        return weeks.weekly_summary(self.week_bucket_returns, self.keys)

    @cached_property
    def weekly_by_month(self) -> DataFrame:
        return weeks.weekly_by_month(self.week_bucket_returns, self.keys)

    @cached_property
    def month_bucket_matrix(self) -> DataFrame:
        return weeks.month_bucket_matrix(self.weekly_by_month, self.keys)

    @cached_property
    def ytd(self) -> DataFrame:
        return ytd.ytd_frame(self.daily_returns, self.lookback, self.keys)

    @cached_property
    def ytd_years(self) -> DataFrame:
        return ytd.ytd_years(self.ytd, self.keys)

    @cached_property
    def ytd_paths(self) -> DataFrame:
        return ytd.ytd_paths(self.ytd, self.keys)

    @cached_property
    def ytd_prior_mean(self) -> DataFrame:
        return ytd.ytd_prior_mean(self.ytd, self.keys)

    @cached_property
    def ytd_overlay(self) -> DataFrame:
        return ytd.ytd_overlay(self.ytd, self.keys)

    @cached_property
    def signed_intensity(self) -> DataFrame:
        return reports.signed_intensity(self.last_n_cycles, self.keys)

    @cached_property
    def month_vs_mean(self) -> DataFrame:
        return reports.month_vs_mean(self.last_n_cycles, self.keys)

    @cached_property
    def cycle_report(self) -> DataFrame:
        return reports.cycle_report(self.last_n_cycles, self.keys)

    @cached_property
    def metrics_report(self) -> DataFrame:
        return reports.metrics_report(self.month_metrics, self.keys)

    def dataset(self, name: str) -> DataFrame:
        return getattr(self, name)

    def materialize(self, names: Sequence[str] = ("horizon", "cycles", "closes_prev")) -> Dashboard:
        """Checkpoint the frames most datasets read, in order, into the shared folder.

        Jobs that write several datasets call this first, so each dataset
        starts from stored frames instead of recomputing them from raw tables.
        """
        for name in names:
            self.use_stored(name, getattr(self, name).checkpoint(eager=True))
        return self

    def use_stored(self, name: str, frame: DataFrame) -> None:
        """Derive further datasets from ``frame``, the stored rows of ``name``.

        A stored frame has lost its partitioning by series, so it is dealt out anew.
        """
        self.__dict__[name] = frame if self.tasks is None else frame.repartition(self.tasks, *self.keys)

    def row_counts(self, datasets: dict[str, DataFrame]) -> DataFrame:
        """Rows per series and dataset, 0 included, over the given (typically stored) datasets."""
        tagged = [df.select(*self.keys, F.lit(name).alias("dataset")) for name, df in datasets.items()]
        counts = reduce(DataFrame.unionByName, tagged).groupBy(*self.keys, "dataset").agg(
            F.count(F.lit(1)).alias("rows")
        )
        spine = self.series.select(
            *self.keys, F.explode(F.array(*[F.lit(n) for n in datasets])).alias("dataset")
        )
        return spine.join(counts, [*self.keys, "dataset"], "left").select(
            *self.keys, "dataset", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
        )


def load_dashboard(spark: SparkSession, root: str, **params) -> Dashboard:
    """Dashboard over the stored tables, with its horizon closes checkpointed once.

    Every dataset reads the horizon closes from two to four branches; keeping
    one stored copy means the fetch log is de-duplicated once per job.
    """
    tasks = ticker_tasks(spark, price_log_bytes(spark, root))
    return Dashboard(load_closes(spark, root), tasks=tasks, **params).materialize(("horizon",))


def history_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Closes a dashboard request loads for its lookback, ending at its date."""
    return load_dashboard(spark, root).horizon


def horizon_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Cycles computed only from the history a dashboard request loads."""
    return load_dashboard(spark, root).cycles


def last_n_cycles(spark: SparkSession, root: str) -> DataFrame:
    """The selected month's most recent N cycles per ticker."""
    return load_dashboard(spark, root).last_n_cycles


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close returns between consecutive trading days in the dashboard history."""
    return load_dashboard(spark, root).daily_returns


def cycle_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns inside each selected cycle, pooled for volatility and Sharpe."""
    return load_dashboard(spark, root).cycle_daily_returns


def month_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Headline metrics of the selected month: mean, deviation, daily volatility, Sharpe."""
    return load_dashboard(spark, root).month_metrics


def month_metrics_all(spark: SparkSession, root: str) -> DataFrame:
    """The headline metrics for all twelve months of every ticker."""
    return load_dashboard(spark, root).month_metrics_all


def completed_month_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The headline metrics over completed cycles only."""
    return load_dashboard(spark, root, completed_only=True).month_metrics


def trailing_years(spark: SparkSession, root: str) -> DataFrame:
    """Cycles of each ticker's last N calendar years."""
    return load_dashboard(spark, root).trailing_years


def pad_missing_years(spark: SparkSession, root: str) -> DataFrame:
    """Trailing cycles with a placeholder row for each year without cycles."""
    return load_dashboard(spark, root).pad_missing_years


def monthly_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Mean and deviation per month across the trailing window."""
    return load_dashboard(spark, root).monthly_comparison


def year_month_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Year-by-month grid of cycle returns over the trailing window."""
    return load_dashboard(spark, root).year_month_matrix


def return_domain(spark: SparkSession, root: str) -> DataFrame:
    """Zero-anchored value range of each ticker's year-by-month grid."""
    return load_dashboard(spark, root).return_domain


def cycle_months(spark: SparkSession, root: str) -> DataFrame:
    """Real cycle months of the trailing window with their expiry dates."""
    return load_dashboard(spark, root).cycle_months


def week_segments(spark: SparkSession, root: str) -> DataFrame:
    """Calendar weeks of each cycle month, clipped to the month, with their first and last trading day."""
    return load_dashboard(spark, root).week_segments


def week_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Week 1, week 2, expiry week and post-expiry week of each cycle month."""
    return load_dashboard(spark, root).week_buckets


def week_bucket_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return of each week bucket from the close before its first day."""
    return load_dashboard(spark, root).week_bucket_returns


def weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Average performance and win rate of each week bucket."""
    return load_dashboard(spark, root).weekly_summary


def weekly_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Week-bucket statistics by calendar month."""
    return load_dashboard(spark, root).weekly_by_month


def month_bucket_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-bucket grid of mean and deviation of week-bucket returns."""
    return load_dashboard(spark, root).month_bucket_matrix


def ytd_years(spark: SparkSession, root: str) -> DataFrame:
    """The current year and the N most recent earlier years with data."""
    return load_dashboard(spark, root).ytd_years


def ytd_paths(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative year-to-date return path of each kept year."""
    return load_dashboard(spark, root).ytd_paths


def ytd_prior_mean(spark: SparkSession, root: str) -> DataFrame:
    """Mean year-to-date path of the prior years."""
    return load_dashboard(spark, root).ytd_prior_mean


def ytd_overlay(spark: SparkSession, root: str) -> DataFrame:
    """The current year's path stacked with the prior-year mean path."""
    return load_dashboard(spark, root).ytd_overlay


def signed_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Selected cycle returns scaled to 0..1 within their sign."""
    return load_dashboard(spark, root).signed_intensity


def month_vs_mean(spark: SparkSession, root: str) -> DataFrame:
    """Selected cycle returns beside their mean."""
    return load_dashboard(spark, root).month_vs_mean


def cycle_report(spark: SparkSession, root: str) -> DataFrame:
    """Export-ready text of the selected cycles table."""
    return load_dashboard(spark, root).cycle_report


def metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """Export-ready text of the headline metrics cards."""
    return load_dashboard(spark, root).metrics_report


def write_bundle(board: Dashboard, out_dir: str, names: Sequence[str] = BUNDLE_DATASETS) -> dict[str, str]:
    """Write each dataset as its own Parquet table under ``out_dir``; returns name to path.

    Datasets that others are derived from are read back for them, not worked out again.
    """
    paths = {}
    for name in names:
        path = f"{out_dir}/{name}"
        table = stored(board.all_closes.sparkSession, path, board.dataset(name))
        if name in SHARED_DATASETS:
            board.use_stored(name, table)
        paths[name] = path
    return paths


def dashboard_bundle(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the ten dashboard datasets as tables, then count their rows per ticker and dataset.

    The tables go to ``out_dir`` or, by default, to a fresh folder inside the
    shared checkpoint folder; counts are read back from the stored tables.
    """
    board = load_dashboard(spark, root).materialize(("cycles", "closes_prev"))
    target = out_dir or new_run_dir(spark, "dashboard-bundle")
    paths = write_bundle(board, target)
    return board.row_counts({name: spark.read.parquet(path) for name, path in paths.items()})
