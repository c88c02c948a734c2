"""Session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on or benefits from: UTC session time, adaptive
# execution (partition coalescing, skew-join splitting, runtime broadcast
# choice from measured sizes), removal of checkpoint files no longer
# referenced (streams checkpoint every micro-batch) and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cyclelens", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`, overridden by ``conf`` (dots written as ``__``).

    Jobs that write tables or run streams also need ``spark.checkpoint.dir``
    set to a folder every executor can reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **{k.replace("__", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    checkpoint = session.conf.get("spark.checkpoint.dir", None)
    if checkpoint and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoint)
    return session
