"""A SparkSession configured for the factor workload."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every factorflow job relies on. No web UI is started. Adaptive execution re-plans joins at
# run time: a side whose measured size is under the broadcast threshold is
# broadcast, larger ones stay sort-merge joins, and skewed shuffle partitions
# are split.
SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "factorflow", **conf: str) -> SparkSession:
    """Create or get a session with `SESSION_CONF` plus any overrides in `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
