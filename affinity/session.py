"""A SparkSession configured for these jobs when the caller has none."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_session(master: str | None = None, app_name: str = "affinity", **conf: str) -> SparkSession:
    """Return the active session, or build one with adaptive execution and UTC time.

    On a cluster the master and resources come from spark-submit; ``master``
    is only for local runs.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
