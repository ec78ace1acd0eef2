"""Session settings and the shared work folder for written intermediates."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC wall clock for timestamp columns and
#: adaptive execution for runtime partition coalescing and skew-join splits.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "clickweave", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Timestamp columns are read and printed in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediates, sink outputs and streaming checkpoints below
    it, so they survive the loss of an executor.  The setting must point at
    storage every executor can reach; nothing falls back to a local folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return value.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_code() -> None:
    """Send this package's functions to Python workers by value, so jobs
    with pandas functions run where the package is not installed."""
    import clickweave
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(clickweave)


def checkpointed(df, name: str = "round"):
    """``df`` written as a table below the shared work folder and read back.

    Iterative jobs call it once per round: the lineage is cut, so a lost
    executor costs one round rather than the whole history, and unlike
    ``checkpoint()`` the rows are computed once, not once for the action and
    again for the write.  The read-back carries parquet statistics, so later
    joins and filters on it prune and size themselves."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
