"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

TIME_ZONE = "UTC"


def build_session(app_name: str = "ferry", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    All timestamps are read and rendered in UTC; adaptive execution is on so that
    shuffle partitions coalesce and skewed join partitions are split at run time; stream
    state lives in RocksDB (on local disk, checkpointed), so per-key and dedup state can
    exceed executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": TIME_ZONE,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every text timestamp in the layers means UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", TIME_ZONE)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must materialise intermediate data (written layers, state, checkpoints)
    write below it, so every executor can reach what another one wrote.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is unset: name a folder every executor can reach")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared root, unique to this run."""
    return f"{shared_root(spark)}/ferry/{purpose}/{uuid.uuid4().hex}"
