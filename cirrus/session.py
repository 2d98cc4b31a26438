"""Spark session settings the library relies on.

All timestamps are UTC instants and every date the library derives is a
UTC calendar date, so the session time zone must be UTC. Adaptive query
execution is what turns size-checked sort-merge joins into broadcast joins
at run time and splits skewed partitions (one city can hold a large share
of all rows), so it is switched on explicitly.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings applied to every session the library builds or adopts.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A JSON type mismatch anywhere fails the whole record (the response decoder relies on it).
    "spark.sql.json.enablePartialResults": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the operators depend on."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "cirrus",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or adopt) a session with the library's settings.

    On a cluster, call :func:`configure` on the session the platform hands
    out instead; this builder is for local runs and tests.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir). Where
    neither is set, a local session gets a fresh folder; on a cluster that
    would be a folder the executors do not see, so it is an error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir() or conf_dir
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="cirrus-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    unique = f"{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}"
    return base.rstrip("/") + "/" + unique


def _count():
    n = 0
    while True:
        n += 1
        yield n


_counter = _count()
