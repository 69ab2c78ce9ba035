"""Session helpers: a configured SparkSession and a shared work folder.

Jobs that write (catalog appends, the archive, results, stream checkpoints)
need a folder every executor can reach.  ``work_root`` takes it from the
session: ``spark.gnssflow.workdir`` when set, else the checkpoint folder the
cluster names in ``spark.checkpoint.dir``, else the SQL warehouse folder.
Each run takes a fresh sub-folder from ``new_run_dir`` so runs never share or
overwrite each other's files.
"""

from __future__ import annotations

import sys
import time
import uuid

from pyspark.sql import SparkSession

WORKDIR_CONF = "spark.gnssflow.workdir"


def build_session(master: str | None = None, app_name: str = "gnssflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a SparkSession with the settings the jobs rely on.

    UTC is pinned as the session time zone, adaptive execution (with skew-join
    splitting and partition coalescing) is on, Arrow batches to Python are
    capped at 64 MiB, and the web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Raw files are megabytes each: bound Arrow batches sent to Python by
        # bytes as well as by record count.
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        value = spark.sparkContext.getConf().get(key, None)
    except Exception:
        value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write their tables and checkpoints."""
    for key in (WORKDIR_CONF, "spark.checkpoint.dir"):
        value = _conf(spark, key)
        if value:
            return value.rstrip("/")
    try:
        ckpt = spark.sparkContext.getCheckpointDir()
    except Exception:
        ckpt = None
    if ckpt:
        return ckpt.rstrip("/")
    return (_conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse").rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job, under ``work_root``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/gnssflow/{label}/{stamp}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module_name: str) -> None:
    """Send a module's Python functions to executors by value.

    Arrow UDFs defined in this package then run on executors where the
    package is not installed.  Installing it (or ``--py-files``) works too.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
