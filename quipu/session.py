"""Spark session setup and the folders jobs write to.

Jobs never invent machine-local folders on a cluster.  Everything a job writes
(reports, checkpoints, intermediate tables) lives under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting (tests, a laptop) gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_CONF = "quipu.output.dir"
# Where a local session without spark.checkpoint.dir keeps its scratch folder (Spark's own setting is fixed at start).
LOCAL_ROOT_CONF = "quipu.local.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "quipu", master: str | None = None,
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on.

    ANSI mode stays on, so every lenient parse in the library goes through the
    ``try_*`` functions.  The session time zone is pinned to UTC because event
    times are zone-less wall-clock values.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session (or from the context's checkpoint
    folder, when one was set in code).  A local session without either gets a
    fresh scratch folder, registered as its checkpoint folder; a cluster session
    without it is a configuration error, because a machine-local folder would
    not survive the loss of that machine.
    """
    context = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_ROOT_CONF, None)
            or context.getCheckpointDir())
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="quipu-")
    spark.conf.set(LOCAL_ROOT_CONF, root)
    context.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """Where job reports go when the caller names no folder: ``quipu.output.dir``,
    else a ``results`` folder under the shared checkpoint folder."""
    configured = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return shared_root(spark) + "/results"


def run_folder(spark: SparkSession, job_name: str, output_dir: str | None = None) -> str:
    """A folder for one run of one job.

    With ``output_dir`` the caller's folder is used as given (and must not hold
    earlier output, since nothing is ever deleted).  Otherwise every run gets a
    new, uniquely named folder, so reruns never overwrite each other.
    """
    if output_dir:
        return output_dir.rstrip("/")
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job_name}/{stamp}-{uuid.uuid4().hex[:8]}"

