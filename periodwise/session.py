"""Session construction and the shared work folder.

Jobs that write (statement tables, snapshots, stream checkpoints) write below the
folder the cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a fresh local folder; on a cluster its absence is an error, since
executors could not read each other's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def get_spark(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "periodwise") -> SparkSession:
    """A session configured the way the jobs expect: UTC, ANSI, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # paid requests must not be issued twice by a speculative copy of a task
        .config("spark.speculation", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local one is made only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="periodwise-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, run-unique folder below the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/periodwise/{name}-{uuid.uuid4().hex[:12]}"


def store_dir(spark: SparkSession, name: str) -> str:
    """The folder of a stored table that each run of a job replaces."""
    return f"{checkpoint_root(spark).rstrip('/')}/periodwise/{name}"


_SHIPPED_ATTR = "_periodwise_shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (as ``--py-files`` would), once per context.

    Jobs with Python UDFs call this before planning; a deployment that already
    ships the package with ``--py-files`` or an installed wheel pays one small
    zip upload per application.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, _SHIPPED_ATTR, False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="periodwise-pyfiles-")
    archive = os.path.join(out_dir, "periodwise.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    setattr(sc, _SHIPPED_ATTR, True)
