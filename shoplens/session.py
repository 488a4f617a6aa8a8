"""Spark session set-up and shared output locations."""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.shoplens.outputDir"


def build_session(app_name: str = "shoplens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE stays on so that shuffle partitions are coalesced and skewed join
    partitions (one product holds about a tenth of the log) are split at run
    time.  Time zone is UTC because months, days and hours are UTC calendar
    units in every job.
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
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only if none is set.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is left as
    it is; the fallback is for local runs and tests.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.shoplens.outputDir`` wins; otherwise the SQL warehouse folder.
    Spark's own default for that lies on the driver's disk, so a cluster
    session that names no warehouse writes below ``spark.checkpoint.dir``.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.endswith(f"{os.getcwd()}/spark-warehouse") and not re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
            root = spark.conf.get("spark.checkpoint.dir", None)
            if not root:
                raise ValueError(f"set {OUTPUT_DIR_CONF} to a folder that all executors share")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable output folder of one job over given inputs.

    The folder depends on the input paths, so a rerun over the same input
    resumes in place (idempotent reruns), while another input gets its own.
    """
    digest = hashlib.sha1("|".join(str(p).rstrip("/") for p in inputs).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/shoplens/{job}/{digest}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of a job that does not resume."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/shoplens/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"
