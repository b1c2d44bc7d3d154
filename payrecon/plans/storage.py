"""Where jobs write: a shared folder named by the session.

Outputs, quarantine tables and streaming checkpoints go under
``payrecon.output.dir`` when set, else under the cluster's shared
``spark.checkpoint.dir``.  Both must name storage every executor can reach
(a distributed file system or object store).  On a cluster, jobs never pick a
machine-local folder themselves; only a local session with neither setting gets
a fresh scratch folder, recorded in ``payrecon.output.dir`` for the session.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "payrecon.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    base = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not base and spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="payrecon-")
        spark.conf.set(OUTPUT_DIR_KEY, base)
    if not base:
        raise RuntimeError(
            f"no shared output folder: set {OUTPUT_DIR_KEY} or {CHECKPOINT_DIR_KEY} to a folder all executors can reach"
        )
    return base.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for one job's output, such as ``.../payrecon/report``."""
    return "/".join([work_dir(spark), "payrecon", *parts])


def source_key(source: str) -> str:
    """A short stable name for an input location, so outputs of different inputs never collide."""
    return hashlib.sha1(source.encode()).hexdigest()[:12]


def output_path(spark: SparkSession, job: str, source: str) -> str:
    """The folder one job publishes to for one input location."""
    return job_path(spark, job, source_key(source))


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared checkpoint folder, for results that a plan reads twice."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(job_path(df.sparkSession, "checkpoints"))
    return df.checkpoint(eager=True)
