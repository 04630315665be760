"""Session helpers: recommended settings and the shared folder for written tables."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for; a deployment may set them in spark-defaults instead.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the jobs are tuned for (time zone, adaptive execution).

    Writers that replace one partition set dynamic overwrite themselves, so a
    caller's own overwrites keep their usual meaning.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from the session: the directory given to ``SparkContext.setCheckpointDir``
    or the ``spark.checkpoint.dir`` setting. Only a local-mode session without
    either gets a temporary folder of its own; on a cluster the jobs refuse to
    run, because executors on other hosts could not see a machine-local folder.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory and spark.sparkContext.master.startswith("local"):
        # In local mode the driver's machine is the whole cluster, so a folder of
        # its own is shared by every executor thread; set it once for the session.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tastemill-"))
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every executor can reach"
        )
    return directory.rstrip("/")


def free_unused(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and cached blocks of results that nothing refers to any more.

    It does so whenever the driver's JVM collects its garbage. With free memory
    that can take longer than a job that fits one model after another, whose
    files would then fill the executors' disks.
    """
    gc.collect()  # Python's objects hold on to the JVM's
    spark.sparkContext._jvm.System.gc()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/tastemill/{job}-{uuid.uuid4().hex[:12]}"
