"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed around: AQE re-plans joins and coalesces
# small shuffle partitions at run time; the UTC session zone keeps date
# arithmetic independent of the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    d = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
         or spark.conf.get("spark.checkpoint.dir", None))
    if d:
        return str(d)
    d = spark.sparkContext.getCheckpointDir()
    if d:
        # setCheckpointDir adds a per-application sub-folder; state that must
        # survive a restart lives beside it, in the folder that was named.
        return str(d).rstrip("/").rsplit("/", 1)[0]
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session with no folder named: give it a fresh one.
        folder = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that keep state "
                       "need a shared folder for it")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's stored tables, models and stream checkpoints."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "panelcraft", *parts])
