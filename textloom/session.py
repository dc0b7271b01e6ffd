"""Session settings and the shared work folder.

Jobs that must cut lineage or keep state write into the folder named by the
cluster in ``spark.checkpoint.dir``: a shared file system that every
executor and a restarted driver can read.  A machine-local temporary folder
would be lost with the machine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every textloom job relies on.  Adaptive execution re-plans joins
# (broadcast when a side turns out small, split skewed partitions) and
# coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime settings of :data:`RECOMMENDED_CONF` on ``spark``."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the running context or from ``spark.checkpoint.dir``; raises
    if neither is set, because a job must not fall back to local disk.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get())
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not conf_dir:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder the cluster can read"
        )
    spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/textloom/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table below the shared checkpoint folder and read back.

    Cuts the lineage of an iterative job like a checkpoint.  Unlike one, the
    table tells the planner its size, so small tables are broadcast, and it
    carries over none of the conditions that held for its columns, which would
    double with every round of a loop.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
