"""Parameters of the marts and helpers for the session's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Defaults of the daily and monthly jobs.
MIN_HOME_DAYS = 27          # a home city needs a presence streak this long
RADIUS_KM = 1000.0          # recommendation radius
NEARBY_RADIUS_KM = 1.0      # radius of the "users close to each other" report
EARTH_RADIUS_KM = 6371.0    # sphere used for every great-circle distance

EVENT_TYPES = ("message", "reaction", "subscription")


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by the cluster.

    Uses the checkpoint directory of the running context, else the
    ``spark.checkpoint.dir`` setting.  Raises if neither is set: a job must
    never fall back to a machine-local folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
        if not d:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by "
                "the cluster")
        sc.setCheckpointDir(d)
        d = sc.getCheckpointDir() or d
    return d.rstrip("/")


def fresh_workspace(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared directory for one run."""
    return f"{shared_dir(spark)}/roamlake/{name}-{uuid.uuid4().hex[:12]}"


def over_all_tasks(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by its keys to as many tasks as a shuffle may have.

    For small rows that grow into many: Spark would merge their partitions by size.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
