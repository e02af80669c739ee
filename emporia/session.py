"""Where jobs put their own working files.

Jobs that write intermediate or final datasets without an explicit path use a
fresh folder below the shared folder that the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor, so a
machine-local temporary folder is never chosen here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints in this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder that all executors share"
        )
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of the job ``name``."""
    return f"{shared_dir(spark)}/emporia/{name}-{uuid.uuid4().hex}"


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    For results that several parts of a plan read: they are computed once, a
    lost executor does not repeat the work before them, and Spark knows their
    true size when it plans the joins that follow.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
