"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emporia.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    This computes the rows once, cuts their lineage and survives the loss of
    any executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
