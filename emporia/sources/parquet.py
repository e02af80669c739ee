"""Parquet writers and partition-pruned reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emporia.sources.csv import read_csv_inferred


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset; filters and projections on it reach the scan."""
    return spark.read.parquet(path)


def read_partition(spark: SparkSession, path: str, predicate) -> DataFrame:
    """Rows of a partitioned dataset matching ``predicate`` on its partition columns (folders are pruned)."""
    return spark.read.parquet(path).filter(predicate)


def write_parquet(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Replace the Parquet dataset at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)


def write_parquet_zstd(df: DataFrame, path: str) -> int:
    """Write zstd-compressed Parquet and return the number of rows written.

    The count is an observed metric of the write itself, so the data is not
    read a second time to count it.
    """
    obs = Observation("rows_written")
    write_parquet(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, compression="zstd")
    return int(obs.get["rows"])


def write_partitioned(df: DataFrame, path: str, columns: list[str], spread_by: list[str] | None = None) -> None:
    """Hive-style ``col=value`` folders, replacing the dataset at ``path``.

    Rows are range-partitioned on the partition columns (and ``spread_by``)
    first: each task then writes few folders, and a large partition value is
    split across several tasks instead of landing in one.
    """
    keys = list(columns) + list(spread_by or [])
    df.repartitionByRange(*keys).write.mode("overwrite").partitionBy(*columns).parquet(path)


def read_date_range(
    spark: SparkSession, path: str, column: str, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Rows of a date-partitioned dataset with ``start <= column <= end``.

    The predicate is on the partition column, so Spark lists and reads only
    the matching folders (``PartitionFilters`` in the plan).
    """
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    return spark.read.parquet(path).filter(F.col(column).between(F.lit(start_d), F.lit(end_d)))


def csv_to_parquet(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Convert a headed CSV folder to Parquet with inferred types; returns the dataset read back."""
    write_parquet(read_csv_inferred(spark, src, missing_ok=False, lower_case_headers=False), dst)
    return spark.read.parquet(dst)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly (round robin) over exactly ``n`` partitions; content is unchanged."""
    return df.repartition(n)
