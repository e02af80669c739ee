"""Consecutive integer keys for new rows, assigned in parallel.

A global ``row_number`` puts every row in one task. Instead, rows are
range-partitioned by the order columns and sorted within each partition, so
partition ``p`` holds one contiguous slice of the order. Each row's position
inside its partition comes from ``monotonically_increasing_id`` (its low 33
bits count rows within the partition), and a partition's offset is the number
of rows in all earlier partitions, from a count table with one row per
partition (a broadcast of bounded size). Keys are ``start``, ``start + 1``,
... in order; a recomputed partition gets the same keys because the range
boundaries and the in-partition order are deterministic for the same input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def assign_consecutive_keys(
    df: DataFrame, key: str, order_by: Sequence[str], start: int | Column = 1, partitions: int | None = None
) -> DataFrame:
    """Add ``key`` = start, start + 1, ... following ``order_by`` (ties broken by all other columns)."""
    tie_break = [c for c in df.columns if c not in order_by]
    order = list(order_by) + tie_break
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order]).sortWithinPartitions(
        *[F.col(c).asc_nulls_first() for c in order]
    )
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)).alias("_pos"),
    ).checkpoint()  # range bounds come from a sample, so a second evaluation could cut elsewhere
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    first = start if isinstance(start, Column) else F.lit(start)
    keyed = tagged.join(F.broadcast(offsets), "_part", "inner")
    return keyed.select(
        (first + F.col("_offset") + F.col("_pos")).cast("bigint").alias(key), *[F.col(c) for c in df.columns]
    )
