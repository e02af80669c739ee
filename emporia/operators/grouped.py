"""Per-group values attached to every row, without a window over large groups.

A window partitioned by a column with few values (four states, a handful of
regions or brands) runs in as many tasks as there are values, and one value
holding a third of the rows becomes one huge task. These operators compute
the group value with a grouped aggregate instead (partial aggregation
map-side, tiny result) and join it back on the group key. For ranks, only the
distinct values are ranked, and the ranks are joined back. The grouped result
is written before the join: Spark then knows its true size, and a small one is
broadcast instead of shuffling every row by a key with few values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.money import exact_mean
from emporia.operators.keys import assign_consecutive_keys
from emporia.session import materialized

# Distinct values of a group that one task sorts at most to rank them.
SORTED_BY_ONE_TASK = 1_000_000


def _null_safe_join(df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    renamed = other
    cond = None
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_k_{k}")
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, how)
    return joined.drop(*[f"_k_{k}" for k in keys])


def with_group_value(df: DataFrame, by: Sequence[str], value: Column, alias: str) -> DataFrame:
    """Add ``alias`` = aggregate ``value`` over the rows sharing ``by`` (NULL keys form a group)."""
    groups = materialized(df.groupBy(*by).agg(value.alias(alias)), "group_values")
    return _null_safe_join(df, groups, by)


def with_group_mean(df: DataFrame, value: str, by: Sequence[str], alias: str) -> DataFrame:
    """Group mean of ``value`` on every row."""
    return with_group_value(df, by, exact_mean(F.col(value)), alias)


def with_group_sum(df: DataFrame, value: str, by: Sequence[str], alias: str, zero_if_none: bool = True) -> DataFrame:
    """Group total of ``value`` on every row; 0 instead of NULL when ``zero_if_none``."""
    total = F.sum(F.col(value))
    if zero_if_none:
        total = F.coalesce(total, F.lit(0))
    return with_group_value(df, by, total, alias)


def with_dense_rank_desc(df: DataFrame, value: str, by: Sequence[str], alias: str) -> DataFrame:
    """Descending dense rank of ``value`` within ``by``; a NULL value gets a NULL rank and takes none.

    Equal values share a rank with no gaps. Only the distinct non-NULL
    ``(by, value)`` pairs are ranked, then joined back to the rows. If a group
    has too many of them for one task, many tasks number them in ascending
    order, and a value's rank is its distance from the last number of its group.
    """
    values = materialized(df.select(*by, value).where(F.col(value).isNotNull()).dropDuplicates(), "rank_values")
    largest = values.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    if largest <= SORTED_BY_ONE_TASK:
        ranked = values.withColumn(alias, F.dense_rank().over(Window.partitionBy(*by).orderBy(F.col(value).desc())))
    else:
        numbered = assign_consecutive_keys(values, "_number", [*by, value])
        ends = numbered.groupBy(*by).agg(F.max("_number").alias("_end"))
        rank = (F.col("_end") - F.col("_number") + 1).cast("int")
        ranked = _null_safe_join(numbered, ends, by).select(*by, value, rank.alias(alias))
    return _null_safe_join(df, ranked, [*by, value])


def with_table_value(df: DataFrame, value: Column, alias: str) -> DataFrame:
    """A table-wide aggregate (scalar subquery) on every row."""
    return df.withColumn(alias, df.select(value).scalar())
