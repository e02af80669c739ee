"""Table-wide statistics used to fill missing values.

The mean is a scalar subquery of the same plan: one small aggregate whose
single value the main scan reads. The median is found at once, by narrowing a
range around it, so no task ever holds all values of the column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.money import exact_mean
from emporia.operators.quantiles import exact_quantiles


def median_of(df: DataFrame, column: str) -> Column:
    """Exact median of the non-NULL values (mean of the two middle values when even); NULL if there are none.

    Reads ``column`` a few times, so ``df`` should be a stored table.
    """
    return F.lit(exact_quantiles(df, [column], [0.5])[column][0]).cast("double")


def mean_of(df: DataFrame, column: str) -> Column:
    """Mean of the non-NULL values."""
    return df.select(exact_mean(F.col(column))).scalar()


def impute_median(df: DataFrame, column: str, stats_from: DataFrame | None = None) -> DataFrame:
    """Fill NULLs in ``column`` with the exact median of ``stats_from`` (default ``df``), as DOUBLE."""
    m = median_of(stats_from if stats_from is not None else df, column)
    return df.withColumn(column, F.coalesce(F.col(column).cast("double"), m))


def impute_mean(df: DataFrame, column: str, stats_from: DataFrame | None = None) -> DataFrame:
    """Fill NULLs in ``column`` with the mean of ``stats_from`` (default ``df``), as DOUBLE."""
    m = mean_of(stats_from if stats_from is not None else df, column)
    return df.withColumn(column, F.coalesce(F.col(column).cast("double"), m))
