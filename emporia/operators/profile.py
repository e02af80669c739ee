"""Table profiles: shapes, means, maxima, describe tables and quantiles.

Most profiles are one aggregate pass over the table (partial aggregates on
each partition, merged after a single small shuffle); the one-row result is
then turned into one row per column with ``inline``. Exact quartiles and
distinct counts take more passes, but no task ever holds all values of a column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from emporia.operators.quantiles import exact_quantiles


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def table_shape(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count, column_count)`` for each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_means(df: DataFrame) -> DataFrame:
    """One row: the mean of every column, same names; non-numeric columns give NULL."""
    numeric = set(numeric_columns(df))
    return df.agg(
        *[
            (F.avg(F.col(c)) if c in numeric else F.lit(None).cast("double")).cast("double").alias(c)
            for c in df.columns
        ]
    )


def column_max(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """One row: the largest value of ``column``."""
    return df.agg(F.max(column).alias(alias or f"max_{column}"))


def describe_basic(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-NULL count, mean, sample standard deviation (NULL below 2 values), min, max."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"c{i}").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return row.select(F.inline(rows))


def describe_full(df: DataFrame, columns: Sequence[str] | None = None, interpolation: str = "linear") -> DataFrame:
    """Per numeric column: count, null count, mean, sample std, min, quartiles, max.

    With ``interpolation="linear"`` quartiles interpolate between the two
    nearest ranks (position ``q * (count - 1)``); with ``"nearest"`` they are
    actual values of the column. Quartiles are exact and are computed at once,
    see :mod:`emporia.operators.quantiles`.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    quartiles = exact_quantiles(df, cols, (0.25, 0.5, 0.75), interpolation)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}"),
            F.count_if(x.isNull()).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"c{i}").alias("count"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("std"),
                F.col(f"lo{i}").alias("min"),
                F.lit(quartiles[c][0]).cast("double").alias("p25"),
                F.lit(quartiles[c][1]).cast("double").alias("p50"),
                F.lit(quartiles[c][2]).cast("double").alias("p75"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return row.select(F.inline(rows))


def describe_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: count, null count, exact number of distinct values, first and last value by code point.

    All columns are counted together, value by value, so a frequent value
    shrinks to one row per partition before anything moves, and the distinct
    values of a column are spread over all tasks.
    """
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not cols:
        schema = "column_name string, count long, null_count long, distinct_count long, min_value string, max_value string"
        return df.sparkSession.createDataFrame([], schema)
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"`{c}`").alias("value")) for i, c in enumerate(cols)])))
    counted = cells.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    nulls = F.col("value").isNull()
    profile = counted.groupBy("column").agg(
        F.sum(F.when(~nulls, F.col("n"))).alias("count"), F.sum(F.when(nulls, F.col("n"))).alias("null_count"), F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    named = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "column int, column_name string")
    zero = F.lit(0).cast("bigint")
    return named.join(profile, "column", "left").select(
        "column_name", *[F.coalesce(c, zero).alias(c) for c in ("count", "null_count", "distinct_count")], "min_value", "max_value")


def approx_quantiles(
    sources: Sequence[tuple[str, DataFrame, str]],
    quantiles: Sequence[float] = (0.25, 0.5, 0.75),
    rank_error: float = 0.01,
) -> DataFrame:
    """``(column_name, quantile, value)`` with each value's rank within ``q*n ± rank_error*n``.

    Uses ``percentile_approx`` (a mergeable sketch) with an accuracy ten times
    finer than the stated error, so memory stays bounded on any data size.
    """
    accuracy = max(int(10 / rank_error), 100)
    parts = []
    for name, df, column in sources:
        qs = df.agg(F.percentile_approx(F.col(column).cast("double"), list(quantiles), accuracy).alias("v"))
        parts.append(
            qs.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(name).alias("column_name"),
                                F.lit(float(q)).alias("quantile"),
                                F.col("v")[i].alias("value"),
                            )
                            for i, q in enumerate(quantiles)
                        ]
                    )
                )
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
