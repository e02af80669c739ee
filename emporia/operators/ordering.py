"""Sorting and positional slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_order(df: DataFrame, leading: Sequence[Column]) -> list[Column]:
    """``leading`` sort keys, then every other column ascending with NULLs first, so ties are broken."""
    rest = [F.col(c).asc_nulls_first() for c in df.columns]
    return list(leading) + rest


def slice_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, offset: int = 0, position: str | None = "position"
) -> DataFrame:
    """Rows ``offset+1 .. offset+n`` in ``order_by`` order, with their 1-based ``position``.

    ``orderBy().offset().limit()`` plans as a top-k (each partition keeps its
    best ``offset+n`` rows), so the full table is never sorted or gathered.
    """
    top = df.orderBy(*order_by).offset(offset).limit(n)
    if position is None:
        return top
    w = Window.orderBy(*order_by)
    return top.select(
        (F.row_number().over(w) + F.lit(offset)).cast("int").alias(position), *[F.col(c) for c in df.columns]
    )


def sort_rows(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Globally sorted rows (a range-partitioned sort)."""
    return df.orderBy(*keys)
