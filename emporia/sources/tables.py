"""Reading the landed tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Some rules depend on the order rows had in the landed table ("the first row
per id", "a later row replaces an earlier one"). Spark tables have no order,
so :func:`read_table` can attach one: the file path and the row's index inside
its file, both taken from the Parquet scan's hidden ``_metadata`` column. That
order is exact for a table landed as one or more files with ordered names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_ORDER = "_row_order"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, with_row_order: bool = False) -> DataFrame:
    """Read table ``name`` from the data folder ``base``.

    With ``with_row_order`` the result carries a ``_row_order`` struct
    (file path, row index) that sorts rows in landed order.
    """
    df = spark.read.parquet(table_path(base, name))
    if with_row_order:
        df = df.select(
            "*",
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("row"),
            ).alias(ROW_ORDER),
        )
    return df


def row_order() -> Column:
    return F.col(ROW_ORDER)


def drop_row_order(df: DataFrame) -> DataFrame:
    return df.drop(ROW_ORDER) if ROW_ORDER in df.columns else df
