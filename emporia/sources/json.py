"""Landed JSON documents that hold named arrays of records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json_sections(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    columns: dict[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """One table per named array of records in a multi-line JSON document.

    Each array element becomes a row and its fields become columns; a field
    that an element omits is NULL. ``columns`` optionally fixes the column
    order of a section. A multi-line document is not splittable, so each file
    is parsed by one task; many documents under ``path`` are read in parallel.
    """
    doc = spark.read.option("multiLine", True).json(path)
    out = {}
    for key in keys:
        table = doc.select(F.inline(F.col(key)))
        if columns and key in columns:
            table = table.select(*columns[key])
        out[key] = table
    return out
