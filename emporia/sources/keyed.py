"""Tables that take loads by key, kept as slices of Parquet files.

A row's key decides the slice that it belongs to. A load reads and rewrites only
the slices that hold keys of its batch; the files of all others stay as they
are. Each load writes a folder of its own, ``<table>/__version=<n>/__slice=<s>``,
and then a record in ``<table>_commits`` that says which slices it renewed, so
readers see a load as a whole or not at all.

A row without a complete key has no row to replace. It is told apart by all of
its columns, so it is kept once, however often its batch is loaded.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from emporia.operators.rows import one_row_per_key
from emporia.session import materialized
from emporia.sources.tables import ROW_ORDER

VERSION, SLICE = "__version", "__slice"
# Suffix of the dataset that records the committed loads of a table.
COMMITS = "_commits"
# Rows that a slice should hold. A table that outgrows its slices fourfold gets more of them.
SLICE_ROWS, OUTGROWN = 1_000_000, 4
IDENTITY = "_identity"


@dataclass(frozen=True)
class TableState:
    """What the commit records say: newest version, number of slices, and the version and rows of each filled slice."""

    version: int
    slices: int
    versions: dict[int, int]
    rows: int
    schema: StructType


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or ``None`` if there is none or it has no files."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def table_state(spark: SparkSession, target: str) -> TableState | None:
    """The committed state of the table at ``target``, or ``None`` if there is no table.

    Files without a commit record raise an error, so a table whose record was
    lost is never taken for a new one. At most one row per slice is collected.
    """
    commits = read_existing(spark, f"{target}{COMMITS}")
    newest = None if commits is None else commits.agg(F.max_by(F.struct(VERSION, "slices", "schema"), VERSION)).first()[0]
    if newest is None:
        if read_existing(spark, target) is not None:
            raise ValueError(f"{target} holds files, but {target}{COMMITS} names none of them as committed")
        return None
    renewed = commits.where(F.col("slices") == newest["slices"]).groupBy(SLICE).agg(F.max_by(F.struct(VERSION, "rows"), VERSION).alias("last"))
    last = {r[SLICE]: r["last"] for r in renewed.collect()}
    filled = {s: r for s, r in last.items() if r["rows"]}
    return TableState(newest[VERSION], newest["slices"], {s: r[VERSION] for s, r in filled.items()},
                      sum(r["rows"] for r in filled.values()), StructType.fromJson(json.loads(newest["schema"])))


def current_version(spark: SparkSession, target: str) -> int | None:
    """Number of the newest committed load, or ``None`` if there is no table."""
    state = table_state(spark, target)
    return None if state is None else state.version


def read_slices(spark: SparkSession, target: str, state: TableState, slices: Iterable[int] | None = None) -> DataFrame:
    """The rows of the table, or of some of its slices. Only their folders are read."""
    wanted = set(state.versions if slices is None else slices) & set(state.versions)
    if not wanted:
        return spark.createDataFrame([], state.schema)
    by_version: dict[int, list[int]] = {}
    for s in sorted(wanted):
        by_version.setdefault(state.versions[s], []).append(s)
    schema = StructType([*state.schema.fields, StructField(VERSION, IntegerType()), StructField(SLICE, IntegerType())])
    files = spark.read.schema(schema).option("basePath", target).parquet(*[f"{target}/{VERSION}={v}" for v in by_version])
    live = reduce(Column.__or__, [(F.col(VERSION) == v) & F.col(SLICE).isin(s) for v, s in by_version.items()])
    return files.where(live).select(*state.schema.names)


def slice_of(keys: Sequence[str], slices: int, identity: Column | str = IDENTITY) -> Column:
    return F.pmod(F.xxhash64(*keys, identity), F.lit(slices)).cast("int")


def with_identity(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``rows`` with what tells a row with an incomplete key apart: all of its ``columns``; empty for other rows."""
    incomplete = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    return rows.withColumn(IDENTITY, F.when(incomplete, F.to_json(F.struct(*columns))).otherwise(""))


def renew_slices(spark: SparkSession, rows: DataFrame, target: str, state: TableState | None, slices: int, renewed: Sequence[int]) -> DataFrame:
    """Write ``rows``, which carry their slice, as the new content of the ``renewed`` slices, commit, and return the table."""
    version = 0 if state is None else state.version + 1
    schema = StructType([f for f in rows.schema.fields if f.name != SLICE]) if state is None else state.schema
    path = f"{target}/{VERSION}={version}"
    rows.repartition(SLICE).write.mode("overwrite").partitionBy(SLICE).parquet(path)
    written = read_existing(spark, path)
    counts = {} if written is None else {r[0]: r[1] for r in written.groupBy(SLICE).agg(F.count(F.lit(1))).collect()}
    record = [(version, slices, s, counts.get(s, 0), schema.json()) for s in renewed]
    # One file holds the record, so it appears as a whole.
    spark.createDataFrame(record, f"{VERSION} int, slices int, {SLICE} int, rows long, schema string").coalesce(1).write.mode("append").parquet(f"{target}{COMMITS}")
    return read_slices(spark, target, table_state(spark, target))


def upsert(spark: SparkSession, batch: DataFrame, target: str, keys: list[str], columns: list[str],
           order_by: Column | None = None, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Merge ``batch`` into the table at ``target`` by ``keys``; create it if absent. Returns the table.

    Within the batch the last row per key in ``order_by`` order wins (landed
    order if the batch has it); it replaces the table's row of that key. An
    empty batch leaves an existing table as it is.
    """
    state = table_state(spark, target)
    if order_by is None:
        order_by = F.col(ROW_ORDER) if ROW_ORDER in batch.columns else F.struct(*batch.columns)
    if state is not None:  # keys of another type would fall into other slices
        batch = batch.withColumn("_order", order_by).withColumns({c: F.col(c).cast(state.schema[c].dataType) for c in columns})
        order_by = F.col("_order")
    latest = one_row_per_key(with_identity(batch, keys, columns), [*keys, IDENTITY], order_by, keep="last")
    latest = materialized(latest.select(*columns, IDENTITY), "batch")

    rows = latest.count() + (0 if state is None else state.rows)
    slices = max(-(-rows // slice_rows), 1) if state is None or rows > OUTGROWN * state.slices * slice_rows else state.slices
    placed = latest.withColumn(SLICE, slice_of(keys, slices))
    if state is None:
        return renew_slices(spark, placed.drop(IDENTITY), target, None, slices, range(slices))
    renewed = range(slices) if slices != state.slices else [r[0] for r in placed.select(SLICE).distinct().collect()]
    if not renewed:
        return read_slices(spark, target, state)
    old = read_slices(spark, target, state, None if slices != state.slices else renewed)
    old = with_identity(old, keys, columns).withColumn(SLICE, slice_of(keys, slices))
    replaced = latest.select(*[F.col(k).alias(f"_new_{k}") for k in (*keys, IDENTITY)])
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in (*keys, IDENTITY)])
    merged = old.join(replaced, same, "left_anti").unionByName(placed).drop(IDENTITY)
    return renew_slices(spark, merged, target, state, slices, renewed)
