"""Run a Python function over Arrow batches and append its results as columns."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, types as T
from pyspark.sql.pandas.types import to_arrow_type

Rows = list
MakeFunction = Callable[[], Callable[..., Sequence[Rows]]]


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` as a task that gives freed memory back to the system when it ends; Python workers live on and would keep it."""

    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
        if trim:
            trim(0)

    return run_and_release


def append_columns(df: DataFrame, inputs: Sequence[str], outputs: dict[str, T.DataType], make: MakeFunction,
                   drop: Sequence[str] = ()) -> DataFrame:
    """``df`` with the columns ``outputs``, computed batch by batch in Python.

    ``make`` is called once per task and returns the function that turns the
    ``inputs`` of a batch, one list of values each, into one list of values
    per output. An existing column with the name of an output is replaced.
    Columns to ``drop`` are not sent back from Python. Nothing is shuffled,
    and a task holds one batch at a time.
    """
    kept = [c for c in df.columns if c not in outputs and c not in drop]
    # Inputs travel under positions, so that an output may take the place of its own input.
    carried = df.select(*[df[c] for c in kept], *[df[c].alias(f"__input_{i}") for i, c in enumerate(inputs) if c not in kept])
    names = [c if c in kept else f"__input_{i}" for i, c in enumerate(inputs)]
    types = [to_arrow_type(t) for t in outputs.values()]
    schema = T.StructType([f for f in carried.schema.fields if f.name in kept]
                          + [T.StructField(n, t) for n, t in outputs.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            results = function(*[batch.column(n).to_pylist() for n in names])
            arrays = [batch.column(c) for c in kept] + [pa.array(r, t) for r, t in zip(results, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, *outputs])

    return carried.mapInArrow(releasing(run), schema)
