"""CSV readers and writers.

Two readers cover the two ways landed CSV is treated:

- :func:`apply_text_schema` / :func:`read_csv_typed` bind a declared schema.
  Cells are read as text and converted with the strict parsers in
  :mod:`emporia.functions.parsing`, so a cell that does not fit its type is
  NULL instead of failing the job or being read leniently.
- :func:`read_csv_inferred` infers a type per column from every cell (one
  distributed aggregate over the data, no sampling): integers become BIGINT,
  other numbers DOUBLE, anything else stays STRING. Empty cells are NULL and
  do not decide a type (a column with no other cell stays STRING); quoted
  empty text in a STRING column stays empty text. Header names are lower-cased, and a missing path gives an empty table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from emporia.functions.parsing import (
    INTEGER_TEXT,
    NUMBER_TEXT,
    blank_to_null,
    decimal_from_text,
    double_from_text,
    int_from_text,
    iso_date,
    iso_timestamp,
)
from emporia.operators.rows import normalize_headers
from emporia.sources.tables import ROW_ORDER


def parse_text_as(c, dtype: DataType):
    """Convert a text column to ``dtype`` with the strict parsers; junk becomes NULL."""
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, IntegerType):
        return int_from_text(c, "int")
    if isinstance(dtype, LongType):
        return int_from_text(c, "bigint")
    if isinstance(dtype, ShortType):
        return int_from_text(c, "smallint")
    if isinstance(dtype, (DoubleType, FloatType)):
        return double_from_text(c).cast(dtype)
    if isinstance(dtype, DecimalType):
        return decimal_from_text(c, dtype)
    if isinstance(dtype, DateType):
        return iso_date(c)
    if isinstance(dtype, TimestampNTZType):
        return iso_timestamp(c)
    return c.try_cast(dtype)


def apply_text_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``schema`` to ``df``: text columns are parsed, other columns cast or kept.

    Columns bind by name; a schema field missing from ``df`` is an error.
    """
    cols = []
    for field in schema.fields:
        src = df.schema[field.name]
        c = F.col(field.name)
        if isinstance(src.dataType, StringType):
            cols.append(parse_text_as(c, field.dataType).alias(field.name))
        elif src.dataType == field.dataType:
            cols.append(c)
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


# A NULL marker that never occurs in text: an unquoted empty cell still reads as NULL,
# while a quoted empty cell ("") reads as empty text.
_NO_NULL_MARKER = "\u0000"

# Most rows in a written file: a file whose cells may hold line breaks is read by one task.
ROWS_PER_FILE = 500_000


def csv_reader(spark: SparkSession, multi_line: bool = False) -> DataFrameReader:
    """Reader for headed CSV that keeps empty text apart from NULL.

    With ``multi_line`` quoted cells may hold line breaks; each file is then
    read by one task.
    """
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("nullValue", _NO_NULL_MARKER)
        .option("multiLine", multi_line)
    )


def _with_row_order(df: DataFrame) -> DataFrame:
    """Attach the order of rows in their files: file, place of the block that a task reads, place within it."""
    place = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return df.select("*", place.alias(ROW_ORDER))


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False, with_row_order: bool = False
) -> DataFrame:
    """Headed CSV bound to ``schema`` by position, with strict per-cell conversion; header names do not matter.

    A missing path is an error. ``with_row_order`` adds the order of rows in the files.
    """
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = csv_reader(spark, multi_line).schema(text_schema).csv(path)
    return _bind(_with_row_order(raw) if with_row_order else raw, schema)


def read_csv_by_name(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False, with_row_order: bool = False,
    strip_headers: bool = False, missing_ok: bool = False,
) -> DataFrame | None:
    """Headed CSV bound to ``schema`` by header name in any case, with strict per-cell conversion.

    ``strip_headers`` also ignores white space around the names. With
    ``missing_ok`` a missing path, or a folder without files, gives ``None``.
    """
    try:
        raw = _read_text_csv(spark, path, multi_line)
    except AnalysisException as error:
        if missing_ok and error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return _bind(normalize_headers(_with_row_order(raw) if with_row_order else raw, strip=strip_headers), schema)


def _bind(raw: DataFrame, schema: StructType) -> DataFrame:
    """``schema`` bound to ``raw``; a row order is kept."""
    order = [f for f in raw.schema.fields if f.name == ROW_ORDER]
    return apply_text_schema(raw, StructType([*schema.fields, *order]))


def _read_text_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    return csv_reader(spark, multi_line).option("inferSchema", False).csv(path)


def infer_text_types(df: DataFrame) -> dict[str, DataType]:
    """Type per text column from all of its non-empty cells, in one aggregate pass."""
    checks = []
    for name in df.columns:
        c = blank_to_null(F.col(name))
        checks.append(F.bool_and(c.isNull() | (c.rlike(INTEGER_TEXT) & c.try_cast("bigint").isNotNull())))
        checks.append(F.bool_and(c.isNull() | c.rlike(NUMBER_TEXT)))
        checks.append(F.count(c))
    if not checks:
        return {}
    row = df.agg(*[x.alias(f"k{i}") for i, x in enumerate(checks)]).first()
    types: dict[str, DataType] = {}
    for i, name in enumerate(df.columns):
        is_int, is_num, filled = row[3 * i], row[3 * i + 1], row[3 * i + 2]
        if not filled:  # no non-empty cell decides a type
            types[name] = StringType()
        elif is_int:
            types[name] = LongType()
        elif is_num:
            types[name] = DoubleType()
        else:
            types[name] = StringType()
    return types


def read_csv_inferred(
    spark: SparkSession, path: str, missing_ok: bool = True, lower_case_headers: bool = True, multi_line: bool = False
) -> DataFrame:
    """Headed CSV with a type inferred per column from all cells; empty cells are NULL.

    Every file under ``path`` is read, whatever its suffix. Set ``multi_line``
    if quoted cells hold line breaks.

    A missing path returns an empty table (no rows, no columns) when
    ``missing_ok`` is set; any other read error is raised.
    """
    try:
        raw = _read_text_csv(spark, path, multi_line)
    except AnalysisException as exc:
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], StructType([]))
        raise
    if lower_case_headers:
        raw = raw.toDF(*[c.lower() for c in raw.columns])
    types = infer_text_types(raw)
    cols = []
    for name in raw.columns:
        c = blank_to_null(F.col(name))
        dtype = types[name]
        if isinstance(dtype, LongType):
            cols.append(c.try_cast("bigint").alias(name))
        elif isinstance(dtype, DoubleType):
            cols.append(c.try_cast("double").alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, empty_text_as_null: bool = False) -> None:
    """Headed CSV folder, replacing earlier output.

    NULL is written as an empty cell. Empty text is written as ``""`` so it
    reads back as empty text, or as an empty cell too with ``empty_text_as_null``.
    White space at the edges of text is kept. No file holds more than
    ``ROWS_PER_FILE`` rows, so that many tasks can read a large table back.
    """
    writer = df.write.mode("overwrite").option("header", True).option("escape", '"').option("nullValue", "")
    writer = writer.option("maxRecordsPerFile", ROWS_PER_FILE)
    writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if empty_text_as_null:
        writer = writer.option("emptyValue", "")
    writer.csv(path)


def scan_csv_columns(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Only ``columns`` of every headed CSV file in ``folder``, plain or compressed, as text.

    Spark's CSV reader prunes unselected columns while parsing, so a few
    columns of a wide file cost little more than reading its bytes. Names
    may hold dots and brackets.
    """
    return _read_text_csv(spark, folder).select(*[F.col(f"`{c}`") for c in columns])
