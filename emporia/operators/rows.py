"""Row filters, deduplication and one-row-per-key selection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows whose copies a task looks for, and the most shares that Spark writes without holding them in memory
# (its default for spark.shuffle.sort.bypassMergeThreshold).
ROWS_PER_TASK, MOST_SHARES = 250_000, 200


def filter_above(df: DataFrame, column: str, bound) -> DataFrame:
    """Rows with ``column > bound`` (strict; NULL fails)."""
    return df.filter(F.col(column) > F.lit(bound))


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` is one of ``values`` (exact match)."""
    return df.filter(F.col(column).isin(list(values)))


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every one of ``columns`` is non-NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def filter_above_mean(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is above the table-wide mean of its non-NULL values.

    The mean is a scalar subquery in the same plan, not a value pulled to the
    driver or a window over the whole table.
    """
    from emporia.functions.money import exact_mean

    mean = df.select(exact_mean(F.col(column))).scalar()
    return df.filter(F.col(column) > mean)


def spread_rows(df: DataFrame) -> DataFrame:
    """``df`` dealt out in shares of about ``ROWS_PER_TASK`` rows; a small ``df`` stays as it is.

    All copies of a row go to the same share.
    """
    shares = min(-(-df.count() // ROWS_PER_TASK), MOST_SHARES)
    return df if shares < 2 else df.repartition(shares, *[F.col(f"`{c}`") for c in df.columns])


def dedup_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (all by default); NULLs compare equal.

    The rows of large tables are dealt out first, so that a task holds the
    distinct rows of its share only, whatever the size of the files and the
    session's number of shuffle partitions. Copies pass through one task, which
    holds the row once, and no second shuffle is needed.
    """
    return spread_rows(df if columns is None else df.select(*columns)).dropDuplicates()


def count_values(df: DataFrame, column: str) -> Column:
    """Number of distinct non-NULL values of ``column``, as a scalar subquery.

    Counted by itself: an aggregate with several distinct counts copies every
    row once for each of them. Left joins that only add other columns drop out
    of the subquery's plan.
    """
    return df.select(column).distinct().agg(F.count(column)).scalar()


def one_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, keep: str = "first"
) -> DataFrame:
    """One whole row per key: the row with the smallest (``keep='first'``) or largest ``order_by``.

    Implemented as ``min_by``/``max_by`` of the row struct in a grouped
    aggregate, so it combines map-side and a key holding many rows costs no
    more than a small one (no per-key sort, unlike a ``row_number`` window).
    """
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    others = [c for c in df.columns if c not in keys]
    pick = F.min_by if keep == "first" else F.max_by
    packed = pick(F.struct(*[F.col(c) for c in others]), order).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def fill_constant(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULLs in the named columns with constants."""
    return df.fillna(defaults)


def project(df: DataFrame, columns: Sequence[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` (names such as ``Temperature(F)`` included) and rename some of them."""
    out = df.select(*[F.col(f"`{c}`") for c in columns])
    return out.withColumnsRenamed(rename) if rename else out


def normalize_headers(df: DataFrame, strip: bool = False) -> DataFrame:
    """Lower-case column names, and strip their edge spaces when ``strip``."""
    return df.toDF(*[(c.strip() if strip else c).lower() for c in df.columns])


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Text columns to DOUBLE with the strict decimal parser; junk, 'NaN' and blanks become NULL."""
    from emporia.functions.parsing import double_from_text

    return df.withColumns({c: double_from_text(F.col(c).cast("string")) for c in columns})


def join_lookup(df: DataFrame, lookup: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left join to a lookup table; Spark broadcasts it if it is small."""
    return df.join(lookup, on, "left")


def group_sum(df: DataFrame, key: str | Sequence[str], value: str, alias: str) -> DataFrame:
    """Sum of ``value`` per key (NULL keys form a group)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(value).alias(alias))


def group_count(df: DataFrame, key: str | Sequence[str], where: Column | None = None, alias: str = "count") -> DataFrame:
    """Rows per key, optionally only those matching ``where``."""
    keys = [key] if isinstance(key, str) else list(key)
    rows = df if where is None else df.filter(where)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))
