"""Path expressions for the file archive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Content types by lower-cased file suffix; anything else is application/octet-stream.
CONTENT_TYPES = {
    ".csv": "text/csv",
    ".json": "application/json",
    ".txt": "text/plain",
}
DEFAULT_CONTENT_TYPE = "application/octet-stream"

# Suffixes that are archived.
ARCHIVED_SUFFIXES = (".csv", ".json", ".parquet", ".txt")

# Folder that dated archive paths start with.
ARCHIVE_PREFIX = "analytics-data"


def base_name(path: Column) -> Column:
    """Last '/'-separated part of a path."""
    return F.substring_index(path, "/", -1)


def last_suffix(path: Column) -> Column:
    """Lower-cased last suffix with its dot; a name such as '.csv' or 'README' has none ('')."""
    return F.lower(F.regexp_extract(base_name(path), r"^.+(\.[^.]*)$", 1))


def content_type(suffix: Column) -> Column:
    """MIME type for a lower-cased suffix."""
    mapping = F.create_map(*[F.lit(x) for kv in CONTENT_TYPES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, suffix), F.lit(DEFAULT_CONTENT_TYPE))


def archive_path(file_name: Column, run_date: Column) -> Column:
    """``analytics-data/YYYY/MM/DD/<file name>``; source folders are dropped."""
    return F.concat_ws("/", F.lit(ARCHIVE_PREFIX), F.date_format(run_date, "yyyy/MM/dd"), file_name)
