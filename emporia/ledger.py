"""Jobs that go on after a stop: a ledger of finished outputs.

Each output is written to a folder of its own and then entered in the ledger
with its folder, its number of rows and a digest of what it was made from. A
job that is started again finds the entries and only builds what is missing or
was made from other inputs. A half-written folder has no entry, so nothing ever
reads it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.sources.keyed import read_existing
from emporia.sources.tables import read_table

ENTRY = "output string, made_from string, path string, row_count long, finished_at timestamp_ntz"


def inputs_digest(spark: SparkSession, base: str, tables: Iterable[str]) -> str:
    """A name for the landed files of ``tables``: it changes if a file is added, removed or replaced."""
    parts = []
    for table in sorted(tables):
        files = read_table(spark, base, table).select("_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        count, digest = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(20,0)"))).first()
        parts.append(f"{table}:{count}:{digest or 0}")
    return " ".join(parts)


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` as Parquet, replacing what ``path`` holds, and count the rows written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


class Ledger:
    """The finished outputs of the job that keeps its files under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def entry(self, output: str, made_from: str) -> dict | None:
        """The last entry of ``output``, if it was made from the same inputs."""
        entries = read_existing(self.spark, f"{self.root}/_ledger")
        last = None if entries is None else entries.where(F.col("output") == output).orderBy(F.desc("finished_at")).first()
        return last.asDict() if last and last["made_from"] == made_from else None

    def finish(self, output: str, made_from: str, build: Callable[[], DataFrame], path: str | None = None,
               write: Callable[[DataFrame, str], int] = write_counted) -> dict:
        """The entry of ``output``; builds, writes and enters it unless that has been done from the same inputs.

        Without a ``path`` every attempt has a new folder, so readers of an
        older one are not disturbed. ``write`` replaces what the path holds and
        returns the number of rows. An error names the output that failed.
        """
        done = self.entry(output, made_from)
        if done:
            return done
        path = path or f"{self.root}/{output}/run={uuid.uuid4().hex}"
        try:
            rows = write(build(), path)
        except Exception as error:
            raise RuntimeError(f"output {output} failed") from error
        entry = {"output": output, "made_from": made_from, "path": path, "row_count": rows, "finished_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)}
        self.spark.createDataFrame([tuple(entry.values())], ENTRY).coalesce(1).write.mode("append").parquet(f"{self.root}/_ledger")
        return entry

    def output(self, output: str, made_from: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The rows of ``output``, built only if needed."""
        return self.spark.read.parquet(self.finish(output, made_from, build)["path"])
