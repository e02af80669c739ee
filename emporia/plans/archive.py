"""Dated file archive: list output files, copy them to an archive, summarise and report.

The file list is a DataFrame: tasks list the folders of a tree level by level.
Copies are a ``mapInPandas`` over the manifest, so many files are copied in
parallel and bytes stream through the executors in chunks, never through the
driver. A copy writes a task-private temporary file and renames it into place,
so a retried or speculative task leaves the same result. Files sharing a
base name would land on the same archive path: only the last in ascending
path order is copied and the others are reported as ``FAILED``.

Paths may be local paths or URIs that ``pyarrow.fs`` understands.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath
import uuid
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.files import ARCHIVED_SUFFIXES, archive_path, base_name, content_type, last_suffix
from emporia.session import materialized
from emporia.sources.files import filesystem

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
FAILED = "FAILED"
REPORT_TITLE = "AZURE UPLOAD EXECUTION REPORT"
REPORT_RULE = "=" * 50
_CHUNK = 8 << 20
_LISTED = 10_000

ENTRY_SCHEMA = "path string, size_bytes bigint, is_folder boolean"
RESULT_SCHEMA = "source_path string, file_name string, status string, blob_path string"


_filesystem = filesystem


def _list_folders(root: str, folders: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What lies directly in each folder, with paths relative to the root."""
    filesystem, root_path = _filesystem(root)
    for batch in folders:
        for rel in batch["path"]:
            infos = filesystem.get_file_info(pafs.FileSelector(f"{root_path}/{rel}".rstrip("/"), recursive=False))
            for at in range(0, len(infos), _LISTED):
                part = [i for i in infos[at:at + _LISTED] if i.type in (pafs.FileType.File, pafs.FileType.Directory)]
                yield pd.DataFrame({
                    "path": [posixpath.relpath(i.path, root_path) for i in part],
                    "size_bytes": [int(i.size or 0) for i in part],
                    "is_folder": [i.type == pafs.FileType.Directory for i in part],
                })


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: its '/'-separated path relative to the root and its size.

    Empty files and names starting with '_' or '.' are included. The tree is
    listed level by level: the tasks of each level share its folders, and
    what they find is written to the shared folder, never held on the driver.
    """
    level = spark.createDataFrame([("",)], "path string")
    files = []
    while True:
        found = materialized(level.mapInPandas(lambda folders: _list_folders(root, folders), ENTRY_SCHEMA), "listing")
        files.append(found.where("not is_folder").select("path", "size_bytes"))
        folders = found.where("is_folder").select("path")
        count = folders.count()
        if not count:
            return reduce(DataFrame.unionAll, files)
        level = folders.repartition(min(count, 4 * spark.sparkContext.defaultParallelism))


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Archivable files below ``root`` with name, lower-cased extension, size and content type."""
    files = list_files(spark, root)
    described = files.select(
        "path",
        base_name(F.col("path")).alias("file_name"),
        last_suffix(F.col("path")).alias("extension"),
        "size_bytes",
    )
    return described.where(F.col("extension").isin(list(ARCHIVED_SUFFIXES))).select(
        "path", "file_name", "extension", "size_bytes", content_type(F.col("extension")).alias("content_type")
    )


def _copy_one(src_fs, src: str, dst_fs, dst: str) -> None:
    parent = posixpath.dirname(dst)
    dst_fs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{posixpath.basename(dst)}.{uuid.uuid4().hex}.tmp"
    try:
        with src_fs.open_input_stream(src) as reader, dst_fs.open_output_stream(tmp) as writer:
            while True:
                chunk = reader.read(_CHUNK)
                if not chunk:
                    break
                writer.write(chunk)
        dst_fs.move(tmp, dst)
    except BaseException:
        if dst_fs.get_file_info(tmp).type != pafs.FileType.NotFound:
            dst_fs.delete_file(tmp)
        raise


def _copier(root: str, dest: str):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        src_fs, src_root = _filesystem(root)
        dst_fs, dst_root = _filesystem(dest)
        for batch in batches:
            status, blob = [], []
            for path, target, chosen in zip(batch["path"], batch["blob_path"], batch["chosen"]):
                if not chosen:
                    status.append(FAILED)
                    blob.append(None)
                    continue
                try:
                    _copy_one(src_fs, f"{src_root}/{path}", dst_fs, f"{dst_root}/{target}")
                    status.append(SUCCESS)
                    blob.append(target)
                except (OSError, ValueError) as exc:
                    log.warning("copy of %s failed: %s", path, exc)
                    status.append(FAILED)
                    blob.append(None)
            yield pd.DataFrame(
                {"source_path": batch["path"], "file_name": batch["file_name"], "status": status, "blob_path": blob}
            )

    return copy


def archive_files(manifest: DataFrame, root: str, dest: str, run_date: dt.date) -> DataFrame:
    """Copy manifest files to ``dest/analytics-data/YYYY/MM/DD/<file name>``; one status row per file.

    A failed copy gives ``FAILED`` with a NULL path and does not stop the
    others. The result is computed lazily: write it once (as
    :func:`run_archive` does) before reading it more than once.
    """
    winners = manifest.groupBy("file_name").agg(F.max("path").alias("winner"))
    plan = manifest.join(winners, "file_name", "inner").select(
        "path",
        "file_name",
        archive_path(F.col("file_name"), F.lit(run_date)).alias("blob_path"),
        (F.col("path") == F.col("winner")).alias("chosen"),
    )
    # With an explicit count, adaptive execution does not merge the small manifest into one task.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return plan.repartition(tasks, "path").mapInPandas(_copier(root, dest), RESULT_SCHEMA)


def archive_summary(results: DataFrame) -> DataFrame:
    """One row: successful, failed and total files."""
    return results.agg(
        F.count_if(F.col("status") == SUCCESS).alias("successful"),
        F.count_if(F.col("status") == FAILED).alias("failed"),
        F.count(F.lit(1)).alias("total"),
    )


def report_lines(spark: SparkSession, results: DataFrame) -> DataFrame:
    """The report as ordered lines: title, rule, blank, then one line per file (a NULL path prints as None)."""
    header = spark.createDataFrame(
        [(0, REPORT_TITLE), (1, REPORT_RULE), (2, "")], "part int, line string"
    ).coalesce(1)
    body = results.select(
        F.lit(3).alias("part"),
        F.format_string(
            "FILE: %s | STATUS: %s | BLOB PATH: %s",
            F.col("file_name"),
            F.col("status"),
            F.coalesce(F.col("blob_path"), F.lit("None")),
        ).alias("line"),
    )
    return header.unionByName(body)


def write_report(spark: SparkSession, results: DataFrame, out_dir: str, now: dt.datetime) -> str:
    """Write the report as one text file ``upload_report_<YYYYmmdd_HHMMSS>.txt`` in ``out_dir``.

    The lines stream through a single writing task (the report must be one
    file), which sorts the title first.
    """
    name = f"upload_report_{now.strftime('%Y%m%d_%H%M%S')}.txt"
    staging = f"{out_dir.rstrip('/')}/.{name}.{uuid.uuid4().hex}"
    report_lines(spark, results).coalesce(1).sortWithinPartitions("part").select("line").write.text(staging)
    filesystem, staging_path = _filesystem(staging)
    parts = [
        i.path
        for i in filesystem.get_file_info(pafs.FileSelector(staging_path))
        if posixpath.basename(i.path).startswith("part-")
    ]
    final = f"{_filesystem(out_dir)[1]}/{name}"
    if parts:
        filesystem.move(parts[0], final)
    else:
        with filesystem.open_output_stream(final):
            pass
    filesystem.delete_dir(staging_path)
    return f"{out_dir.rstrip('/')}/{name}"


def run_archive(
    spark: SparkSession,
    root: str,
    dest: str,
    status_path: str,
    run_date: dt.date,
    report_dir: str,
    now: dt.datetime | None = None,
) -> DataFrame:
    """List, copy, record the statuses once, summarise and report.

    With no archivable file it copies nothing, writes no report and returns
    an empty result.
    """
    manifest = file_manifest(spark, root)
    if manifest.isEmpty():
        log.info("no files to archive under %s", root)
        return spark.createDataFrame([], RESULT_SCHEMA)
    archive_files(manifest, root, dest, run_date).write.mode("overwrite").parquet(status_path)
    statuses = spark.read.parquet(status_path)
    summary = archive_summary(statuses).first()
    log.info("archive summary: %s", summary.asDict() if summary else None)
    write_report(spark, statuses, report_dir, now or dt.datetime.now())
    return statuses
