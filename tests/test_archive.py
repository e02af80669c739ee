"""The archive job on trees built here (file contents made up for the test)."""

from __future__ import annotations

import datetime as dt
import os

from emporia.plans.archive import list_files, run_archive


def _local(path: str) -> str:
    return "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path


def test_no_archivable_file_means_no_copy_and_no_report(spark, scratch):
    root = _local(f"{scratch}/tree")
    os.makedirs(f"{root}/logs")
    with open(f"{root}/logs/run.log", "w") as fh:
        fh.write("not archived\n")
    out = run_archive(spark, root, f"{scratch}/dest", f"{scratch}/status", dt.date(2024, 6, 30), f"{scratch}/reports")
    assert out.count() == 0
    assert not os.path.exists(_local(f"{scratch}/dest"))
    assert not os.path.exists(_local(f"{scratch}/reports"))


def test_report_is_one_named_file(spark, scratch):
    root = _local(f"{scratch}/tree")
    os.makedirs(f"{root}/a")
    for name in ("x.csv", "y.JSON"):
        with open(f"{root}/a/{name}", "w") as fh:
            fh.write("1\n")
    now = dt.datetime(2024, 6, 30, 8, 5, 9)
    out = run_archive(spark, root, f"{scratch}/dest", f"{scratch}/status", dt.date(2024, 6, 30), f"{scratch}/reports", now)
    assert sorted(r["status"] for r in out.collect()) == ["SUCCESS", "SUCCESS"]
    files = os.listdir(_local(f"{scratch}/reports"))
    assert files == ["upload_report_20240630_080509.txt"]
    with open(_local(f"{scratch}/reports/{files[0]}")) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "AZURE UPLOAD EXECUTION REPORT" and len(lines) == 5


def test_listing_equals_a_walk_of_the_tree(spark, scratch):
    root = _local(f"{scratch}/tree")
    for folder in ("", "flat", "a/b/c/d", "a/b 2", "_hidden/.x", "empty/none"):
        os.makedirs(f"{root}/{folder}", exist_ok=True)
        for i in range(0 if "empty" in folder else 30 if folder == "flat" else 2):
            with open(f"{root}/{folder}/f{i}.csv", "w") as fh:
                fh.write("x" * i)
    want = sorted((os.path.relpath(f"{d}/{f}", root), os.path.getsize(f"{d}/{f}")) for d, _, names in os.walk(root) for f in names)
    assert sorted(tuple(r) for r in list_files(spark, root).collect()) == want and len(want) == 38
