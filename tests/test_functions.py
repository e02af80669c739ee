"""Column expressions on small literal inputs, including odd text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emporia.functions import files, parsing, text


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_title_case_after_any_non_letter(spark):
    got = _one(spark, ["  o'ashby zoë-kell ", "KESTRA IREBY", "anaïs -søn", None], text.clean_person_name)
    assert got == ["O'Ashby Zoë-Kell", "Kestra Ireby", "Anaïs -Søn", None]


def test_strip_edge_whitespace(spark):
    got = _one(spark, [" \tCompact Rice\n", " Pro Drill ", "inner  space"], text.strip_whitespace)
    assert got == ["Compact Rice", "Pro Drill", "inner  space"]


def test_integer_text(spark):
    got = _one(spark, ["4", "-1", "2.0", "", "abc", "99999999999", None], parsing.int_from_text)
    assert got == [4, -1, None, None, None, None, None]


def test_decimal_text(spark):
    got = _one(spark, ["82.88", "-5.00", "0", "NaN", "n/a", "12,50", "", "1e3", " 1"], parsing.double_from_text)
    assert got == [82.88, -5.0, 0.0, None, None, None, None, None, None]


def test_iso_dates(spark):
    got = _one(spark, ["2022-6-5", "2021-01-01", "2023-02-30", "07/01/2024", "junk", " 2022-06-05", "2022-06-05 10:00"], parsing.iso_date)
    assert got == [dt.date(2022, 6, 5), dt.date(2021, 1, 1), None, None, None, None, None]


def test_iso_timestamps(spark):
    got = _one(
        spark,
        ["2022-11-10 08:10:00", "2022-11-10 08:10:00.123456789", "2022-14-01 10:00:00", "not recorded", ""],
        parsing.iso_timestamp,
    )
    assert got[0] == dt.datetime(2022, 11, 10, 8, 10)
    assert got[1] == dt.datetime(2022, 11, 10, 8, 10, 0, 123456)
    assert got[2:] == [None, None, None]


def test_minutes_truncate_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2022, 1, 1, 10, 0, 0), dt.datetime(2022, 1, 1, 10, 0, 59)),
         (dt.datetime(2022, 1, 1, 10, 0, 0), dt.datetime(2022, 1, 1, 9, 58, 59)),
         (dt.datetime(2022, 1, 1, 10, 0, 0), dt.datetime(2022, 1, 1, 11, 5, 0))],
        "s timestamp_ntz, e timestamp_ntz",
    )
    got = [r[0] for r in df.select(parsing.minutes_between(F.col("s"), F.col("e"))).collect()]
    assert got == [0, -1, 65]


def test_file_name_parts_and_content_type(spark):
    paths = ["csv/sales.CSV", "json copy/stores.json", "notes/.csv", "a/b.tar.gz", "README", "x.parquet", "n.txt"]
    suffixes = _one(spark, paths, files.last_suffix)
    assert suffixes == [".csv", ".json", "", ".gz", "", ".parquet", ".txt"]
    types = _one(spark, suffixes, files.content_type)
    assert types == [
        "text/csv", "application/json", "application/octet-stream", "application/octet-stream",
        "application/octet-stream", "application/octet-stream", "text/plain",
    ]


def test_archive_path(spark):
    df = spark.createDataFrame([("sales.CSV", dt.date(2024, 6, 30))], "f string, d date")
    (row,) = df.select(files.archive_path(F.col("f"), F.col("d"))).collect()
    assert row[0] == "analytics-data/2024/06/30/sales.CSV"


def test_timestamp_formats(spark):
    got = _one(spark, ["2024-01-05 10:00:00", "05/01/2024 10:00", "bad"],
               lambda c: parsing.timestamp_from_formats(c, ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm"]))
    assert got == [dt.datetime(2024, 1, 5, 10, 0), dt.datetime(2024, 1, 5, 10, 0), None]


def test_explicit_formats_do_not_depend_on_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    texts = ["2022-03-13 02:30:00", "2022-11-06 01:30:00", "13/03/2022 02:30", "1969-12-31 23:59:59", "nothing", None]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        parsed = parsing.timestamp_from_formats("t", ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm"])
        found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parsed.cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2022-03-13 02:30:00", "2022-11-06 01:30:00", "2022-03-13 02:30:00", "1969-12-31 23:59:59", None, None]
