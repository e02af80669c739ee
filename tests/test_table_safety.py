"""Loads and files that must not lose rows: missing markers, odd suffixes, edge spaces, line breaks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporia.functions import parsing
from emporia.plans import archive, inventory, sales
from emporia.sources.csv import csv_reader, read_csv_inferred, write_csv
from emporia.sources.files import filesystem

WAREHOUSE = "warehouse_id bigint, warehouse_name string, location string"


def test_later_load_keeps_earlier_rows_without_marker_files(spark, scratch):
    setting = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set(setting, "false")
    try:
        for i in (1, 2):
            table = inventory.load_warehouses(spark, spark.createDataFrame([(i, f"W{i}", "L")], WAREHOUSE), f"{scratch}/warehouses")
    finally:
        hadoop.unset(setting)
    assert sorted(r["warehouse_id"] for r in table.collect()) == [1, 2]


def test_table_without_commit_record_is_not_started_again(spark, scratch):
    spark.createDataFrame([(1, "W1", "L")], WAREHOUSE).write.parquet(f"{scratch}/warehouses/version=0")
    with pytest.raises(ValueError, match="committed"):
        inventory.load_warehouses(spark, spark.createDataFrame([(2, "W2", "L")], WAREHOUSE), f"{scratch}/warehouses")


def test_rejects_of_earlier_batches_stay(spark, scratch):
    schema = "supplier_id bigint, supplier_name string, contact_email string, city string, created_at timestamp_ntz"
    for i in (1, 2):
        inventory.load_suppliers(spark, spark.createDataFrame([(i, None, "a", "b", None), (i + 10, "S", "a", "b", None)], schema), f"{scratch}/suppliers")
    assert sorted(r["supplier_id"] for r in spark.read.parquet(f"{scratch}/suppliers_rejects").collect()) == [1, 2]


def test_every_csv_file_is_read_whatever_its_suffix(spark, scratch):
    frame = spark.createDataFrame([(1,)], "n int")
    frame.write.option("header", True).csv(f"{scratch}/in/a")
    frame.write.option("header", True).option("compression", "gzip").csv(f"{scratch}/in/b")
    assert read_csv_inferred(spark, f"{scratch}/in/*").count() == 2


def test_csv_keeps_edge_spaces_empty_text_and_line_breaks(spark, scratch):
    rows = [(1, " a "), (2, ""), (3, None), (4, "x\ny"), (5, 'say "hi", ')]
    write_csv(spark.createDataFrame(rows, "id int, t string"), f"{scratch}/csv")
    back = csv_reader(spark, multi_line=True).schema("id int, t string").csv(f"{scratch}/csv")
    assert sorted((r["id"], r["t"]) for r in back.collect()) == rows


def test_large_csv_tables_are_written_as_many_files(spark, scratch, monkeypatch):
    monkeypatch.setattr("emporia.sources.csv.ROWS_PER_FILE", 10)
    write_csv(spark.range(25).coalesce(1), f"{scratch}/csv")
    back = csv_reader(spark, multi_line=True).schema("id long").csv(f"{scratch}/csv")
    assert len(back.inputFiles()) == 3
    assert sorted(r["id"] for r in back.collect()) == list(range(25))


def test_text_with_a_trailing_line_break_is_no_number_or_date(spark):
    row = spark.createDataFrame([("12\n", "2022-01-02\n", "2022-01-02 10:00:00\n")], "n string, d string, t string").select(
        parsing.int_from_text("n"), parsing.double_from_text("n"), parsing.iso_date("d"), parsing.iso_timestamp("t")).first()
    assert tuple(row) == (None, None, None, None)


def test_barcode_in_the_price_column_does_not_stop_the_amounts(spark):
    lines = spark.createDataFrame([(2, 4006381333931.0, 10.0)], "quantity int, price double, discount double")
    assert float(sales.strict_line_amounts(lines).first()["gross_sales"]) == 8012762667862.0


def test_small_files_are_copied_by_several_tasks(spark, scratch):
    manifest = spark.createDataFrame([(f"f{i}.csv", f"f{i}.csv") for i in range(60)], "path string, file_name string")
    copies = archive.archive_files(manifest, scratch, f"{scratch}/out", dt.date(2024, 1, 2))
    assert copies.select(F.spark_partition_id()).distinct().count() > 1


def test_s3a_paths_have_a_file_system():
    assert filesystem("s3a://bucket/a/b?region=us-east-1")[1] == "bucket/a/b"
