"""Readers and writers on small files built here (contents made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from emporia.functions.parsing import blank_to_null
from emporia.plans.sales import SALES_SCHEMA
from emporia.sources.csv import read_csv_typed
from emporia.sources.json import read_json_sections
from emporia.sources.parquet import read_date_range, write_parquet_zstd, write_partitioned


def _local(path: str) -> str:
    return "/" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path


def test_typed_csv_turns_misfits_into_nulls(spark, scratch):
    folder = _local(f"{scratch}/csv")
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w") as fh:
        fh.write("order_id,customer_id,product_id,quantity,price,discount,order_date\n")
        fh.write('1,2,3,2.0,NaN,"12,5",2024-01-01\n')
        fh.write("x,2,3,4,9.99,10,junk\n")
    rows = read_csv_typed(spark, folder, SALES_SCHEMA).collect()
    assert [tuple(r) for r in rows] == [
        (1, 2, 3, None, None, None, "2024-01-01"),
        (None, 2, 3, 4, 9.99, 10.0, "junk"),
    ]


def test_json_sections_split_with_omitted_fields(spark, scratch):
    path = _local(f"{scratch}/doc.json")
    os.makedirs(os.path.dirname(path))
    doc = {
        "statewise": [{"state_abbr": "CA", "region": "West"}, {"state_abbr": "TX", "state_full_name": "Texas"}],
        "stores": [{"store_id": 1, "city": "A"}],
    }
    with open(path, "w") as fh:
        json.dump(doc, fh, indent=2)
    tables = read_json_sections(
        spark, path, ["statewise", "stores"], {"statewise": ["state_abbr", "state_full_name", "region"]}
    )
    assert sorted(tuple(r) for r in tables["statewise"].collect()) == [("CA", None, "West"), ("TX", "Texas", None)]
    assert tables["stores"].count() == 1


def test_zstd_write_counts_rows_while_writing(spark, scratch):
    df = spark.range(1234).withColumn("v", F.col("id") * 2)
    assert write_parquet_zstd(df, f"{scratch}/z") == 1234
    files = [f for f in os.listdir(_local(f"{scratch}/z")) if f.endswith(".parquet")]
    assert files and all(".zstd." in f for f in files)


def test_partitioned_write_and_pruned_read(spark, scratch):
    rows = [(i, dt.date(2024, 1, 1) + dt.timedelta(days=i % 45)) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, d date")
    write_partitioned(df, f"{scratch}/p", ["d"], spread_by=["id"])
    folders = sorted(os.listdir(_local(f"{scratch}/p")))
    assert "d=2024-01-01" in folders and len([f for f in folders if f.startswith("d=")]) == 45
    january = read_date_range(spark, f"{scratch}/p", "d", "2024-01-01", "2024-01-31")
    assert january.count() == sum(1 for _, d in rows if d.month == 1)


def test_blank_to_null(spark):
    df = spark.createDataFrame([("",), (" ",), (None,)], "x string")
    assert [r[0] for r in df.select(blank_to_null(F.col("x"))).collect()] == [None, " ", None]
