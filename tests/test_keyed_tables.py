"""Loads by key: only touched slices are rewritten, incomplete keys stay apart, and results equal one large merge."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from emporia.plans import inventory
from emporia.sources import keyed

SCHEMA = "warehouse_id bigint, warehouse_name string, location string"


def files_of(table) -> dict[int, set[str]]:
    rows = table.select("id", F.input_file_name().alias("file")).collect()
    return {r["id"]: r["file"] for r in rows}


def test_rows_without_a_key_are_all_kept_and_reloaded_without_copies(spark, scratch):
    batch = spark.createDataFrame([(1, "A", None), (None, "B", "L"), (None, "C", None), (None, "C", None)], SCHEMA)
    for _ in range(3):
        table = inventory.load_warehouses(spark, batch, f"{scratch}/warehouses")
        assert sorted(map(str, table.collect())) == sorted(map(str, batch.distinct().collect()))


def test_small_batch_rewrites_only_the_slice_of_its_keys(spark, scratch):
    rows = spark.range(1000).withColumn("name", F.lit("old"))
    before = files_of(keyed.upsert(spark, rows, scratch, ["id"], ["id", "name"], slice_rows=100))
    assert len(set(before.values())) == 10
    table = keyed.upsert(spark, spark.createDataFrame([(7, "new")], "id int, name string"), scratch, ["id"], ["id", "name"], slice_rows=100)
    after = files_of(table)
    assert {i for i in before if before[i] != after[i]} == {i for i in before if before[i] == before[7]}
    assert table.where("name = 'new'").select("id").collect() == [(7,)] and table.count() == 1000


def test_loads_one_by_one_equal_one_merge_also_while_the_table_grows(spark, scratch):
    chance, expected = random.Random(8), {}
    for load in range(5):
        batch = [(chance.randint(0, 60 * 3**load), f"{load}") for _ in range(20 * 2**load)]
        expected.update(batch)
        table = keyed.upsert(spark, spark.createDataFrame(batch, "id long, name string"), scratch, ["id"], ["id", "name"], slice_rows=10)
        assert {(r["id"], r["name"]) for r in table.collect()} == {*expected.items()} and table.count() == len(expected)
    state = keyed.table_state(spark, scratch)
    assert state.slices > 2 and state.rows == len(expected)


def test_empty_batches_and_emptied_slices(spark, scratch):
    nothing = spark.createDataFrame([], "id long, name string")
    assert keyed.upsert(spark, nothing, scratch, ["id"], ["id", "name"]).columns == ["id", "name"]
    assert keyed.upsert(spark, spark.range(1).withColumn("name", F.lit("a")), scratch, ["id"], ["id", "name"]).count() == 1
    assert keyed.upsert(spark, nothing, scratch, ["id"], ["id", "name"]).count() == 1


def test_product_deletes_can_empty_the_table(spark, scratch):
    products = spark.createDataFrame([(1, "P", None, 2.0, None, None, None)], "product_id long, product_name string, category string, unit_price double, supplier_id long, created_at timestamp_ntz, brand string")
    inventory.load_products(spark, products, scratch)
    changes = spark.createDataFrame([(1, 1, "delete", None), (2, 9, "update", 3.0)], "sequence long, product_id long, action string, unit_price double")
    assert inventory.apply_product_changes(spark, changes, scratch, "a").count() == 0
    assert spark.read.parquet(f"{scratch}_change_rejects").select("product_id").collect() == [(9,)]
    assert inventory.load_products(spark, products, scratch).count() == 1


def test_a_load_without_its_commit_record_is_not_seen(spark, scratch, monkeypatch):
    keyed.upsert(spark, spark.range(3), scratch, ["id"], ["id"])
    monkeypatch.setattr(keyed, "COMMITS", "_elsewhere")
    with pytest.raises(ValueError, match="committed"):
        keyed.upsert(spark, spark.range(9), scratch, ["id"], ["id"])
