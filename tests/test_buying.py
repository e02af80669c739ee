"""Buying reports, reference audit, till cube and stock check: against SQL and on hand-worked rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from emporia.plans import inventory, tills


LINES = "order_id bigint, customer_id bigint, product_id bigint, order_date date"


def test_stock_at_the_moment_of_each_request(spark):
    def at(day: int, hour: int = 0) -> dt.datetime:
        return dt.datetime(2024, 1, day, hour)

    stock = spark.createDataFrame(
        [(1, 5, 1, 10, at(1)), (2, 5, 1, 4, at(3, 6)), (3, 5, 1, 6, at(3, 6)), (4, 5, 2, None, at(2)), (5, 5, 2, -1, at(3, 8)), (6, 5, 1, 50, at(9))],
        "inventory_id bigint, product_id bigint, warehouse_id bigint, stock_quantity bigint, updated_at timestamp_ntz")
    requests = spark.createDataFrame(
        [(1, [(5, 3), (5, 8), (None, 1)], at(2)), (2, [(5, 6)], at(3, 6)), (3, [(5, 6), (7, 1)], at(4)), (4, [(5, 0)], at(4)), (5, None, at(4)), (6, [(5, 1)], at(1) - dt.timedelta(1))],
        "request_id bigint, items array<struct<product_id:bigint,quantity:bigint>>, requested_at timestamp_ntz")
    found = sorted(tuple(r) for r in inventory.check_stock_at_request(requests, stock).collect())
    assert found == [(1, 5, 11, 10, False), (2, 5, 6, 6, True), (3, 5, 6, 5, False), (3, 7, 1, 0, False), (6, 5, 1, 0, False)]


def test_product_changes_in_sequence_and_again(spark, scratch):
    products = spark.createDataFrame(
        [(i, f"P{i}", "C", "B", 10.0, 1, None) for i in range(1, 5)],
        "product_id bigint, product_name string, category string, brand string, unit_price double, supplier_id bigint, created_at timestamp_ntz")
    inventory.load_products(spark, products, f"{scratch}/products", dt.datetime(2024, 1, 1))
    rows = [(3, 1, "update", 30.0), (1, 1, "update", 20.0), (2, 2, "delete", None), (4, 2, "update", 5.0), (5, 9, "delete", None), (6, 3, "update", None)]
    changes = spark.createDataFrame(rows, "sequence bigint, product_id bigint, action string, unit_price double")
    for _ in range(2):
        table = inventory.apply_product_changes(spark, changes, f"{scratch}/products", "b1")
        assert {r["product_id"]: r["unit_price"] for r in table.collect()} == {1: 30.0, 3: 10.0, 4: 10.0}
        assert sorted(r["sequence"] for r in spark.read.parquet(f"{scratch}/products_change_rejects").collect()) == [4, 5, 6]


def test_small_group_values_are_broadcast_below_a_tight_limit(spark, medium_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100kB")
    try:
        plan = tills.store_vs_global_avg_report(spark, medium_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
