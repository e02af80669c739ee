"""Order entry on a hand-worked seed, plus reload and append behaviour of the table loads.

Suppliers, products, customers and requests here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emporia.plans import inventory
from emporia.sources import keyed

NOW = dt.datetime(2024, 6, 30, 12, 0)
PRODUCT_SCHEMA = (
    "product_id bigint, product_name string, category string, brand string, unit_price double, "
    "supplier_id bigint, created_at timestamp_ntz"
)
REQUEST_SCHEMA = "request_id bigint, customer_id bigint, items array<struct<product_id:bigint,quantity:bigint>>"


def _seed(spark):
    products = spark.createDataFrame(
        [(1, "Laptop", "Electronics", "B", 65000.0, 1, None), (2, "Phone", "Electronics", "B", 4500.0, 1, None)],
        PRODUCT_SCHEMA,
    )
    requests = spark.createDataFrame(
        [
            (10, 7, [(1, 1), (2, 2)]),
            (11, 8, [(3, 1), (2, None)]),
            (12, 9, []),
            (13, None, None),
            (14, 7, [(2, 1), (2, 1)]),
        ],
        REQUEST_SCHEMA,
    )
    return products, requests


def test_seed_order_totals(spark, scratch):
    products, requests = _seed(spark)
    table = inventory.load_products(spark, products, f"{scratch}/products", NOW)
    orders, items = inventory.create_orders(requests, table, NOW)
    totals = {r["request_id"]: r["total_amount"] for r in orders.collect()}
    assert totals == {10: 74000.0, 11: 0.0, 12: 0.0, 13: 0.0, 14: 9000.0}
    assert {r["order_status"] for r in orders.collect()} == {"PENDING"}
    lines = items.collect()
    assert sorted((r["request_id"], r["item_position"], r["product_id"]) for r in lines) == [
        (10, 0, 1), (10, 1, 2), (11, 1, 2), (14, 0, 2), (14, 1, 2),
    ]
    top = [(r["product_name"], r["units_sold"]) for r in inventory.top_selling_products(items, table).collect()]
    assert top == [("Phone", 4), ("Laptop", 1)]


def test_orders_and_lines_commit_together(spark, scratch):
    products, requests = _seed(spark)
    table = inventory.load_products(spark, products, f"{scratch}/products", NOW)
    orders, items = inventory.create_orders(requests, table, NOW)
    inventory.write_orders(orders, items, f"{scratch}/orders", "b1")
    inventory.write_orders(orders, items, f"{scratch}/orders", "b1")
    o, i = inventory.read_orders(spark, f"{scratch}/orders")
    assert o.count() == 5 and i.count() == 5
    joined = i.join(o, "order_id", "left_anti")
    assert joined.count() == 0


def test_a_retry_that_stops_half_way_leaves_the_batch_whole(spark, scratch):
    products, requests = _seed(spark)
    root = f"{scratch}/orders"
    inventory.write_orders(*inventory.create_orders(requests, products, NOW), root, "b1")
    before = [sorted(map(tuple, t.collect())) for t in inventory.read_orders(spark, root)]
    orders, items = inventory.create_orders(requests, products, NOW, first_order_id=100)
    items.write.parquet(f"{root}/order_items/batch_id=b1/attempt=stopped")
    assert [sorted(map(tuple, t.collect())) for t in inventory.read_orders(spark, root)] == before
    inventory.write_orders(orders, items, root, "b1")
    assert min(r["order_id"] for r in inventory.read_orders(spark, root)[0].collect()) == 100


def test_customer_summary_merges_namesakes(spark):
    orders = spark.createDataFrame([(1, 100.0), (2, 50.0), (3, 7.0), (None, 1.0)], "customer_id bigint, total_amount double")
    customers = spark.createDataFrame([(1, "Sam"), (2, "Sam"), (4, "Kim")], "customer_id bigint, customer_name string")
    got = {r["customer_name"]: r["total_spent"] for r in inventory.customer_order_summary(orders, customers).collect()}
    assert got == {"Sam": 150.0}


def test_upsert_reload_is_unchanged_and_rejects_are_kept(spark, scratch):
    rows = [(1, "A", "a@x.invalid", "C1", None), (2, None, None, None, None), (1, "A2", None, "C2", None)]
    batch = spark.createDataFrame(
        rows, "supplier_id bigint, supplier_name string, contact_email string, city string, created_at timestamp_ntz"
    ).withColumn("_row_order", F.monotonically_increasing_id())
    target = f"{scratch}/suppliers"
    first = sorted(tuple(r) for r in inventory.load_suppliers(spark, batch, target, NOW).collect())
    again = sorted(tuple(r) for r in inventory.load_suppliers(spark, batch, target, NOW).collect())
    assert first == again == [(1, "A2", None, "C2", NOW)]
    assert spark.read.parquet(f"{target}_rejects").count() == 1


def test_stock_append_and_current_stock(spark, scratch):
    stock = spark.createDataFrame(
        [
            (1, 5, 1, 10, dt.datetime(2024, 1, 1)),
            (2, 5, 1, 7, dt.datetime(2024, 2, 1)),
            (3, 5, 2, None, dt.datetime(2024, 1, 1)),
            (4, 5, 2, -2, dt.datetime(2024, 1, 1)),
            (5, 6, 1, None, dt.datetime(2024, 1, 1)),
        ],
        "inventory_id bigint, product_id bigint, warehouse_id bigint, stock_quantity bigint, updated_at timestamp_ntz",
    )
    target = f"{scratch}/inventory"
    inventory.load_stock(spark, stock, target)
    assert inventory.load_stock(spark, stock, target).count() == 10
    cur = {r["product_id"]: (r["warehouses"], r["stock_on_hand"]) for r in inventory.current_stock(stock).collect()}
    assert cur == {5: (2, 5), 6: (1, None)}


def test_order_lines_get_consecutive_keys(spark, scratch):
    products, requests = _seed(spark)
    table = inventory.load_products(spark, products, f"{scratch}/products", NOW)
    _, items = inventory.create_orders(requests, table, NOW, first_item_id=40)
    keyed = sorted((r["order_item_id"], r["order_id"], r["item_position"]) for r in items.collect())
    assert [k for k, _, _ in keyed] == [40, 41, 42, 43, 44]
    assert [(o, p) for _, o, p in keyed] == sorted((o, p) for _, o, p in keyed)


def test_upsert_skips_an_uncommitted_snapshot(spark, scratch):
    import os

    batch = spark.createDataFrame([(1, "W1", "L1")], "warehouse_id bigint, warehouse_name string, location string")
    target = f"{scratch}/warehouses"
    inventory.load_warehouses(spark, batch, target)
    os.makedirs(f"{target}/version=7".replace("file:", ""), exist_ok=True)  # as a crashed write would leave it
    assert keyed.current_version(spark, target) == 0
    again = inventory.load_warehouses(spark, batch, target)
    assert [tuple(r) for r in again.collect()] == [(1, "W1", "L1")]
    assert keyed.current_version(spark, target) == 1


def test_utilization_matches_a_direct_computation(spark):
    stock = spark.createDataFrame(
        [
            (1, 5, 1, 10, dt.datetime(2024, 1, 1)),
            (2, 5, 1, 30, dt.datetime(2024, 2, 1)),
            (3, 5, 2, 5, dt.datetime(2024, 1, 1)),
            (4, 6, 1, None, dt.datetime(2024, 1, 1)),
        ],
        "inventory_id bigint, product_id bigint, warehouse_id bigint, stock_quantity bigint, updated_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(5, 4, dt.date(2024, 1, 1)), (5, 6, dt.date(2024, 1, 10)), (7, 3, dt.date(2024, 1, 5)), (None, 9, dt.date(2024, 1, 2))],
        "product_id bigint, quantity int, order_date date",
    )
    got = {r["product_id"]: r for r in inventory.inventory_utilization(stock, lines).collect()}
    span = 10.0
    assert got[5]["stock_on_hand"] == 35 and got[5]["units_sold"] == 10
    assert got[5]["sell_through"] == 10 / 45
    assert got[5]["avg_daily_units"] == 10 / span
    assert got[5]["days_of_cover"] == 35 / (10 / span)
    assert got[6]["stock_on_hand"] is None and got[6]["units_sold"] == 0 and got[6]["days_of_cover"] is None
    assert got[7]["stock_on_hand"] is None and got[7]["units_sold"] == 3 and got[7]["sell_through"] == 1.0
    assert set(got) == {5, 6, 7}
