"""Hand-worked sales cases for both profiles, on small rows built here.

The rows are made up for the test: one repeated line, a missing discount, a
missing quantity, junk price text, a negative quantity, an unknown customer
and product, and a junk date.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporia.plans import sales

LINES = [
    (1, 1, 10, "2", "100.0", "10", "2024-01-07"),
    (1, 1, 10, "2", "100.0", "10", "2024-01-07"),
    (1, 1, 11, "1", "50.0", "", "2024-01-07"),
    (2, 2, 10, None, "100.0", "0", "2024-03-01"),
    (3, 2, 11, "4", "abc", "0", "2024-03-02"),
    (4, 1, 10, "-1", "50.0", "0", "2024-03-03"),
    (5, 9, 99, "3", "200.0", "50", "junk"),
]
LINE_SCHEMA = (
    "order_id bigint, customer_id bigint, product_id bigint, quantity string, price string, discount string, "
    "order_date string, loaded_at timestamp_ntz"
)
CUSTOMERS = [
    (1, "ann o'neil", "ann@example.invalid", None, "CA", "2021-01-01"),
    (2, "bo li", "bo@example.invalid", "Austin", "TX", "2022-6-5"),
]
CUSTOMER_SCHEMA = (
    "customer_id bigint, customer_name string, email string, city string, state string, signup_date string"
)
PRODUCTS = [(10, " Drill ", "Tools", "B1", 10.0, 1), (11, "Tape", None, "B2", 2.0, 1)]
PRODUCT_SCHEMA = "product_id bigint, product_name string, category string, brand string, unit_price double, supplier_id bigint"


@pytest.fixture()
def frames(spark):
    loaded = dt.datetime(2024, 3, 5)
    lines = spark.createDataFrame([row + (loaded,) for row in LINES], LINE_SCHEMA)
    customers = spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA)
    products = spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA)
    return lines, customers, products


def _enriched(frames, profile):
    lines, customers, products = frames
    exact = profile == sales.STRICT
    feats = sales.sales_features(sales.clean_sales(lines, profile), profile, exact=exact)
    return sales.enrich_sales(
        feats, sales.clean_customers(customers, profile), sales.clean_products(products, profile), profile
    )


def test_strict_lines_and_kpis(frames):
    enriched = _enriched(frames, sales.STRICT)
    nets = sorted(float(r["net_sales"]) for r in enriched.collect())
    assert nets == [50.0, 180.0, 300.0]
    k = sales.sales_kpis(enriched, sales.STRICT).first()
    assert k["total_sales"] == 530.0
    assert k["total_orders"] == 3
    assert k["avg_order_value"] == pytest.approx(176.6666667)
    unknown = enriched.where(F.col("product_id") == 99).first()
    assert unknown["city"] is None and unknown["category"] is None


def test_strict_months_and_movement(frames):
    enriched = _enriched(frames, sales.STRICT)
    months = [(r[0], r[1], r[2]) for r in sales.monthly_summary(enriched).collect()]
    assert months == [(None, None, 300.0), (2024, 1, 230.0)]
    units = [(r["product_id"], r["units_sold"]) for r in sales.product_movement(enriched, sales.STRICT).collect()]
    assert units == [(99, 3), (10, 2), (11, 1)]


def test_repair_imputes_before_filtering(frames):
    lines, _, _ = frames
    clean = sales.clean_sales(lines, sales.REPAIR)
    by_order = {r["order_id"]: r for r in clean.collect()}
    assert by_order[2]["quantity"] == 2.0
    assert by_order[3]["price"] == 100.0
    assert 4 not in by_order


def test_repair_kpis_months_movement(frames):
    enriched = _enriched(frames, sales.REPAIR)
    nets = sorted(r["net_sales"] for r in enriched.collect())
    assert nets == pytest.approx([50.0, 180.0, 200.0, 300.0, 400.0])
    k = sales.sales_kpis(enriched, sales.REPAIR).first()
    assert (k["total_sales"], k["total_orders"], k["total_customers"]) == (1130.0, 4, 3)
    assert k["average_order_value"] == 226.0
    assert k["top_category"] == "General"
    growth = [(r[0], r[1], r[2], r[3]) for r in sales.monthly_growth(enriched).collect()]
    assert growth[0][:3] == (2024, 1, 230.0) and growth[0][3] is None
    assert growth[1][:3] == (2024, 3, 600.0) and growth[1][3] == pytest.approx(160.8695652)
    units = [(r["product_id"], r["units_sold"]) for r in sales.product_movement(enriched, sales.REPAIR).collect()]
    assert units == [(11, 5.0), (10, 4.0)]


def test_repair_dimensions(frames):
    _, customers, products = frames
    c = {r["customer_id"]: r for r in sales.clean_customers(customers, sales.REPAIR).collect()}
    assert c[1]["customer_name"] == "Ann O'Neil"
    assert c[1]["city"] == "Unknown"
    assert c[2]["signup_date"] == dt.datetime(2022, 6, 5)
    p = {r["product_id"]: r for r in sales.clean_products(products, sales.REPAIR).collect()}
    assert p[10]["product_name"] == "Drill"
    assert p[11]["category"] == "General"


def test_tier_bounds_belong_to_higher_tier(spark):
    rows = [(1, "a", 100000.0), (2, "b", 50000.0), (3, "c", 10000.0), (4, "d", 9999.99), (None, None, 5.0)]
    enriched = spark.createDataFrame(rows, "customer_id bigint, customer_name string, net_sales double").withColumn(
        "net_sales", F.col("net_sales").cast("decimal(18,2)")
    )
    seg = {r["customer_id"]: r["customer_segment"] for r in sales.segment_customers(enriched, sales.STRICT).collect()}
    assert seg == {1: "PLATINUM", 2: "GOLD", 3: "SILVER", 4: "REGULAR", None: "REGULAR"}
    rep = spark.createDataFrame([(1, 10000.0), (2, 5000.0), (3, 1000.0), (4, 999.0)], "customer_id bigint, net_sales double")
    seg = {r["customer_id"]: r["segment"] for r in sales.segment_customers(rep, sales.REPAIR).collect()}
    assert seg == {1: "Premium", 2: "Gold", 3: "Silver", 4: "Regular"}


def test_top_products_keeps_ties(spark):
    rows = [("c", "p1", 10.0), ("c", "p2", 9.0), ("c", "p3", 8.0), ("c", "p4", 8.0), ("c", "p5", 1.0)]
    enriched = spark.createDataFrame(rows, "category string, product_name string, net_sales double")
    top = {r["product_name"]: r["rank"] for r in sales.top_products_by_category(enriched).collect()}
    assert top == {"p1": 1, "p2": 2, "p3": 3, "p4": 3}


def test_quarantine_and_clean_cover_every_distinct_line(frames):
    lines, _, _ = frames
    clean = sales.clean_sales(lines, sales.STRICT).count()
    rejected = sales.quarantine_sales(lines)
    reasons = {r["order_id"]: r["reason"] for r in rejected.collect()}
    assert reasons == {2: "quantity", 3: "price", 4: "quantity"}
    assert clean + rejected.count() == lines.distinct().count()


def test_empty_sales_stop_the_repair_job(spark, tmp_path_factory, scratch):
    from emporia.sources.tables import table_path

    base = f"{scratch}/empty"
    spark.createDataFrame([], LINE_SCHEMA).write.parquet(table_path(base, "retail_lines"))
    spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA).write.parquet(table_path(base, "shoppers"))
    spark.createDataFrame([p + (dt.datetime(2020, 1, 1),) for p in PRODUCTS], PRODUCT_SCHEMA + ", created_at timestamp_ntz").write.parquet(
        table_path(base, "product_listings")
    )
    assert sales.run_sales_etl_repair(spark, base, f"{scratch}/out") is None
    paths = sales.run_sales_etl_strict(spark, base, f"{scratch}/strict")
    assert spark.read.parquet(paths["final_sales_data"]).count() == 0


@pytest.mark.parametrize("profile", [sales.STRICT, sales.REPAIR])
def test_lines_of_one_large_customer_are_joined_by_many_tasks(spark, frames, profile):
    _, customers, products = frames
    lines = spark.range(40_000).selectExpr(
        "id AS order_id", "IF(id % 20 = 0, id, 1) AS customer_id", "10 + id % 2 AS product_id", "'2' AS quantity",
        "'5.0' AS price", "'0' AS discount", "'2024-01-07' AS order_date")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        enriched = sales.enrich(lines.repartition(8), customers, products, profile)
        assert len(enriched.collect()) == 40_000
        assert "skew=true" in enriched._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
