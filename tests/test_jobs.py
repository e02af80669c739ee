"""Whole jobs write outputs equal to the single reports over the same inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporia.plans import incidents, incidents_sql, inventory, sales, sales_sql
from tests.oracle import assert_same_rows, duck

ENRICH_STRICT_COLUMNS = [
    "order_id", "customer_id", "product_id", "quantity", "price", "discount", "order_date", "gross_sales",
    "discount_amount", "net_sales", "sales_year", "sales_month", "day_of_week", "customer_name", "city", "state",
    "product_name", "category",
]


def test_strict_job_outputs(spark, odd_dir, scratch):
    now = dt.datetime(2024, 6, 30, 12, 0, tzinfo=dt.timezone.utc)
    paths = sales.run_sales_etl_strict(spark, odd_dir, scratch, now=now)
    con = duck(odd_dir)
    final = spark.read.parquet(paths["final_sales_data"])
    assert final.select("pipeline_name").distinct().collect()[0][0] == "Retail_ETL_Analytics"
    assert final.select("processed_timestamp").distinct().count() == 1
    assert_same_rows(final.select(*ENRICH_STRICT_COLUMNS), con, sales_sql.SALES_ENRICH_STRICT)
    assert_same_rows(spark.read.parquet(paths["customer_segments"]), con, sales_sql.CUSTOMER_SEGMENTS_STRICT)
    assert_same_rows(spark.read.parquet(paths["monthly_sales_summary"]), con, sales_sql.MONTHLY_SALES_SUMMARY)
    assert_same_rows(spark.read.parquet(paths["inventory_analysis"]), con, sales_sql.PRODUCT_MOVEMENT_STRICT)
    assert_same_rows(spark.read.parquet(paths["top_products"]), con, sales_sql.TOP_PRODUCTS_BY_CATEGORY)


def test_strict_totals_add_up(spark, small_dir):
    enriched = sales.enriched_strict(spark, small_dir)
    total = sales.sales_kpis(enriched, sales.STRICT).first()["total_sales"]
    seg = sales.segment_customers(enriched, sales.STRICT).agg(F.sum("total_spending")).first()[0]
    months = sales.monthly_summary(enriched).agg(F.sum("monthly_sales")).first()[0]
    assert abs(seg - total) < 0.01 * enriched.count()
    assert abs(months - total) < 0.01 * 50
    assert enriched.count() == sales.sales_features_strict(spark, small_dir).count()


def test_repair_job_outputs(spark, odd_dir, scratch):
    paths = sales.run_sales_etl_repair(spark, odd_dir, scratch)
    con = duck(odd_dir)

    def read(path):
        return spark.read.option("header", True).option("inferSchema", True).csv(path)

    seg = read(paths["customer_segments"])
    assert seg.count() == con.execute(f"SELECT count(*) FROM ({sales_sql.CUSTOMER_SEGMENTS_REPAIR})").fetchone()[0]
    trends = read(paths["monthly_sales_trends"])
    assert trends.columns == ["year", "month", "net_sales", "growth_rate"]
    final = sales.sales_etl_repair(spark, odd_dir)
    assert_same_rows(final, con, sales_sql.SALES_ETL_REPAIR)


def test_incident_job_counts_rows_while_writing(spark, small_dir, scratch):
    path, rows = incidents.run_incident_durations(spark, small_dir, f"{scratch}/incidents")
    assert rows == spark.read.parquet(path).count()
    assert_same_rows(spark.read.parquet(path), duck(small_dir), incidents_sql.INCIDENT_DURATIONS)


def test_inventory_job_rerun_does_not_duplicate_master_rows(spark, small_dir, scratch):
    first = inventory.run_inventory_orders(spark, small_dir, scratch, batch_id="a")
    counts = {k: first[k].count() for k in ("suppliers", "products", "warehouses", "customers")}
    stock_rows = first["inventory"].count()
    orders = first["orders"].count()
    second = inventory.run_inventory_orders(spark, small_dir, scratch, batch_id="a")
    assert {k: second[k].count() for k in counts} == counts
    assert second["inventory"].count() == 2 * stock_rows
    assert second["orders"].count() == orders


def test_strict_job_fails_on_a_missing_source(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        sales.run_sales_etl_strict(spark, f"{scratch}/no-such-folder", f"{scratch}/out")


def test_repair_job_goes_on_after_a_stop(spark, small_dir, scratch, monkeypatch):
    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(sales, "monthly_growth", fail)
        with pytest.raises(RuntimeError, match="monthly_sales_trends"):
            sales.run_sales_etl_repair(spark, small_dir, scratch)
    with monkeypatch.context() as finished:  # neither the lines nor the segments are computed again
        finished.setattr(sales, "enrich", fail)
        finished.setattr(sales, "segment_customers", fail)
        resumed = sales.run_sales_etl_repair(spark, small_dir, scratch)
    whole = sales.run_sales_etl_repair(spark, small_dir, f"{scratch}-whole")
    assert [*resumed] == [*whole] and len(whole) == 4
    for name, path in whole.items():
        assert sorted(spark.read.text(path).collect()) == sorted(spark.read.text(resumed[name]).collect())
