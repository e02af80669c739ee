"""Till, incident, taxi, profile and order-entry reports against their DuckDB SQL."""

from __future__ import annotations

import pytest

from emporia.plans import (
    incidents,
    incidents_sql,
    inventory,
    inventory_sql,
    profiling,
    taxi,
    taxi_sql,
    tills,
    tills_sql,
)
from tests.oracle import assert_same_rows, duck

CASES = [
    (tills.txn_metrics, tills_sql.TXN_METRICS),
    (tills.store_revenue_report, tills_sql.STORE_REVENUE),
    (tills.store_metrics_report, tills_sql.STORE_METRICS),
    (tills.category_revenue_report, tills_sql.CATEGORY_REVENUE),
    (tills.category_txn_filter, tills_sql.CATEGORY_TXN_FILTER),
    (tills.brand_benchmark_report, tills_sql.BRAND_BENCHMARK),
    (tills.store_vs_global_avg_report, tills_sql.STORE_VS_GLOBAL_AVG),
    (tills.region_sales_share_report, tills_sql.REGION_SALES_SHARE),
    (tills.txn_partitioned_write, tills_sql.TXN_PARTITIONED_WRITE),
    (incidents.incident_durations_report, incidents_sql.INCIDENT_DURATIONS),
    (incidents.regional_incidents_report, incidents_sql.REGIONAL_INCIDENTS),
    (incidents.incident_duration_rank, incidents_sql.INCIDENT_DURATION_RANK),
    (incidents.incident_state_lookup, incidents_sql.INCIDENT_STATE_LOOKUP),
    (incidents.incident_column_scan, incidents_sql.INCIDENT_COLUMN_SCAN),
    (incidents.incident_zstd_export, incidents_sql.INCIDENT_ZSTD_EXPORT),
    (taxi.fares_by_vendor_report, taxi_sql.FARES_BY_VENDOR),
    (taxi.trips_by_payment_type_report, taxi_sql.TRIPS_BY_PAYMENT_TYPE),
    (taxi.trips_by_pickup_hour_report, taxi_sql.TRIPS_BY_PICKUP_HOUR),
    (taxi.busy_trips_report, taxi_sql.BUSY_TRIPS),
    (taxi.above_mean_cohort_report, taxi_sql.ABOVE_MEAN_COHORT),
    (taxi.trip_fare_impute, taxi_sql.TRIP_FARE_IMPUTE),
    (taxi.top_fares_slice, taxi_sql.TOP_FARES_SLICE),
    (taxi.describe_basic_report, taxi_sql.DESCRIBE_BASIC),
    (taxi.describe_full_report, taxi_sql.DESCRIBE_FULL),
    (taxi.column_means_report, taxi_sql.COLUMN_MEANS),
    (taxi.column_max_report, taxi_sql.COLUMN_MAX),
    (taxi.trip_rebalance, taxi_sql.TRIP_REBALANCE),
    (profiling.table_shape_report, taxi_sql.TABLE_SHAPE),
    (profiling.text_column_profile, profiling.TEXT_COLUMN_PROFILE),
    (inventory.supplier_load, inventory_sql.SUPPLIER_LOAD),
    (inventory.product_load, inventory_sql.PRODUCT_LOAD),
    (inventory.warehouse_load, inventory_sql.WAREHOUSE_LOAD),
    (inventory.shopper_load, inventory_sql.SHOPPER_LOAD),
    (inventory.stock_load, inventory_sql.STOCK_LOAD),
    (inventory.order_line_pricing, inventory_sql.ORDER_LINE_PRICING),
    (inventory.inventory_status_report, inventory_sql.INVENTORY_STATUS),
    (inventory.top_selling_products_report, inventory_sql.TOP_SELLING_PRODUCTS),
    (inventory.customer_order_summary_report, inventory_sql.CUSTOMER_ORDER_SUMMARY),
    (inventory.current_stock_by_product, inventory_sql.CURRENT_STOCK_BY_PRODUCT),
    (inventory.stock_by_warehouse_report, inventory_sql.STOCK_BY_WAREHOUSE),
    (inventory.supplier_catalog_coverage_report, inventory_sql.SUPPLIER_CATALOG_COVERAGE),
    (tills.late_till_arrivals, tills_sql.LATE_TILL_ARRIVALS),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(query(spark, base), duck(base), sql)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_order_creation_totals(spark, request, folder):
    """Orders match the SQL totals; ids are unique and creation times shared."""
    base = request.getfixturevalue(folder)
    orders = inventory.order_creation(spark, base)
    assert_same_rows(
        orders.select("request_id", "customer_id", "order_status", "total_amount"),
        duck(base),
        inventory_sql.ORDER_TOTALS,
    )
    assert orders.select("order_id").distinct().count() == orders.count()
    assert orders.select("created_at").distinct().count() == 1


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_approx_quartiles_are_within_the_stated_rank_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duck(base)
    for row in profiling.approx_quantile_profile(spark, base).collect():
        table, column = row["column_name"].split(".")
        n, below, upto = con.execute(
            f"SELECT count({column}), count(*) FILTER (WHERE {column} < ?), count(*) FILTER (WHERE {column} <= ?) "
            f"FROM {table}",
            [row["value"], row["value"]],
        ).fetchone()
        target = row["quantile"] * n
        # the value's ranks (below + 1 .. upto) must reach into target ± 1% of n
        assert below + 1 <= target + 0.01 * n + 1 and upto >= target - 0.01 * n
