"""Sales reports against their DuckDB SQL, on the small, medium and odd data folders."""

from __future__ import annotations

import pytest

from emporia.plans import sales, sales_sql
from tests.oracle import assert_same_rows, duck

CASES = [
    (sales.sales_typed_read, sales_sql.SALES_TYPED_READ),
    (sales.sales_row_dedup, sales_sql.SALES_ROW_DEDUP),
    (sales.sales_clean_strict, sales_sql.SALES_CLEAN_STRICT),
    (sales.sales_clean_repair, sales_sql.SALES_CLEAN_REPAIR),
    (sales.sales_quarantine, sales_sql.SALES_QUARANTINE),
    (sales.shopper_clean_strict, sales_sql.SHOPPER_CLEAN_STRICT),
    (sales.shopper_clean_repair, sales_sql.SHOPPER_CLEAN_REPAIR),
    (sales.catalog_clean_strict, sales_sql.CATALOG_CLEAN_STRICT),
    (sales.catalog_clean_repair, sales_sql.CATALOG_CLEAN_REPAIR),
    (sales.sales_features_strict, sales_sql.SALES_FEATURES_STRICT),
    (sales.sales_features_repair, sales_sql.SALES_FEATURES_REPAIR),
    (sales.sales_enrich_strict, sales_sql.SALES_ENRICH_STRICT),
    (sales.sales_enrich_repair, sales_sql.SALES_ENRICH_REPAIR),
    (sales.sales_kpis_strict, sales_sql.SALES_KPIS_STRICT),
    (sales.sales_kpis_repair, sales_sql.SALES_KPIS_REPAIR),
    (sales.top_category_report, sales_sql.TOP_CATEGORY),
    (sales.customer_segments_strict, sales_sql.CUSTOMER_SEGMENTS_STRICT),
    (sales.customer_segments_repair, sales_sql.CUSTOMER_SEGMENTS_REPAIR),
    (sales.monthly_sales_summary, sales_sql.MONTHLY_SALES_SUMMARY),
    (sales.monthly_growth_report, sales_sql.MONTHLY_GROWTH),
    (sales.top_products_report, sales_sql.TOP_PRODUCTS_BY_CATEGORY),
    (sales.product_movement_strict, sales_sql.PRODUCT_MOVEMENT_STRICT),
    (sales.product_movement_repair, sales_sql.PRODUCT_MOVEMENT_REPAIR),
    (sales.customer_monthly_spend_report, sales_sql.CUSTOMER_MONTHLY_SPEND),
    (sales.sales_etl_repair, sales_sql.SALES_ETL_REPAIR),
    (sales.customer_rfm_report, sales_sql.CUSTOMER_RFM),
    (sales.monthly_basket_size_report, sales_sql.MONTHLY_BASKET_SIZE),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(query(spark, base), duck(base), sql)
