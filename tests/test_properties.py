"""Properties: results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from emporia.plans import incidents, inventory, sales, tills
from tests.oracle import _key, _norm


def _rows(df):
    return sorted(([_norm(v) for v in r] for r in df.collect()), key=_key)


@pytest.mark.parametrize("parts", [1, 7])
def test_sales_reports_ignore_partitioning(spark, odd_dir, parts):
    lines = spark.read.parquet(f"{odd_dir}/retail_lines.parquet")
    shoppers = sales.read_table(spark, odd_dir, "shoppers", with_row_order=True)
    listings = sales.read_table(spark, odd_dir, "product_listings", with_row_order=True)

    def run(ls):
        feats = sales.sales_features(sales.clean_sales(ls, sales.STRICT), sales.STRICT, exact=True)
        enriched = sales.enrich_sales(
            feats, sales.clean_customers(shoppers, sales.STRICT), sales.clean_products(listings, sales.STRICT)
        )
        return [
            sales.sales_kpis(enriched, sales.STRICT),
            sales.segment_customers(enriched, sales.STRICT),
            sales.top_products_by_category(enriched),
            sales.clean_sales(ls, sales.REPAIR),
        ]

    for a, b in zip(run(lines), run(lines.repartition(parts))):
        assert _rows(a) == _rows(b)


@pytest.mark.parametrize("parts", [1, 5])
def test_till_and_incident_reports_ignore_partitioning(spark, odd_dir, parts):
    txns = spark.read.parquet(f"{odd_dir}/pos_txns.parquet")
    incidents_df = spark.read.parquet(f"{odd_dir}/road_incidents.parquet")
    regions = spark.read.parquet(f"{odd_dir}/state_regions.parquet")
    stock = spark.read.parquet(f"{odd_dir}/stock_levels.parquet")
    for make in (
        lambda t, i, s: tills.transaction_metrics(t),
        lambda t, i, s: tills.late_arrivals(t),
        lambda t, i, s: incidents.incident_durations(i, regions),
        lambda t, i, s: incidents.duration_rank(i),
        lambda t, i, s: inventory.current_stock(s),
    ):
        a = make(txns, incidents_df, stock)
        b = make(txns.repartition(parts), incidents_df.repartition(parts), stock.repartition(parts))
        assert _rows(a) == _rows(b)
