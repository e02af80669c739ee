"""Profiles that span several domain tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.profile import approx_quantiles, describe_text, table_shape
from emporia.sources.tables import read_table

# The landed domain tables, in the order they are reported.
DOMAIN_TABLES = (
    "retail_lines", "shoppers", "product_listings", "supply_firms", "warehouses", "stock_levels",
    "order_requests", "pos_txns", "stores", "state_regions", "road_incidents", "taxi_trips",
)

# Those whose text columns are profiled, with the columns they land with.
TEXT_COLUMNS = {
    "retail_lines": ("quantity", "price", "discount", "order_date"),
    "shoppers": ("customer_name", "email", "city", "state", "signup_date"),
    "product_listings": ("product_name", "category", "brand"),
    "supply_firms": ("supplier_name", "contact_email", "city"),
    "warehouses": ("warehouse_name", "location"),
    "stores": ("store_name", "city", "state", "region"),
    "state_regions": ("state_abbr", "state_full_name", "region"),
    "road_incidents": ("incident_id", "start_time", "end_time", "state", "city"),
    "taxi_trips": ("pickup_datetime",),
    "phone_usage": ("occupation",),
}

TEXT_COLUMN_PROFILE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT({c}) AS count, COUNT(*) - COUNT({c}) AS null_count, "
    f"COUNT(DISTINCT {c}) AS distinct_count, MIN({c}) AS min_value, MAX({c}) AS max_value FROM {table}"
    for table, columns in TEXT_COLUMNS.items() for c in columns
)


def table_shape_report(spark: SparkSession, base: str) -> DataFrame:
    """Row and column count of every domain table."""
    return table_shape(spark, {t: read_table(spark, base, t) for t in DOMAIN_TABLES})


def approx_quantile_profile(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of till prices and taxi fares, each within 1% of n in rank."""
    return approx_quantiles(
        [
            ("pos_txns.price", read_table(spark, base, "pos_txns"), "price"),
            ("taxi_trips.fare_amount", read_table(spark, base, "taxi_trips"), "fare_amount"),
        ],
        (0.25, 0.5, 0.75),
        0.01,
    )


def text_column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Filled, missing and distinct values and the first and last value of every landed text column."""
    profiles = [describe_text(read_table(spark, base, table)).select(F.lit(table).alias("table_name"), "*") for table in TEXT_COLUMNS]
    return reduce(DataFrame.unionByName, profiles)
