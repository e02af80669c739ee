"""Audit of the references between the landed tables: missing keys and keys that the other table lacks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.sources.tables import read_table

# Referring table -> (column, table referred to).
REFERENCES = {
    "product_listings": [("supplier_id", "supply_firms")],
    "stock_levels": [("product_id", "product_listings"), ("warehouse_id", "warehouses")],
    "order_requests": [("items.product_id", "product_listings"), ("customer_id", "shoppers")],
    "retail_lines": [("product_id", "product_listings"), ("customer_id", "shoppers")],
    "pos_txns": [("product_id", "product_listings"), ("store_id", "stores")],
    "road_incidents": [("state", "state_regions")],
    "stores": [("state", "state_regions")],
}
PARENT_KEYS = {
    "supply_firms": "supplier_id",
    "product_listings": "product_id",
    "warehouses": "warehouse_id",
    "shoppers": "customer_id",
    "stores": "store_id",
    "state_regions": "state_abbr",
}


def _keys(column: str) -> Column:
    """The keys of a row as an array of text: one, or one per element for a field within an array."""
    values = F.col(column) if "." in column else F.array(column)
    return F.coalesce(values.cast("array<string>"), F.array().cast("array<string>"))


def orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    """Rows, null keys, orphan rows and distinct orphan keys of every reference.

    Each table is read once for all of its references, and its keys are
    counted before they meet the parents' keys, so a key that a third of the
    rows hold is one row in the join. References of empty tables stay, with 0.
    """
    used = []
    for table, columns in REFERENCES.items():
        keys = F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("reference"), F.lit(parent).alias("parent_table"), _keys(c).alias("keys")) for c, parent in columns])
        used.append(read_table(spark, base, table).select(F.inline(keys)).select("reference", "parent_table", F.explode("keys").alias("key")))
    counts = reduce(DataFrame.unionAll, used).groupBy("reference", "parent_table", "key").agg(F.count(F.lit(1)).alias("n"))

    known = reduce(DataFrame.unionAll, [
        read_table(spark, base, t).select(F.lit(t).alias("parent_table"), F.col(k).cast("string").alias("key")) for t, k in PARENT_KEYS.items()])
    joined = counts.join(known.where("key is not null").distinct().withColumn("known", F.lit(True)), ["parent_table", "key"], "left")
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    found = joined.groupBy("reference").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("null_keys"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    )
    listed = spark.createDataFrame(
        [(f"{t}.{c}", parent) for t, columns in REFERENCES.items() for c, parent in columns], "reference string, parent_table string")
    figures = ["row_count", "null_keys", "orphan_rows", "orphan_keys"]
    return listed.join(found, "reference", "left").select("reference", "parent_table", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in figures])
