"""Store till transactions: metrics, store and category revenue, and a star-model benchmark.

Till rows arrive with resent copies; these reports count every row as it
landed unless they say otherwise (the streaming jobs in
:mod:`emporia.streaming.tills` count a transaction once). Product attributes
come from the loaded product table (one listing per id).

Scale notes: group values joined back to rows (per-product volume, per-store
and per-brand means) are grouped aggregates plus a join, never a window over
a few huge partitions. All joins are left to Spark, which broadcasts a side
only when its size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions.money import exact_mean
from emporia.operators.grouped import with_group_mean, with_group_sum, with_table_value
from emporia.plans.inventory import loaded_products
from emporia.session import new_run_dir
from emporia.sources.parquet import write_partitioned
from emporia.sources.tables import read_table

TAX_RATE = 0.05
PRICE_BOUND = 100
DEFAULT_CATEGORY = "Electronics"

TXN_COLUMNS = ["transaction_id", "product_id", "store_id", "quantity", "price", "txn_ts", "received_at"]


def transaction_metrics(txns: DataFrame, tax_rate: float = TAX_RATE) -> DataFrame:
    """``revenue`` = price × quantity, ``tax`` = price × rate (per unit), ``total_prod_vol`` = product's total quantity."""
    rows = txns.select(
        "transaction_id",
        "product_id",
        "store_id",
        "quantity",
        "price",
        (F.col("price") * F.col("quantity")).alias("revenue"),
        (F.col("price") * F.lit(tax_rate)).alias("tax"),
    )
    return with_group_sum(rows, "quantity", ["product_id"], "total_prod_vol").select(
        "transaction_id", "product_id", "store_id", "quantity", "price", "revenue", "tax",
        F.col("total_prod_vol").cast("bigint").alias("total_prod_vol"),
    )


def store_revenue(txns: DataFrame) -> DataFrame:
    """Sum of price alone per store (NULL prices ignored)."""
    return txns.groupBy("store_id").agg(F.sum("price").alias("total_store_revenue"))


def store_metrics(txns: DataFrame, price_bound: float = PRICE_BOUND) -> DataFrame:
    """Per store: items sold, items sold above ``price_bound`` (0 if none), mean price × quantity."""
    return txns.groupBy("store_id").agg(
        F.sum("quantity").alias("total_items"),
        F.coalesce(F.sum(F.when(F.col("price") > price_bound, F.col("quantity"))), F.lit(0))
        .cast("bigint")
        .alias("bulk_expensive_items"),
        exact_mean(F.col("price") * F.col("quantity")).alias("avg_transaction_value"),
    )


def category_revenue(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Quantity × listed unit price summed per category; unmatched rows share the NULL category (0 if nothing)."""
    priced = txns.select("product_id", "quantity").join(
        products.select("product_id", "category", "unit_price"), "product_id", "left"
    )
    return priced.groupBy("category").agg(
        F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0.0)).alias("category_total")
    )


def transactions_in_category(txns: DataFrame, products: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Transactions of products in ``category`` (exact), with the product's category and brand.

    The category predicate is on the product side, so only matching products are joined.
    """
    prod = products.where(F.col("category") == category).select("product_id", "category", "brand")
    return txns.select(*TXN_COLUMNS).join(prod, "product_id", "inner").select(*TXN_COLUMNS, "category", "brand")


def brand_benchmark(
    txns: DataFrame, products: DataFrame, stores: DataFrame, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Each sale in ``category`` with its store city and its brand's mean sale.

    Facts are transactions (``order_id`` = transaction id, ``amount`` =
    price × quantity) left-joined to products and stores; the category filter
    then drops unknown products, while unknown stores stay with a NULL city.
    The brand mean is over the kept rows (NULL brand is its own group).
    """
    facts = txns.select(
        F.col("transaction_id").alias("order_id"),
        "product_id",
        "store_id",
        (F.col("price") * F.col("quantity")).alias("amount"),
    )
    star = facts.join(products.select("product_id", "category", "brand"), "product_id", "left").join(
        stores.select("store_id", "city"), "store_id", "left"
    )
    kept = star.where(F.col("category") == category)
    return with_group_mean(kept, "amount", ["brand"], "brand_avg_sale").select(
        "order_id", "city", "brand", "amount", "brand_avg_sale"
    )


def store_vs_global_avg(txns: DataFrame) -> DataFrame:
    """For every row: the table-wide mean price and the mean price of its store."""
    rows = txns.select("store_id", "price")
    rows = with_table_value(rows, exact_mean(F.col("price")), "global_avg")
    return with_group_mean(rows, "price", ["store_id"], "store_avg").select("store_id", "global_avg", "store_avg")


def region_sales_share(txns: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue per store region (unknown stores form the NULL region) and each region's share of the total.

    The share divides by a sum over the grouped result, which has one row per region.
    """
    revenue = txns.select("store_id", (F.col("price") * F.col("quantity")).alias("revenue")).join(
        stores.select("store_id", "region"), "store_id", "left"
    )
    per = revenue.groupBy("region").agg(F.sum("revenue").alias("regional_total"))
    total = F.sum("regional_total").over(Window.partitionBy())
    return per.select("region", "regional_total", F.try_divide(F.col("regional_total"), total).alias("share"))


CUBE_COLUMNS = ["region", "category", "month"]


def sales_cube(txns: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Transactions, units and revenue for every subset of region, category and month.

    Resent copies of a transaction count once. ``grouped_by`` names the
    columns of the subset, or is 'total', which tells a subtotal from the
    group of sales without a region or category. Sales are summed per store,
    product and month first, so only these sums are joined and expanded into
    the eight subsets.
    """
    once = txns.dropDuplicates(["transaction_id"])
    sums = once.groupBy("store_id", "product_id", F.trunc(F.to_date("txn_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
    )
    named = sums.join(stores.select("store_id", "region"), "store_id", "left").join(
        products.select("product_id", "category"), "product_id", "left"
    )
    subset = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE_COLUMNS])
    cube = named.cube(*CUBE_COLUMNS).agg(
        subset.alias("subset"),
        F.sum("transactions").alias("transactions"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    grouped_by = F.when(F.col("subset") == "", "total").otherwise(F.col("subset"))
    return cube.select(grouped_by.alias("grouped_by"), *CUBE_COLUMNS, "transactions", "units", "revenue")


LATE_AFTER_MINUTES = 60


def late_arrivals(txns: DataFrame, late_after_minutes: int = LATE_AFTER_MINUTES) -> DataFrame:
    """Per store: distinct transactions, how many arrived more than ``late_after_minutes`` after
    their till time, the late share, and the longest delay in whole minutes.

    Each transaction counts once (its copies are identical); this is the
    figure to size a streaming watermark or a reprocessing window by.
    """
    once = txns.dropDuplicates(["transaction_id"])
    delay = F.timestamp_diff("MINUTE", F.col("txn_ts"), F.col("received_at"))
    per = once.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(delay > late_after_minutes).alias("late"),
        F.max(delay).alias("max_delay_minutes"),
    )
    return per.select(
        "store_id", "transactions", "late", (F.col("late") / F.col("transactions")).alias("late_share"),
        "max_delay_minutes",
    )


def with_txn_date(txns: DataFrame) -> DataFrame:
    return txns.select(*TXN_COLUMNS, F.to_date("txn_ts").alias("txn_date"))


def write_by_txn_date(txns: DataFrame, path: str) -> None:
    """Write transactions partitioned into ``txn_date=YYYY-MM-DD`` folders, replacing the dataset."""
    write_partitioned(with_txn_date(txns), path, ["txn_date"], spread_by=["transaction_id"])


# --------------------------------------------------------------------------- reports over a data folder


def _txns(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pos_txns")


def txn_metrics(spark: SparkSession, base: str) -> DataFrame:
    return transaction_metrics(_txns(spark, base))


def store_revenue_report(spark: SparkSession, base: str) -> DataFrame:
    return store_revenue(_txns(spark, base))


def store_metrics_report(spark: SparkSession, base: str) -> DataFrame:
    return store_metrics(_txns(spark, base))


def category_revenue_report(spark: SparkSession, base: str) -> DataFrame:
    return category_revenue(_txns(spark, base), loaded_products(spark, base))


def category_txn_filter(spark: SparkSession, base: str) -> DataFrame:
    return transactions_in_category(_txns(spark, base), loaded_products(spark, base))


def brand_benchmark_report(spark: SparkSession, base: str) -> DataFrame:
    return brand_benchmark(_txns(spark, base), loaded_products(spark, base), read_table(spark, base, "stores"))


def store_vs_global_avg_report(spark: SparkSession, base: str) -> DataFrame:
    return store_vs_global_avg(_txns(spark, base))


def region_sales_share_report(spark: SparkSession, base: str) -> DataFrame:
    return region_sales_share(_txns(spark, base), read_table(spark, base, "stores"))


def late_till_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return late_arrivals(_txns(spark, base))


def till_sales_cube(spark: SparkSession, base: str) -> DataFrame:
    return sales_cube(_txns(spark, base), read_table(spark, base, "stores"), loaded_products(spark, base))


def txn_partitioned_write(spark: SparkSession, base: str) -> DataFrame:
    """Write the transactions by date into a new folder and return the dataset read back."""
    path = new_run_dir(spark, "txn_by_date")
    write_by_txn_date(_txns(spark, base), path)
    return spark.read.parquet(path).select(*TXN_COLUMNS, "txn_date")
