"""Automatic flags for unusual sales days.

Two daily series are checked:

- ``pos_store_day``: till revenue per store and day, each transaction counted
  once (resent copies are dropped by transaction id);
- ``retail_day``: net sales of strictly cleaned sales lines per order date.

A day is flagged when its value lies ``threshold`` or more sample standard
deviations from the mean of its own series (the store's days, or all
retail days). Means and deviations are grouped aggregates joined back to the
days, so a store with many days is no harder than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.money import SUM_DECIMAL, exact_mean
from emporia.operators.grouped import with_group_value
from emporia.plans.sales import STRICT, clean_sales, strict_line_amounts
from emporia.sources.tables import read_table

THRESHOLD = 3.0

ANOMALY_COLUMNS = [
    "source", "entity_id", "day", "value", "baseline_mean", "baseline_std", "z_score", "is_anomaly",
]


def flag_series(days: DataFrame, source: str, threshold: float = THRESHOLD) -> DataFrame:
    """Z-score each ``(entity_id, day, value)`` against its entity's mean and sample deviation."""
    stats = with_group_value(
        days, ["entity_id"], F.struct(exact_mean(F.col("value")).alias("m"), F.stddev_samp("value").alias("s")), "_stats"
    )
    z = F.try_divide(F.col("value") - F.col("_stats.m"), F.col("_stats.s"))
    return stats.select(
        F.lit(source).alias("source"),
        "entity_id",
        "day",
        "value",
        F.col("_stats.m").alias("baseline_mean"),
        F.col("_stats.s").alias("baseline_std"),
        z.alias("z_score"),
        F.coalesce(F.abs(z) >= threshold, F.lit(False)).alias("is_anomaly"),
    )


def store_day_revenue(txns: DataFrame) -> DataFrame:
    once = txns.dropDuplicates(["transaction_id"])
    return once.groupBy(F.col("store_id").alias("entity_id"), F.to_date("txn_ts").alias("day")).agg(
        F.sum(F.col("price") * F.col("quantity")).alias("value")
    ).where(F.col("value").isNotNull())


def retail_day_sales(clean_lines: DataFrame) -> DataFrame:
    lines = strict_line_amounts(clean_lines).where(F.col("order_date").isNotNull())
    return lines.groupBy(F.lit(None).cast("bigint").alias("entity_id"), F.col("order_date").alias("day")).agg(
        F.sum(F.col("net_sales").cast(SUM_DECIMAL)).cast("double").alias("value")
    )


def sales_anomalies(txns: DataFrame, clean_lines: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every store day and retail day with its baseline, z-score and anomaly flag."""
    return flag_series(store_day_revenue(txns), "pos_store_day", threshold).unionByName(
        flag_series(retail_day_sales(clean_lines), "retail_day", threshold)
    )


def sales_anomaly_detection(spark: SparkSession, base: str) -> DataFrame:
    return sales_anomalies(
        read_table(spark, base, "pos_txns"), clean_sales(read_table(spark, base, "retail_lines"), STRICT)
    )
