"""Streaming till transactions: a deduplicated table and hourly revenue per store.

Resent copies of a transaction share its id. Both jobs drop them with
streaming ``dropDuplicates`` on the id and no watermark, so a copy arriving
days later is still dropped and no row is dropped for lateness; the price is
that the checkpoint keeps one key per transaction seen (use the RocksDB
state store provider for large volumes).

Hourly revenue is a streaming aggregate in update mode: each micro-batch
brings the new totals of the (store, hour) groups it touched, and they replace
the old ones in a table keyed by store and hour. So the table holds one row a
group, a late transaction updates its own hour, and a replayed batch writes
the same totals again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampNTZType

from emporia.sources.keyed import read_slices, table_state, upsert
from emporia.streaming.runner import read_batches, read_landed, run_until_caught_up, write_batch

TXN_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("product_id", LongType()),
        StructField("store_id", LongType()),
        StructField("quantity", LongType()),
        StructField("price", DoubleType()),
        StructField("txn_ts", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
    ]
)
HOURLY_KEY = ["store_id", "hour_start"]
HOURLY_COLUMNS = [*HOURLY_KEY, "txn_count", "revenue"]


def stream_dedup(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = 1
) -> None:
    """Append each new transaction once to ``table``; safe to rerun after a stop."""
    unique = read_landed(spark, landing, TXN_SCHEMA, files_per_batch).dropDuplicates(["transaction_id"])
    run_until_caught_up(unique, checkpoint, lambda df, bid: write_batch(df, table, bid))


def stream_hourly_revenue(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = 1
) -> None:
    """Maintain distinct transaction counts and revenue per (store, hour of ``txn_ts``)."""
    unique = read_landed(spark, landing, TXN_SCHEMA, files_per_batch).dropDuplicates(["transaction_id"])
    # Built from parts, so the session's time zone and its clock changes play no role.
    parts = [f("txn_ts") for f in (F.year, F.month, F.day, F.hour)]
    hourly = unique.groupBy("store_id", F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum(F.col("price") * F.col("quantity")).alias("revenue")
    )
    run_until_caught_up(hourly, checkpoint, lambda df, _: upsert(df.sparkSession, df, table, HOURLY_KEY, HOURLY_COLUMNS), output_mode="update")


def deduplicated_transactions(spark: SparkSession, table: str) -> DataFrame:
    return read_batches(spark, table)


def hourly_revenue_table(spark: SparkSession, table: str) -> DataFrame:
    """Transactions and revenue of each (store, hour), as of the last finished micro-batch."""
    state = table_state(spark, table)
    if state is None:
        return spark.createDataFrame([], "store_id long, hour_start timestamp_ntz, txn_count long, revenue double")
    return read_slices(spark, table, state)
