"""Monthly store totals that stay right as till transactions arrive, change and are cancelled.

A load compares the transactions of its batch with the versions seen before and
writes only the difference, summed by store and month. These partial sums add
up to the totals, so earlier transactions are never read again, except those
that the batch itself names. Amounts are exact decimals, so the order of loads
leaves no trace.

The transactions lie in slices by id. Their commit record also publishes the
load's partial sums: sums of a load that stopped half-way are ignored, and
written anew when its batch is loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.session import materialized
from emporia.sources.keyed import current_version, read_existing, read_slices, slice_of, table_state, upsert

COLUMNS = ["transaction_id", "version", "cancelled", "store_id", "month", "quantity", "price"]
TOTALS = "store_id long, month date, transactions long, units long, revenue double"
AMOUNT = "decimal(38,4)"


def _sums(rows: DataFrame, sign: int) -> DataFrame:
    """What each transaction that counts adds to its store and month, or takes away."""
    amount = (F.col("price").cast("decimal(18,4)") * F.col("quantity")).cast(AMOUNT)
    return rows.where(~F.col("cancelled")).select(
        "store_id", "month", F.lit(sign).cast("long").alias("transactions"), (F.col("quantity") * sign).cast("long").alias("units"),
        F.when(F.col("price").isNotNull(), sign).otherwise(0).cast("long").alias("priced"), (F.coalesce(amount, F.lit(0)) * sign).cast(AMOUNT).alias("revenue"))


def load_transactions(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Bring the totals under ``root`` up to date with a batch of transaction versions.

    ``batch`` has ``transaction_id``, ``version``, ``cancelled``, ``store_id``,
    ``txn_ts``, ``quantity`` and ``price``. Only the highest version of a
    transaction counts, whenever it arrives, and a cancelled one does not.
    Copies and batches that are loaded twice change nothing.
    """
    target = f"{root}/transactions"
    rows = batch.select(*[F.trunc("txn_ts", "month").alias(c) if c == "month" else c for c in COLUMNS])
    latest = rows.groupBy("transaction_id").agg(F.max_by(F.struct(*COLUMNS[1:]), "version").alias("last")).select("transaction_id", "last.*")
    state = table_state(spark, target)
    if state is None:
        known = spark.createDataFrame([], latest.schema)
    else:
        touched = [r[0] for r in latest.select(slice_of(["transaction_id"], state.slices, F.lit(""))).distinct().collect()]
        known = read_slices(spark, target, state, touched).join(latest.select("transaction_id"), "transaction_id", "left_semi")
    seen = known.select("transaction_id", F.col("version").alias("seen"))
    newer = materialized(latest.join(seen, "transaction_id", "left").where("seen is null or version > seen").drop("seen"), "newer")
    if newer.isEmpty():
        return
    replaced = known.join(newer.select("transaction_id"), "transaction_id", "left_semi")
    change = _sums(newer, 1).union(_sums(replaced, -1)).groupBy("store_id", "month").agg(*[F.sum(c).cast(t).alias(c) for c, t in (
        ("transactions", "long"), ("units", "long"), ("priced", "long"), ("revenue", AMOUNT))])
    change.write.mode("overwrite").parquet(f"{root}/sums/load={0 if state is None else state.version + 1}")
    upsert(spark, newer, target, ["transaction_id"], COLUMNS)


def store_totals(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, units and revenue per store and month that still has a transaction.

    Null prices are ignored; revenue is null where all prices are.
    """
    last, sums = current_version(spark, f"{root}/transactions"), read_existing(spark, f"{root}/sums")
    if last is None or sums is None:
        return spark.createDataFrame([], TOTALS)
    totals = sums.where(F.col("load") <= last).groupBy("store_id", "month").agg(*[F.sum(c).alias(c) for c in ("transactions", "units", "priced", "revenue")])
    return totals.where("transactions > 0").select("store_id", "month", "transactions", "units", F.when(F.col("priced") > 0, F.col("revenue").cast("double")).alias("revenue"))
