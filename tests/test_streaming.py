"""Streaming jobs: repeats across batches, late arrivals, and a stop followed by a resume.

Rows are made up for the test and landed as small files in arrival order.
"""

from __future__ import annotations

import datetime as dt
from emporia.streaming.tills import (
    TXN_SCHEMA,
    deduplicated_transactions,
    hourly_revenue_table,
    stream_dedup,
    stream_hourly_revenue,
)

T0 = dt.datetime(2024, 1, 1, 9, 0)

SALES = [
    [(1, 1, 10, "2", "10.00", "10", "2024-01-01"), (1, 1, 11, "0", "5.00", None, "2024-01-01")],
    [(2, 2, 10, "1", "10.00", "", "2024-01-02"), (1, 1, 10, "2", "10.00", "10", "2024-01-01")],
    [(3, None, 12, "3", "n/a", "0", "junk"), (2, 2, 10, "1", "10.00", "", "2024-01-02"), (4, 3, 10, "1", "7.50", "5", "2023-12-31")],
]


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


TXNS = [
    [(1, 5, 1, 2, 10.0, T0, T0), (2, 5, 1, 1, None, T0, T0), (3, 6, 2, 1, 4.0, T0, T0)],
    [(1, 5, 1, 2, 10.0, T0, T0 + dt.timedelta(days=3)), (4, 6, 2, 3, 2.0, T0 + dt.timedelta(hours=1), T0)],
    [(5, 6, 2, 1, 1.0, T0 - dt.timedelta(days=2), T0 + dt.timedelta(days=4)), (1, 5, 1, 2, 10.0, T0, T0)],
]


def test_till_streams(spark, scratch):
    landing = f"{scratch}/landing"
    for i, batch in enumerate(TXNS[:2]):
        _land(spark, batch, TXN_SCHEMA, f"{landing}/chunk-{i:05d}")
    stream_dedup(spark, f"{landing}/chunk-*", f"{scratch}/dedup", f"{scratch}/ck1")
    stream_hourly_revenue(spark, f"{landing}/chunk-*", f"{scratch}/hourly", f"{scratch}/ck2")
    _land(spark, TXNS[2], TXN_SCHEMA, f"{landing}/chunk-00002")
    stream_dedup(spark, f"{landing}/chunk-*", f"{scratch}/dedup", f"{scratch}/ck1")
    stream_hourly_revenue(spark, f"{landing}/chunk-*", f"{scratch}/hourly", f"{scratch}/ck2")

    ids = sorted(r["transaction_id"] for r in deduplicated_transactions(spark, f"{scratch}/dedup").collect())
    assert ids == [1, 2, 3, 4, 5]
    hourly = {
        (r["store_id"], r["hour_start"]): (r["txn_count"], r["revenue"])
        for r in hourly_revenue_table(spark, f"{scratch}/hourly").collect()
    }
    assert hourly == {
        (1, T0): (2, 20.0),
        (2, T0): (1, 4.0),
        (2, T0 + dt.timedelta(hours=1)): (1, 6.0),
        (2, T0 - dt.timedelta(days=2)): (1, 1.0),
    }
    files = hourly_revenue_table(spark, f"{scratch}/hourly").inputFiles()
    assert spark.read.parquet(*files).count() == len(hourly)  # no older totals are left to read
    assert hourly_revenue_table(spark, f"{scratch}/none").isEmpty()
