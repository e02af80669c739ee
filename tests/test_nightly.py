"""The nightly run: same outputs as the single reports, and restarts that build only what is missing."""

from __future__ import annotations

import datetime as dt

import pytest

from emporia.ledger import Ledger, inputs_digest
from emporia.plans import inventory, nightly, sales

DATE = dt.date(2024, 6, 30)


def test_nightly_run_stops_goes_on_and_repeats(spark, small_dir, scratch, monkeypatch):
    summary = sales.STRICT_REPORTS["monthly_sales_summary"]

    def fail(_):
        raise OSError("disk full")

    monkeypatch.setitem(sales.STRICT_REPORTS, "monthly_sales_summary", fail)
    with pytest.raises(RuntimeError, match="monthly_sales_summary"):
        nightly.run_nightly(spark, small_dir, scratch, DATE)
    written = spark.read.parquet(f"{scratch}/_ledger").collect()
    assert [r["output"] for r in sorted(written, key=lambda r: r["finished_at"])] == ["final_sales_data", "customer_segments"]

    monkeypatch.setitem(sales.STRICT_REPORTS, "monthly_sales_summary", summary)
    rows = nightly.run_nightly(spark, small_dir, scratch, DATE).collect()
    entries = spark.read.parquet(f"{scratch}/_ledger").collect()
    assert {*written} < {*entries} and len(entries) == 18
    counts = {r["output_name"]: r["row_count"] for r in rows}
    for name, report in {
        "final_sales_data": sales.sales_enrich_strict, "customer_segments": sales.customer_segments_strict, "monthly_sales_summary": sales.monthly_sales_summary,
        "inventory_analysis": sales.product_movement_strict, "order_items": inventory.order_line_pricing, "inventory_status": inventory.inventory_status_report,
    }.items():
        assert counts[name] == report(spark, small_dir).count() == spark.read.parquet(f"{scratch}/archive/analytics-data/2024/06/30/{name}.parquet").count()
    assert len(counts) == 9 and counts["orders"] == spark.read.parquet(f"{small_dir}/order_requests.parquet").count()

    assert nightly.run_nightly(spark, small_dir, scratch, DATE).collect() == rows
    assert spark.read.parquet(f"{scratch}/_ledger").count() == 18


def test_only_outputs_of_changed_inputs_are_renewed(spark, scratch):
    for name in "ab":
        spark.range(3).write.parquet(f"{scratch}/in/{name}.parquet")
    ledger = Ledger(spark, f"{scratch}/job")

    def run() -> list[str]:
        return [ledger.finish(t, inputs_digest(spark, f"{scratch}/in", [t]), lambda t=t: spark.read.parquet(f"{scratch}/in/{t}.parquet"))["path"] for t in "ab"]

    first = run()
    assert run() == first
    spark.range(1).write.mode("append").parquet(f"{scratch}/in/b.parquet")
    second = run()
    assert second[0] == first[0] and second[1] != first[1]
    assert spark.read.parquet(second[1]).count() == 4
