"""Plan checks: pruning and pushdown reach the scan, partition filters prune folders, no Python UDFs."""

from __future__ import annotations

import contextlib
import io

from emporia.plans import incidents, sales, taxi, tills
from emporia.sources.parquet import read_date_range


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_column_scan_reads_only_selected_columns(spark, small_dir):
    plan = plan_of(incidents.incident_column_scan(spark, small_dir))
    assert "ReadSchema: struct<incident_id:string,start_time:string,state:string,severity:int>" in plan


def test_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(taxi.busy_trips_report(spark, small_dir))
    assert "PushedFilters: [IsNotNull(passenger_count), GreaterThan(passenger_count,2)]" in plan


def test_partition_filters_prune_dates(spark, small_dir, scratch):
    tills.write_by_txn_date(tills._txns(spark, small_dir), scratch)
    plan = plan_of(read_date_range(spark, scratch, "txn_date", "2024-01-01", "2024-01-31"))
    assert "PartitionFilters: [isnotnull(txn_date" in plan


def test_top_fares_is_a_top_k(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(taxi.top_fares_slice(spark, small_dir))


def test_no_python_in_sales_plans(spark, small_dir):
    for q in (sales.sales_enrich_strict, sales.sales_kpis_repair, sales.shopper_clean_repair, sales.top_products_report):
        plan = plan_of(q(spark, small_dir))
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_state_means_are_not_windows_over_rows(spark, small_dir):
    plan = plan_of(incidents.incident_durations_report(spark, small_dir).select("*"))
    raw = plan_of(
        incidents.incident_durations(
            spark.read.parquet(f"{small_dir}/road_incidents.parquet"),
            spark.read.parquet(f"{small_dir}/state_regions.parquet"),
        )
    )
    assert "Scan parquet" in plan
    assert raw.count("Window ") <= 1


def test_rebalance_gives_exactly_n_partitions(spark, small_dir):
    df = taxi.trip_rebalance(spark, small_dir)
    assert df.rdd.getNumPartitions() == 10
    sizes = df.rdd.glom().map(len).collect()
    assert len(sizes) == 10 and sum(sizes) == spark.read.parquet(f"{small_dir}/taxi_trips.parquet").count()
    assert max(sizes) - min(sizes) <= 1
