"""Generic operators on small rows built here (made up for the test)."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from emporia.operators import (
    assign_consecutive_keys,
    coerce_numeric,
    filter_above_mean,
    group_count,
    group_sum,
    join_lookup,
    normalize_headers,
    one_row_per_key,
    project,
    with_dense_rank_desc,
    with_group_mean,
    grouped,
    rows,
)
from emporia.operators.rows import count_values
from emporia.plans.tills import category_revenue
from emporia.sources.csv import scan_csv_columns, write_csv


def test_project_and_headers(spark):
    df = spark.createDataFrame([(1, 70.0)], "`ID` int, `Temperature(F)` double")
    out = project(df, ["ID", "Temperature(F)"], {"Temperature(F)": "temperature_f"})
    assert out.columns == ["ID", "temperature_f"]
    assert normalize_headers(spark.createDataFrame([(1,)], "` Order_ID ` int"), strip=True).columns == ["order_id"]


def test_coerce_and_group(spark):
    df = spark.createDataFrame([("a", "1.5"), ("a", "NaN"), (None, "2"), ("b", "x")], "k string, v string")
    df = coerce_numeric(df, ["v"])
    sums = {r["k"]: r["s"] for r in group_sum(df, "k", "v", "s").collect()}
    assert sums == {"a": 1.5, None: 2.0, "b": None}
    counts = {r["k"]: r["count"] for r in group_count(df, "k", F.col("v").isNotNull()).collect()}
    assert counts == {"a": 1, None: 1}


def test_one_row_per_key_first_and_last(spark):
    df = spark.createDataFrame([(1, "x", 2), (1, "y", 1), (2, "z", 5)], "k int, v string, o int")
    first = {r["k"]: r["v"] for r in one_row_per_key(df, ["k"], "o").collect()}
    last = {r["k"]: r["v"] for r in one_row_per_key(df, ["k"], "o", keep="last").collect()}
    assert first == {1: "y", 2: "z"} and last == {1: "x", 2: "z"}


def test_group_values_on_rows(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0), ("b", None), ("b", 2.0), ("b", 2.0)], "g string, v double")
    means = {(r["g"], r["v"]): r["m"] for r in with_group_mean(df, "v", ["g"], "m").collect()}
    assert means[(None, 5.0)] == 5.0 and means[("a", 1.0)] == 2.0 and means[("b", None)] == 2.0
    ranks = {(r["g"], r["v"]): r["r"] for r in with_dense_rank_desc(df, "v", ["g"], "r").collect()}
    assert ranks[("a", 3.0)] == 1 and ranks[("a", 1.0)] == 2 and ranks[("b", None)] is None and ranks[("b", 2.0)] == 1
    above = filter_above_mean(df, "v").collect()
    assert sorted(r["v"] for r in above) == [3.0, 5.0]


def test_ranks_of_one_large_group_are_found_by_several_tasks(spark, monkeypatch):
    numbered = []

    def watched(*args):
        numbered.append(assign_consecutive_keys(*args))
        return numbered[-1]

    monkeypatch.setattr(grouped, "assign_consecutive_keys", watched)
    monkeypatch.setattr(grouped, "SORTED_BY_ONE_TASK", 5_000)
    df = spark.range(30_000).select(
        F.when(F.col("id") % 10 > 0, "large").when(F.col("id") % 20 > 0, "small").alias("g"),
        F.when(F.col("id") % 7 > 0, F.pmod(F.xxhash64("id"), F.lit(20_000)) / 8).alias("v"))
    window = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    expected = df.withColumn("r", F.when(F.col("v").isNotNull(), F.dense_rank().over(window)))
    ranked = with_dense_rank_desc(df, "v", ["g"], "r")
    assert ranked.exceptAll(expected).isEmpty() and ranked.count() == 30_000
    assert numbered[0].where("g = 'large'").select(F.spark_partition_id()).distinct().count() > 1


def test_count_values_leaves_out_nulls_and_joins(spark):
    df = spark.createDataFrame([(1, 5), (1, 6), (None, 7), (2, 5)], "a int, b int")
    joined = df.join(df.select("b", F.lit(1).alias("c")), "b", "left")
    assert joined.select(count_values(joined, "a")).first()[0] == 2
    assert df.where("a > 5").agg(F.count("b")).select(count_values(df.where("a > 5"), "a")).first()[0] == 0


def test_small_star_category_revenue(spark):
    fact = spark.createDataFrame([(1, 10, "A"), (2, 5, "A"), (1, 2, "B"), (3, 8, "B"), (2, 1, "A")], "product_id bigint, quantity bigint, store_id string")
    dim = spark.createDataFrame([(1, "Electronics", 100.0), (2, "Furniture", 450.0), (3, "Electronics", 50.0)], "product_id bigint, category string, unit_price double")
    got = {r["category"]: r["category_total"] for r in category_revenue(fact, dim).collect()}
    assert got == {"Electronics": 1600.0, "Furniture": 2700.0}
    assert join_lookup(fact, dim, "product_id").count() == 5


def test_scan_csv_columns(spark, scratch):
    df = spark.createDataFrame([("A-1", "x", 3), ("A-2", None, 1)], "ID string, City string, Severity int")
    write_csv(df, f"{scratch}/csv")
    got = scan_csv_columns(spark, f"{scratch}/csv", ["ID", "Severity"]).collect()
    assert sorted(tuple(r) for r in got) == [("A-1", "3"), ("A-2", "1")]


def test_trip_session_figures(spark, small_dir):
    from emporia.plans import taxi

    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    figs = {(r["section"], r["key"]): r["value"] for r in taxi.trip_session(trips).collect()}
    assert figs[("shape", "rows")] == trips.count()
    assert figs[("shape", "columns")] == 8
    assert figs[("busy_trips", "rows")] == trips.where("passenger_count > 2").count()
    assert figs[("max", "trip_distance")] == trips.agg(F.max("trip_distance")).first()[0]
    assert sum(v for (s, _), v in figs.items() if s == "payment_type") == trips.count()


def test_consecutive_keys_follow_the_order(spark):
    from emporia.operators import assign_consecutive_keys

    rows = [(i % 97, f"r{i}") for i in range(2000)] + [(5, "r5")]  # a repeated row as well
    df = spark.createDataFrame(rows, "g int, name string").repartition(9)
    keyed = assign_consecutive_keys(df, "k", ["g", "name"], start=101, partitions=6).collect()
    keys = sorted(r["k"] for r in keyed)
    assert keys == list(range(101, 101 + len(rows)))
    by_key = sorted(keyed, key=lambda r: r["k"])
    assert [(r["g"], r["name"]) for r in by_key] == sorted(rows)


def test_inferred_csv_types_and_missing_path(spark, scratch):
    from emporia.sources.csv import read_csv_inferred

    assert read_csv_inferred(spark, f"{scratch}/does-not-exist").count() == 0
    df = spark.createDataFrame(
        [("1", "2.0", "abc", "", "5"), ("2", "-3", "4.5", None, None)], "A string, B string, C string, D string, E string"
    )
    write_csv(df, f"{scratch}/typed")
    out = read_csv_inferred(spark, f"{scratch}/typed")
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [
        ("a", "bigint"), ("b", "double"), ("c", "string"), ("d", "string"), ("e", "bigint"),
    ]
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [(1, 2.0, "abc", "", 5), (2, -3.0, "4.5", None, None)]


def test_describe_quartile_methods(spark):
    from emporia.operators import describe_full

    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)] + [(None,)], "x double")
    lin = describe_full(df, ["x"]).first()
    near = describe_full(df, ["x"], interpolation="nearest").first()
    assert (lin["count"], lin["null_count"], lin["p25"], lin["p50"], lin["p75"]) == (4, 1, 1.75, 2.5, 3.25)
    assert {near["p25"], near["p50"], near["p75"]} <= {1.0, 2.0, 3.0, 4.0}


def test_copies_in_a_large_table_are_sought_in_small_shares(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 100)
    one_file = spark.range(0, 1000, 1, 1).select((F.col("id") % 600).alias("a"), F.when(F.col("id") % 2 == 0, "x").alias("b.c"))
    shares = [r["count"] for r in rows.spread_rows(one_file).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == 1000 and max(shares) < 250
    distinct = rows.dedup_rows(one_file).collect()
    assert sorted((r["a"], r["b.c"] or "") for r in distinct) == [(i, "" if i % 2 else "x") for i in range(600)]


def test_distinct_rows_of_a_large_table_stay_in_small_shares(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 100)
    lines = spark.range(0, 1200, 1, 1).select((F.col("id") % 600).alias("a"))
    held = [r["count"] for r in rows.dedup_rows(lines).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 600 and max(held) < 150
