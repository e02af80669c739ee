"""Taxi trips: the exploratory trip session and its single queries.

Every query is a filter, a grouped count or sum, or a one-pass profile, so
each runs as a scan with partial aggregation and one small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.money import exact_mean
from emporia.functions.parsing import iso_timestamp
from emporia.operators.impute import median_of
from emporia.operators.ordering import slice_rows
from emporia.operators.profile import column_max, column_means, describe_basic, describe_full
from emporia.operators.rows import filter_above
from emporia.sources.tables import read_table

TRIP_COLUMNS = [
    "vendor_id", "pickup_datetime", "passenger_count", "trip_distance", "payment_type", "fare_amount",
    "tip_amount", "total_amount",
]
MONEY_COLUMNS = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]
FARE_BOUND = 10
BUSY_PASSENGERS = 2
UNKNOWN_PAYMENT = 0


def fares_by_vendor(trips: DataFrame) -> DataFrame:
    return trips.groupBy("vendor_id").agg(F.sum("fare_amount").alias("sum_fare_amount"))


def trips_by_payment_type(trips: DataFrame, fare_bound: float = FARE_BOUND) -> DataFrame:
    """Trips per payment type (NULL its own row), overall and with ``fare_amount > fare_bound``."""
    return trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("fare_amount") > fare_bound).alias(f"trips_fare_over_{int(fare_bound)}"),
    )


def trips_by_pickup_hour(trips: DataFrame) -> DataFrame:
    """Trips per pickup hour (unparsed times form the NULL hour), ascending."""
    hour = F.hour(iso_timestamp("pickup_datetime")).cast("int").alias("pickup_hour")
    return trips.groupBy(hour).agg(F.count(F.lit(1)).alias("count")).orderBy(F.asc_nulls_first("pickup_hour"))


def busy_trips(trips: DataFrame, passengers: int = BUSY_PASSENGERS) -> DataFrame:
    return filter_above(trips, "passenger_count", passengers)


def above_mean_cohort(df: DataFrame, filter_column: str, measure: str) -> DataFrame:
    """Rows above the table-wide mean of ``filter_column``: their count and the mean of ``measure``."""
    threshold = df.select(exact_mean(F.col(filter_column))).scalar()
    cohort = df.where(F.col(filter_column) > threshold)
    return cohort.agg(F.count(F.lit(1)).alias("cohort_rows"), exact_mean(F.col(measure)).alias("cohort_mean"))


def impute_trips(trips: DataFrame) -> DataFrame:
    """Missing passenger counts take the exact median (as DOUBLE); missing payment types take 0."""
    med = median_of(trips, "passenger_count")
    return trips.select(
        "vendor_id",
        "pickup_datetime",
        F.coalesce(F.col("passenger_count").cast("double"), med).alias("passenger_count"),
        "trip_distance",
        F.coalesce(F.col("payment_type"), F.lit(UNKNOWN_PAYMENT).cast("bigint")).alias("payment_type"),
        "fare_amount",
        "tip_amount",
        "total_amount",
    )


def top_fares(trips: DataFrame, n: int = 25, offset: int = 0) -> DataFrame:
    """Trips at positions ``offset+1 .. offset+n`` by ``total_amount`` descending, then every column ascending."""
    order = [F.col("total_amount").desc()] + [
        F.col(c).asc_nulls_first() for c in TRIP_COLUMNS if c != "total_amount"
    ]
    return slice_rows(trips.select(*TRIP_COLUMNS), order, n, offset)


def trip_session(trips: DataFrame) -> DataFrame:
    """The exploratory session as one long table of ``(section, key, value)`` figures.

    Sections: ``shape`` (rows, columns), ``busy_trips`` (rows with more than
    two passengers), ``max`` (longest trip), ``describe_<stat>`` (count,
    mean, stddev, min, max of the money columns), ``payment_type`` and
    ``payment_type_fare_over_10`` (trips per type), ``vendor_fares`` (fare
    sums per vendor) and ``pickup_hour`` (trips per hour). All table-wide
    figures come from one aggregate pass; each grouping is one more pass,
    so the session scans the trips four times.
    """

    def fig(section: str, key, value):
        return F.struct(
            F.lit(section).alias("section"), key.cast("string").alias("key"), value.cast("double").alias("value")
        )

    stats = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("passenger_count") > BUSY_PASSENGERS).alias("busy"),
    ]
    for i, c in enumerate(MONEY_COLUMNS):
        x = F.col(c).cast("double")
        stats += [
            F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
        ]
    figures = [
        fig("shape", F.lit("rows"), F.col("rows")),
        fig("shape", F.lit("columns"), F.lit(len(trips.columns))),
        fig("busy_trips", F.lit("rows"), F.col("busy")),
        fig("max", F.lit("trip_distance"), F.col(f"hi{MONEY_COLUMNS.index('trip_distance')}")),
    ]
    for stat, prefix in (("count", "c"), ("mean", "m"), ("stddev", "s"), ("min", "lo"), ("max", "hi")):
        figures += [fig(f"describe_{stat}", F.lit(c), F.col(f"{prefix}{i}")) for i, c in enumerate(MONEY_COLUMNS)]
    table_wide = trips.agg(*stats).select(F.inline(F.array(*figures)))

    payments = trips_by_payment_type(trips).select(
        F.inline(
            F.array(
                fig("payment_type", F.col("payment_type"), F.col("trips")),
                fig("payment_type_fare_over_10", F.col("payment_type"), F.col("trips_fare_over_10")),
            )
        )
    )
    vendors = fares_by_vendor(trips).select(F.inline(F.array(fig("vendor_fares", F.col("vendor_id"), F.col("sum_fare_amount")))))
    hours = trips_by_pickup_hour(trips).select(F.inline(F.array(fig("pickup_hour", F.col("pickup_hour"), F.col("count")))))
    return table_wide.unionByName(payments).unionByName(vendors).unionByName(hours)


# --------------------------------------------------------------------------- reports over a data folder


def _trips(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "taxi_trips")


def fares_by_vendor_report(spark: SparkSession, base: str) -> DataFrame:
    return fares_by_vendor(_trips(spark, base))


def trips_by_payment_type_report(spark: SparkSession, base: str) -> DataFrame:
    return trips_by_payment_type(_trips(spark, base))


def trips_by_pickup_hour_report(spark: SparkSession, base: str) -> DataFrame:
    return trips_by_pickup_hour(_trips(spark, base))


def busy_trips_report(spark: SparkSession, base: str) -> DataFrame:
    return busy_trips(_trips(spark, base))


def above_mean_cohort_report(spark: SparkSession, base: str) -> DataFrame:
    return above_mean_cohort(_trips(spark, base), "fare_amount", "trip_distance")


def trip_fare_impute(spark: SparkSession, base: str) -> DataFrame:
    return impute_trips(_trips(spark, base))


def top_fares_slice(spark: SparkSession, base: str) -> DataFrame:
    return top_fares(_trips(spark, base), 25, 0)


def taxi_trip_session(spark: SparkSession, base: str) -> DataFrame:
    return trip_session(_trips(spark, base))


def describe_basic_report(spark: SparkSession, base: str) -> DataFrame:
    return describe_basic(_trips(spark, base), MONEY_COLUMNS)


def describe_full_report(spark: SparkSession, base: str) -> DataFrame:
    return describe_full(_trips(spark, base))


def column_means_report(spark: SparkSession, base: str) -> DataFrame:
    return column_means(_trips(spark, base))


def column_max_report(spark: SparkSession, base: str) -> DataFrame:
    return column_max(_trips(spark, base), "trip_distance", "max_trip_distance")


def trip_rebalance(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return _trips(spark, base).repartition(n)
