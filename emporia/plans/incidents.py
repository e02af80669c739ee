"""Road incidents: durations, state and regional averages and ranks, lookups and a compressed export.

Incident times land as text; :func:`emporia.functions.parsing.iso_timestamp`
parses ``YYYY-MM-DD HH:MM:SS`` with optional fractional seconds and turns
anything else into NULL.

Scale notes: there are only a handful of states and regions, so a window
partitioned by state would run in a handful of tasks. Means per state or
region are grouped aggregates joined back; ranks are computed over the
distinct (state, duration) or (region, severity) values only and joined back.
The state lookup is small, so Spark broadcasts it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.money import exact_mean
from emporia.functions.parsing import iso_timestamp, minutes_between
from emporia.operators.grouped import with_dense_rank_desc, with_group_mean
from emporia.session import new_run_dir
from emporia.sources.csv import scan_csv_columns
from emporia.sources.parquet import write_parquet_zstd
from emporia.sources.tables import read_table

log = logging.getLogger(__name__)

# States kept by the incident duration job.
DURATION_STATES = ("CA", "TX", "FL", "NY")

INCIDENT_COLUMNS = [
    "incident_id", "severity", "start_time", "end_time", "state", "temperature_f", "city", "visibility_mi",
]


def duration_minutes(df: DataFrame) -> DataFrame:
    """Add ``duration_mins``: whole minutes from start to end, truncated toward zero; NULL if a time does not parse."""
    return df.withColumn(
        "duration_mins", minutes_between(iso_timestamp("start_time"), iso_timestamp("end_time")).cast("bigint")
    )


def incident_durations(
    incidents: DataFrame, state_lookup: DataFrame, states: Sequence[str] = DURATION_STATES
) -> DataFrame:
    """The incident duration job, step by step.

    Keep ``states`` with a known severity; add durations; fill a missing
    temperature with the mean of the rows kept so far; keep positive
    durations; add the state's mean temperature and the dense rank of the
    duration (longest first) within the state; attach the full state name.
    """
    kept = incidents.select(*INCIDENT_COLUMNS).where(
        F.col("state").isin(list(states)) & F.col("severity").isNotNull()
    )
    kept = duration_minutes(kept)
    fill = kept.select(exact_mean(F.col("temperature_f"))).scalar()
    kept = kept.withColumn("temperature_f", F.coalesce(F.col("temperature_f"), fill))
    kept = kept.where(F.col("duration_mins") > 0)
    kept = with_group_mean(kept, "temperature_f", ["state"], "state_avg_temp")
    kept = with_dense_rank_desc(kept, "duration_mins", ["state"], "severity_rank_in_state")
    names = state_lookup.select(F.col("state_abbr").alias("state"), "state_full_name")
    return kept.join(names, "state", "left").select(
        *INCIDENT_COLUMNS, "duration_mins", "state_avg_temp",
        F.col("severity_rank_in_state").cast("int").alias("severity_rank_in_state"), "state_full_name",
    )


def regional_incidents(incidents: DataFrame, regions: DataFrame) -> DataFrame:
    """Incidents with a known temperature in a mapped state, with region data, regional mean and severity rank.

    A NULL severity has a NULL rank and takes no rank.
    """
    rows = incidents.where(F.col("temperature_f").isNotNull()).select(
        "incident_id", "severity", "start_time", F.col("state").alias("state_abbr"), "temperature_f", "city",
        "visibility_mi",
    )
    lookup = regions.select("state_abbr", "region", "infrastructure_score")
    rows = rows.join(lookup, "state_abbr", "left").where(F.col("region").isNotNull())
    rows = with_group_mean(rows, "temperature_f", ["region"], "regional_avg_temp")
    rows = with_dense_rank_desc(rows, "severity", ["region"], "region_severity_rank")
    return rows.select(
        "incident_id", "severity", "start_time", "state_abbr", "temperature_f", "city", "visibility_mi", "region",
        "infrastructure_score", "regional_avg_temp", F.col("region_severity_rank").cast("int").alias("region_severity_rank"),
    )


def duration_rank(incidents: DataFrame) -> DataFrame:
    """Every incident with its duration and dense rank (longest first) within its state; NULL durations unranked."""
    rows = duration_minutes(incidents.select("incident_id", "state", "start_time", "end_time"))
    rows = with_dense_rank_desc(rows, "duration_mins", ["state"], "rank")
    return rows.select("incident_id", "state", "duration_mins", F.col("rank").cast("int").alias("rank"))


def state_lookup(incidents: DataFrame, regions: DataFrame) -> DataFrame:
    """Every incident with full state name, region and infrastructure score (NULL for unmapped states)."""
    lookup = regions.select(F.col("state_abbr").alias("state"), "state_full_name", "region", "infrastructure_score")
    return incidents.select("incident_id", "state", "severity").join(lookup, "state", "left").select(
        "incident_id", "state", "severity", "state_full_name", "region", "infrastructure_score"
    )


# Columns of the wide incident files that the scan keeps, with their names and types.
CSV_SCAN = {
    "ID": ("incident_id", "string"),
    "Severity": ("severity", "int"),
    "Start_Time": ("start_time", "string"),
    "State": ("state", "string"),
    "Temperature(F)": ("temperature_f", "double"),
    "City": ("city", "string"),
    "Visibility(mi)": ("visibility_mi", "double"),
}


def scan_incident_files(spark: SparkSession, folder: str) -> DataFrame:
    """A few columns of all headed incident CSV files in ``folder``, plain or gzip-compressed.

    Only these columns are parsed. Text stays as it is, unquoted empty cells
    are NULL, and numbers that do not parse are NULL.
    """
    rows = scan_csv_columns(spark, folder, list(CSV_SCAN))
    return rows.select(*[F.col(f"`{c}`").try_cast(t).alias(name) for c, (name, t) in CSV_SCAN.items()])


def column_scan(incidents: DataFrame) -> DataFrame:
    """Only the identifying columns; the Parquet scan reads just these."""
    return incidents.select("incident_id", "start_time", "state", "severity")


def run_incident_durations(spark: SparkSession, base: str, dst: str) -> tuple[str, int]:
    """Run the duration job and write it as zstd Parquet; returns the path and the rows written."""
    out = incident_durations(read_table(spark, base, "road_incidents"), read_table(spark, base, "state_regions"))
    return dst, write_parquet_zstd(out, dst)


# --------------------------------------------------------------------------- reports over a data folder


def incident_durations_report(spark: SparkSession, base: str) -> DataFrame:
    path, rows = run_incident_durations(spark, base, new_run_dir(spark, "incident_durations"))
    log.info("incident durations: %d rows written", rows)
    return spark.read.parquet(path)


def regional_incidents_report(spark: SparkSession, base: str) -> DataFrame:
    return regional_incidents(read_table(spark, base, "road_incidents"), read_table(spark, base, "state_regions"))


def incident_duration_rank(spark: SparkSession, base: str) -> DataFrame:
    return duration_rank(read_table(spark, base, "road_incidents"))


def incident_state_lookup(spark: SparkSession, base: str) -> DataFrame:
    return state_lookup(read_table(spark, base, "road_incidents"), read_table(spark, base, "state_regions"))


def incident_column_scan(spark: SparkSession, base: str) -> DataFrame:
    return column_scan(read_table(spark, base, "road_incidents"))


def incident_zstd_export(spark: SparkSession, base: str) -> DataFrame:
    """Write every incident as zstd Parquet; one row with the count observed during the write."""
    rows = write_parquet_zstd(read_table(spark, base, "road_incidents"), new_run_dir(spark, "incidents_zstd"))
    return spark.createDataFrame([(rows,)], "rows_written bigint")
