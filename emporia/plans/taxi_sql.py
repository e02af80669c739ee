"""DuckDB SQL stating the taxi-trip and table profiles, used by the tests."""

_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?') "
    "THEN TRY_CAST(left({c}, 26) AS TIMESTAMP) END"
)

FARES_BY_VENDOR = "SELECT vendor_id, sum(fare_amount) AS sum_fare_amount FROM taxi_trips GROUP BY vendor_id"

TRIPS_BY_PAYMENT_TYPE = """
SELECT payment_type, count(*) AS trips, count(*) FILTER (WHERE fare_amount > 10) AS trips_fare_over_10
FROM taxi_trips GROUP BY payment_type
"""

TRIPS_BY_PICKUP_HOUR = f"""
SELECT CAST(hour({_TS.format(c='pickup_datetime')}) AS INTEGER) AS pickup_hour, count(*) AS count
FROM taxi_trips GROUP BY 1
"""

BUSY_TRIPS = "SELECT * FROM taxi_trips WHERE passenger_count > 2"

ABOVE_MEAN_COHORT = """
SELECT count(*) AS cohort_rows, avg(trip_distance) AS cohort_mean
FROM taxi_trips WHERE fare_amount > (SELECT avg(fare_amount) FROM taxi_trips)
"""

TRIP_FARE_IMPUTE = """
SELECT vendor_id, pickup_datetime,
  coalesce(CAST(passenger_count AS DOUBLE), (SELECT median(passenger_count) FROM taxi_trips)) AS passenger_count,
  trip_distance, coalesce(payment_type, 0) AS payment_type, fare_amount, tip_amount, total_amount
FROM taxi_trips
"""

TOP_FARES_SLICE = """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, vendor_id ASC NULLS FIRST, pickup_datetime ASC NULLS FIRST,
    passenger_count ASC NULLS FIRST, trip_distance ASC NULLS FIRST, payment_type ASC NULLS FIRST,
    fare_amount ASC NULLS FIRST, tip_amount ASC NULLS FIRST) AS INTEGER) AS position, *
FROM taxi_trips
ORDER BY position LIMIT 25
"""

_BASIC = (
    "SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    "CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM taxi_trips"
)
DESCRIBE_BASIC = "\nUNION ALL\n".join(
    _BASIC.format(c=c) for c in ("trip_distance", "fare_amount", "tip_amount", "total_amount")
)

_FULL = (
    "SELECT '{c}' AS column_name, count({c}) AS count, count(*) - count({c}) AS null_count, "
    "avg({c}) AS mean, stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, "
    "quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, "
    "CAST(max({c}) AS DOUBLE) AS max FROM taxi_trips"
)
DESCRIBE_FULL = "\nUNION ALL\n".join(
    _FULL.format(c=c)
    for c in (
        "vendor_id", "passenger_count", "trip_distance", "payment_type", "fare_amount", "tip_amount", "total_amount",
    )
)

COLUMN_MEANS = """
SELECT avg(vendor_id) AS vendor_id, CAST(NULL AS DOUBLE) AS pickup_datetime, avg(passenger_count) AS passenger_count,
  avg(trip_distance) AS trip_distance, avg(payment_type) AS payment_type, avg(fare_amount) AS fare_amount,
  avg(tip_amount) AS tip_amount, avg(total_amount) AS total_amount
FROM taxi_trips
"""

COLUMN_MAX = "SELECT max(trip_distance) AS max_trip_distance FROM taxi_trips"

TRIPS_CSV_TO_PARQUET = "SELECT * FROM taxi_trips"
TRIP_REBALANCE = "SELECT * FROM taxi_trips"

# Top-level column count of each landed domain table.
_COLUMNS = {
    "retail_lines": 8, "shoppers": 6, "product_listings": 7, "supply_firms": 5, "warehouses": 3,
    "stock_levels": 5, "order_requests": 4, "pos_txns": 7, "stores": 5, "state_regions": 4,
    "road_incidents": 8, "taxi_trips": 8,
}
TABLE_SHAPE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({n} AS INTEGER) AS column_count FROM {t}"
    for t, n in _COLUMNS.items()
)

JSON_SECTIONS_SPLIT = "SELECT state_abbr, state_full_name, region, infrastructure_score FROM state_regions"
