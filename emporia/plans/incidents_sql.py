"""DuckDB SQL stating the incident reports, used by the tests to check the Spark jobs."""

_TS = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?') "
    "THEN TRY_CAST(left({c}, 26) AS TIMESTAMP) END"
)
_DURATION = (
    f"CAST(trunc((epoch_us({_TS.format(c='end_time')}) - epoch_us({_TS.format(c='start_time')})) / 60000000.0) AS BIGINT)"
)

INCIDENT_DURATIONS = f"""
WITH k AS (
  SELECT incident_id, severity, start_time, end_time, state, temperature_f, city, visibility_mi,
    {_DURATION} AS duration_mins
  FROM road_incidents WHERE state IN ('CA', 'TX', 'FL', 'NY') AND severity IS NOT NULL),
f AS (SELECT * REPLACE (coalesce(temperature_f, (SELECT avg(temperature_f) FROM k)) AS temperature_f) FROM k),
p AS (SELECT * FROM f WHERE duration_mins > 0)
SELECT p.*, avg(temperature_f) OVER (PARTITION BY state) AS state_avg_temp,
  CAST(dense_rank() OVER (PARTITION BY state ORDER BY duration_mins DESC) AS INTEGER) AS severity_rank_in_state,
  r.state_full_name
FROM p LEFT JOIN state_regions r ON p.state = r.state_abbr
"""

REGIONAL_INCIDENTS = """
WITH r AS (
  SELECT i.incident_id, i.severity, i.start_time, i.state AS state_abbr, i.temperature_f, i.city, i.visibility_mi,
    s.region, s.infrastructure_score
  FROM road_incidents i LEFT JOIN state_regions s ON i.state = s.state_abbr WHERE i.temperature_f IS NOT NULL),
k AS (SELECT * FROM r WHERE region IS NOT NULL)
SELECT *, avg(temperature_f) OVER (PARTITION BY region) AS regional_avg_temp,
  CASE WHEN severity IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY region, severity IS NULL
    ORDER BY severity DESC) AS INTEGER) END AS region_severity_rank
FROM k
"""

INCIDENT_DURATION_RANK = f"""
WITH d AS (SELECT incident_id, state, {_DURATION} AS duration_mins FROM road_incidents)
SELECT incident_id, state, duration_mins,
  CASE WHEN duration_mins IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY state, duration_mins IS NULL
    ORDER BY duration_mins DESC) AS INTEGER) END AS rank
FROM d
"""

INCIDENT_STATE_LOOKUP = """
SELECT i.incident_id, i.state, i.severity, s.state_full_name, s.region, s.infrastructure_score
FROM road_incidents i LEFT JOIN state_regions s ON i.state = s.state_abbr
"""

INCIDENT_COLUMN_SCAN = "SELECT incident_id, start_time, state, severity FROM road_incidents"

INCIDENT_ZSTD_EXPORT = "SELECT count(*) AS rows_written FROM road_incidents"
