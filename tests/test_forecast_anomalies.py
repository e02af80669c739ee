"""Forecast and anomaly flags against brute-force numpy and pandas versions on rows built here.

The sales rows are made up for the test, with gaps between months, a NULL
product, a NULL date and one extreme day.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from emporia.plans.anomalies import flag_series
from emporia.plans.forecast import demand_forecast, demand_forecast_report

ROWS = [
    (1, dt.date(2023, 1, 5), 10),
    (1, dt.date(2023, 1, 20), 2),
    (1, dt.date(2023, 3, 1), 15),
    (1, dt.date(2023, 6, 9), 30),
    (2, dt.date(2023, 5, 2), 4),
    (2, dt.date(2023, 6, 3), 1),
    (3, dt.date(2023, 6, 30), 8),
    (None, dt.date(2023, 2, 1), 100),
    (1, None, 100),
]


def _brute_forecast(rows, horizon=3):
    df = pd.DataFrame([r for r in rows if r[0] is not None and r[1] is not None], columns=["p", "d", "q"])
    df["m"] = df["d"].map(lambda d: d.year * 12 + d.month - 1)
    last = df["m"].max()
    out = {}
    for p, g in df.groupby("p"):
        first = g["m"].min()
        months = np.arange(first, last + 1)
        y = np.array([g.loc[g["m"] == m, "q"].sum() for m in months], dtype=float)
        t = months - first
        if len(months) > 1:
            slope, intercept = np.polyfit(t, y, 1)
        else:
            slope, intercept = 0.0, y.mean()
        for step in range(1, horizon + 1):
            m = last + step
            out[(p, dt.date(m // 12, m % 12 + 1, 1))] = max(intercept + slope * (last - first + step), 0.0)
    return out


def test_forecast_matches_least_squares(spark):
    lines = spark.createDataFrame(ROWS, "product_id bigint, order_date date, quantity int")
    got = {(r["product_id"], r["forecast_month"]): r["forecast_units"] for r in demand_forecast(lines).collect()}
    want = _brute_forecast(ROWS)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_anomaly_flags_match_pandas(spark):
    values = [10.0, 11.0, 9.0, 10.5, 9.5, 10.0, 11.0, 9.0, 10.0, 10.0, 10.5, 9.5, 500.0]
    rows = [(1, dt.date(2024, 1, i + 1), v) for i, v in enumerate(values)] + [(2, dt.date(2024, 1, 1), 3.0)]
    days = spark.createDataFrame(rows, "entity_id bigint, day date, value double")
    got = {(r["entity_id"], r["day"]): (r["z_score"], r["is_anomaly"]) for r in flag_series(days, "t").collect()}
    s = pd.Series(values)
    z = (s - s.mean()) / s.std(ddof=1)
    for i, v in enumerate(z):
        assert got[(1, dt.date(2024, 1, i + 1))][0] == pytest.approx(v)
        assert got[(1, dt.date(2024, 1, i + 1))][1] == (abs(v) >= 3.0)
    assert got[(2, dt.date(2024, 1, 1))] == (None, False)


def test_phone_session_figures(spark):
    from emporia.plans.phone import phone_usage_session

    # made-up people: age and daily phone hours, with a NULL age
    people = [(15, 6.0), (18, 2.0), (19, 5.0), (30, 1.0), (30, 3.0), (None, 8.0)]
    df = spark.createDataFrame(people, "age bigint, daily_phone_hours double")
    figs = {(r["section"], r["key"]): r["value"] for r in phone_usage_session(df).collect()}
    mean_hours = sum(h for _, h in people) / len(people)
    cohort = [a for a, h in people if h > mean_hours and a is not None]
    assert figs[("shape", "rows")] == 6 and figs[("adults", "rows")] == 3
    assert figs[("hours_by_age", "19")] == 5.0 and figs[("hours_by_age", "30")] == 4.0
    assert ("hours_by_age", "18") not in figs
    assert figs[("cohort_mean_age", "age")] == pytest.approx(sum(cohort) / len(cohort))
    assert figs[("describe_null_count", "age")] == 1


def test_forecast_reads_the_lines_at_most_twice(spark, small_dir):
    plan = demand_forecast_report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3  # the lines for the sums and for the last month, and the products
