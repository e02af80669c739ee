"""Exact quantiles by narrowing, against Spark's own percentiles, with ties, nulls and special values."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from emporia.operators import quantiles
from emporia.operators.profile import describe_text

QUANTILES = (0.0, 0.3, 0.5, 0.99)


@pytest.fixture(scope="module")
def frame(spark):
    chance = random.Random(9)
    rows = [(chance.gauss(0, 1e6), float(chance.choice([1, 1, 1, 2, 3])), chance.choice([None, -0.5, chance.random()]), None, i) for i in range(6000)]
    return spark.createDataFrame([*rows, (float("inf"), None, None, None, 3)], "wide double, few double, gaps double, none double, whole int").repartition(4)


@pytest.mark.parametrize("few", [100, 200_000])
def test_quantiles_equal_exact_percentiles(frame, monkeypatch, few):
    monkeypatch.setattr(quantiles, "FEW_VALUES", few)
    monkeypatch.setattr(quantiles, "ACCURACY", 200)
    columns = frame.columns
    linear = frame.agg(*[F.percentile(c, list(QUANTILES)) for c in columns]).first()
    assert quantiles.exact_quantiles(frame, columns, QUANTILES) == {c: v or [None] * len(QUANTILES) for c, v in zip(columns, linear)}
    nearest = frame.agg(*[F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {c})").cast("double") for c in columns for q in QUANTILES]).first()
    found = quantiles.exact_quantiles(frame, columns, QUANTILES, "nearest")
    assert [v for c in columns for v in found[c]] == [*nearest]


def test_no_task_sorts_more_than_a_few_values(frame, monkeypatch):
    monkeypatch.setattr(quantiles, "FEW_VALUES", 50)
    monkeypatch.setattr(quantiles, "ACCURACY", 1000)
    sizes, sort_few = [], quantiles._sort_few
    monkeypatch.setattr(quantiles, "_sort_few", lambda df, ranges: sizes.extend(r.size for r in ranges) or sort_few(df, ranges))
    quantiles.exact_quantiles(frame, ["wide", "few"], [0.5])
    assert sizes and max(sizes) <= 50


def test_text_profile_of_odd_columns(spark):
    rows = [("", None, 1), ("é", None, 1), ("z", None, 1), ("z", None, 1), (None, None, 1)]
    found = {r[0]: tuple(r)[1:] for r in describe_text(spark.createDataFrame(rows, "`a.b` string, empty string, n int")).collect()}
    assert found == {"a.b": (4, 1, 3, "", "é"), "empty": (0, 5, 0, None, None)}
    assert describe_text(spark.createDataFrame([], "a string")).collect() == [("a", 0, 0, 0, None, None)]
    assert describe_text(spark.range(2)).count() == 0
