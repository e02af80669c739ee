"""Exploratory session over phone-usage records (age and daily phone hours per person).

The session keeps adults, totals hours by age, finds the mean age of people
whose hours are above the table-wide mean, and profiles the table. Like the
taxi session, it returns its figures as one long ``(section, key, value)``
table built from separate aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.money import exact_mean
from emporia.operators.profile import describe_full
from emporia.operators.rows import filter_above

ADULT_AGE = 18


def phone_usage_session(
    people: DataFrame, age: str = "age", hours: str = "daily_phone_hours", adult_age: int = ADULT_AGE
) -> DataFrame:
    """Figures: ``shape``, ``adults``, ``hours_by_age`` (adults), ``cohort_mean_age``, ``mean`` and ``describe_*``."""

    def fig(section: str, key, value) -> list:
        return [F.lit(section).alias("section"), key.cast("string").alias("key"), value.cast("double").alias("value")]

    adults = filter_above(people, age, adult_age)
    threshold = people.select(exact_mean(F.col(hours))).scalar()
    parts = [
        people.agg(F.count(F.lit(1)).alias("v")).select(*fig("shape", F.lit("rows"), F.col("v"))),
        people.agg(F.count(F.lit(1)).alias("v")).select(*fig("shape", F.lit("columns"), F.lit(len(people.columns)))),
        adults.agg(F.count(F.lit(1)).alias("v")).select(*fig("adults", F.lit("rows"), F.col("v"))),
        adults.groupBy(age).agg(F.sum(hours).alias("v")).select(*fig("hours_by_age", F.col(age), F.col("v"))),
        people.where(F.col(hours) > threshold)
        .agg(F.avg(age).alias("v"))
        .select(*fig("cohort_mean_age", F.lit(age), F.col("v"))),
        people.agg(F.avg(age).alias("a"), F.avg(hours).alias("h")).select(
            F.inline(
                F.array(
                    F.struct(*fig("mean", F.lit(age), F.col("a"))),
                    F.struct(*fig("mean", F.lit(hours), F.col("h"))),
                )
            )
        ),
    ]
    desc = describe_full(people, [age, hours])
    for stat in ("count", "null_count", "mean", "std", "min", "p25", "p50", "p75", "max"):
        parts.append(desc.select(*fig(f"describe_{stat}", F.col("column_name"), F.col(stat))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
