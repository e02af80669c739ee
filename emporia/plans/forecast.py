"""Product demand forecast from monthly units sold.

For each product a least-squares line is fitted to its monthly units,
counting every month from the product's first sale to the last month of the
sales table (months without sales count as zero), and extended a few months
ahead. The fit needs only five sums per product, so it is one grouped
aggregate: months without sales add nothing to the sums over units and their
contribution to the sums over month numbers has a closed form, so the zero
months are never materialised. No Python runs per row or per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.plans.sales import STRICT, clean_products, clean_sales
from emporia.sources.tables import read_table

HORIZON = 3


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def _sum_to(k):
    """1 + 2 + ... + k."""
    return k * (k + 1) / 2


def _sum_sq_to(k):
    """1² + 2² + ... + k²."""
    return k * (k + 1) * (2 * k + 1) / 6


def monthly_units(clean_lines: DataFrame) -> DataFrame:
    """Units sold per (product, month index) over lines with a product and a date."""
    rows = clean_lines.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
    return rows.groupBy("product_id", _month_index(F.col("order_date")).alias("m")).agg(
        F.sum("quantity").cast("double").alias("units")
    )


def demand_forecast(clean_lines: DataFrame, products: DataFrame | None = None, horizon: int = HORIZON) -> DataFrame:
    """Forecast units per product for the ``horizon`` months after the last month of sales.

    Columns: ``product_id``, ``product_name``, ``forecast_month`` (first day),
    ``forecast_units`` (never below 0), ``history_months`` (months in the fit)
    and ``trend_per_month`` (fitted slope).
    """
    monthly = monthly_units(clean_lines)
    sums = monthly.groupBy("product_id").agg(
        F.min("m").alias("first"),
        F.sum("units").alias("sy"),
        F.sum(F.col("units") * F.col("m")).alias("sty"),
    ).withColumn("last", monthly.select(F.max("m")).scalar())
    # Months are numbered from the product's first month of sales (t = 0, 1, ...),
    # so the sum of units times t is the sum of units times m minus first * sum of units.
    f, last = F.col("first"), F.col("last")
    n = (last - f + 1).cast("double")
    t_max = n - 1
    st = _sum_to(t_max)
    stt = _sum_sq_to(t_max)
    sty = F.col("sty") - f * F.col("sy")
    denom = n * stt - st * st
    slope = F.when(denom != 0, (n * sty - st * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = sums.select(
        "product_id",
        n.alias("n"),
        slope.alias("slope"),
        ((F.col("sy") - slope * st) / n).alias("intercept"),
        "first",
        "last",
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    t = (last - F.col("first") + F.col("step")).cast("double")
    month = last + F.col("step")
    out = ahead.select(
        "product_id",
        F.make_date((month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias("forecast_month"),
        F.greatest(F.col("intercept") + F.col("slope") * t, F.lit(0.0)).alias("forecast_units"),
        F.col("n").cast("bigint").alias("history_months"),
        F.col("slope").alias("trend_per_month"),
    )
    if products is not None:
        out = out.join(products.select("product_id", "product_name"), "product_id", "left")
    else:
        out = out.withColumn("product_name", F.lit(None).cast("string"))
    return out.select("product_id", "product_name", "forecast_month", "forecast_units", "history_months", "trend_per_month")


def demand_forecast_report(spark: SparkSession, base: str) -> DataFrame:
    lines = clean_sales(read_table(spark, base, "retail_lines"), STRICT)
    products = clean_products(read_table(spark, base, "product_listings", with_row_order=True), STRICT)
    return demand_forecast(lines, products)
