"""Sales cleaning, enrichment and reporting in two profiles.

``strict`` drops lines that cannot be used: it binds a declared schema,
keeps lines with a positive quantity and price, rounds every line amount to
cents and reports exact decimal totals.

``repair`` keeps as much as it can: it coerces numbers, fills a missing
quantity with the exact median and a missing price with the mean (both taken
over the deduplicated lines, before non-positive lines are dropped), keeps
every product listing, and reports unrounded amounts.

The DataFrame functions here compose into the two whole jobs,
:func:`run_sales_etl_strict` and :func:`run_sales_etl_repair`. The functions
at the end of the module take ``(spark, base)``, read the landed tables of the
data folder ``base`` and return one report each.

Scale notes: deduplication is a partial aggregate plus one shuffle; the
dimension cleaning is a grouped ``min_by`` (no per-key sort); joins are plain
equi-joins that adaptive execution turns into broadcasts when a side is small
at run time, and whose skewed partitions it splits (one wholesale customer
holds about a tenth of all lines). Table-wide statistics are scalar subqueries.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from emporia.functions.money import (
    REPAIR_DEFAULT_TIER,
    REPAIR_TIERS,
    STRICT_DEFAULT_TIER,
    STRICT_TIERS,
    SUM_DECIMAL,
    WIDE_DECIMAL,
    tier,
)
from emporia.functions.parsing import (
    MONEY_DECIMAL,
    PRICE_DECIMAL,
    double_from_text,
    int_from_text,
    iso_date,
    iso_date_midnight,
)
from emporia.functions.text import clean_person_name, strip_whitespace
from emporia.ledger import Ledger, inputs_digest
from emporia.operators.impute import mean_of, median_of
from emporia.operators.rows import count_values, dedup_rows, one_row_per_key
from emporia.session import materialized, new_run_dir
from emporia.sources.csv import apply_text_schema, csv_reader, read_csv_by_name, read_csv_typed, write_csv
from emporia.sources.parquet import write_parquet
from emporia.sources.tables import ROW_ORDER, read_table, table_path

log = logging.getLogger(__name__)

# Landed tables that both sales jobs read.
SOURCES = ("retail_lines", "shoppers", "product_listings")

STRICT = "strict"
REPAIR = "repair"

SALES_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "discount", "order_date"]

# Declared schema of a sales line after the typed read.
SALES_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("discount", DoubleType()),
        StructField("order_date", StringType()),
    ]
)

# Declared schemas of the landed sources, as read by the strict job.
LANDED_SALES_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", StringType()),
        StructField("price", StringType()),
        StructField("discount", StringType()),
        StructField("order_date", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)
LANDED_CUSTOMER_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("email", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("signup_date", StringType()),
    ]
)
LANDED_PRODUCT_SCHEMA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("brand", StringType()),
        StructField("unit_price", DoubleType()),
        StructField("supplier_id", LongType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

DEFAULT_CITY = "Unknown"
DEFAULT_CATEGORY = "General"
PIPELINE_NAME = "Retail_ETL_Analytics"

STRICT_AMOUNTS = ["gross_sales", "discount_amount", "net_sales"]
_CENT = 2
_PERCENT = Decimal("0.01")


def _order_of(df: DataFrame) -> Column:
    """Landed row order when known, else a repeatable order over all columns."""
    if ROW_ORDER in df.columns:
        return F.col(ROW_ORDER)
    return F.struct(*[F.col(c) for c in df.columns])


# --------------------------------------------------------------------------- lines


def typed_sales(raw: DataFrame) -> DataFrame:
    """Bind the declared sales schema: cells that do not fit their type become NULL; no row is dropped."""
    return apply_text_schema(raw, SALES_SCHEMA)


def distinct_sales(raw: DataFrame) -> DataFrame:
    """Distinct raw lines over the seven sales columns (NULLs equal; load time ignored)."""
    return dedup_rows(raw, SALES_COLUMNS)


def _quantity_fails(q: Column) -> Column:
    return q.isNull() | (q <= 0)


def clean_sales(raw: DataFrame, profile: str = STRICT) -> DataFrame:
    """Clean raw sales lines in the given profile (see the module docstring)."""
    if profile == STRICT:
        return clean_distinct_strict(distinct_sales(raw))
    if profile == REPAIR:
        # The statistics and the kept lines, and reports that use the lines twice, all read the
        # distinct lines from here, so the raw lines are read and shuffled once.
        lines = materialized(
            distinct_sales(raw).select(
                "order_id",
                "customer_id",
                "product_id",
                double_from_text("quantity").alias("quantity"),
                double_from_text("price").alias("price"),
                F.coalesce(double_from_text("discount"), F.lit(0.0)).alias("discount"),
                iso_date_midnight("order_date").alias("order_date"),
            ),
            "distinct_sales",
        )
        repaired = lines.withColumns(
            {
                "quantity": F.coalesce(F.col("quantity"), median_of(lines, "quantity")),
                "price": F.coalesce(F.col("price"), mean_of(lines, "price")),
            }
        )
        return repaired.where((F.col("quantity") > 0) & (F.col("price") > 0))
    raise ValueError(f"unknown profile {profile!r}")


def clean_distinct_strict(lines: DataFrame) -> DataFrame:
    """Strict cleaning of lines that are already distinct: typed read, positive quantity and price, discount 0, date."""
    typed = typed_sales(lines)
    kept = typed.filter((F.col("quantity") > 0) & (F.col("price") > 0))
    return kept.fillna({"discount": 0.0}).withColumn("order_date", iso_date("order_date"))


def quarantine_sales(raw: DataFrame) -> DataFrame:
    """Distinct raw lines that strict cleaning rejects, raw text kept, with the failing field(s)."""
    return rejected_lines(distinct_sales(raw))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines (already distinct) whose quantity or price is missing or not positive, with the reason."""
    q = int_from_text("quantity")
    p = double_from_text("price")
    q_bad = _quantity_fails(q)
    p_bad = p.isNull() | (p <= 0)
    reason = F.concat_ws(",", F.when(q_bad, F.lit("quantity")), F.when(p_bad, F.lit("price")))
    return lines.filter(q_bad | p_bad).select(*SALES_COLUMNS, reason.alias("reason"))


def strict_line_amounts(clean: DataFrame) -> DataFrame:
    """Add cents-rounded ``gross_sales``, ``discount_amount``, ``net_sales`` as exact decimals.

    Each step is rounded half-up to two places and feeds the next. Prices
    and discounts are converted to decimals first, so the arithmetic is
    exact; discount is a percentage.
    """
    price = F.col("price").try_cast(PRICE_DECIMAL)
    discount = F.col("discount").try_cast(MONEY_DECIMAL)
    gross = F.round(F.col("quantity").cast("decimal(10,0)") * price, _CENT)
    return (
        clean.withColumn("gross_sales", gross)
        .withColumn("discount_amount", F.round(F.col("gross_sales") * discount * F.lit(_PERCENT), _CENT))
        .withColumn("net_sales", F.round(F.col("gross_sales") - F.col("discount_amount"), _CENT))
    )


def sales_features(clean: DataFrame, profile: str = STRICT, exact: bool = False) -> DataFrame:
    """Line amounts and calendar fields.

    ``strict``: rounded ``gross_sales``, ``discount_amount``, ``net_sales``
    (DOUBLE, or exact decimals with ``exact``) and ``sales_year``,
    ``sales_month``, ``day_of_week`` (1 = Sunday).
    ``repair``: unrounded ``gross_amount``, ``discount_amount``, ``net_sales``
    and ``year``, ``month``, ``day_name``, ``week_number`` (ISO week).
    """
    if profile == STRICT:
        out = strict_line_amounts(clean).withColumns(
            {
                "sales_year": F.year("order_date"),
                "sales_month": F.month("order_date"),
                "day_of_week": F.dayofweek("order_date"),
            }
        )
        return out if exact else to_double(out, STRICT_AMOUNTS)
    if profile == REPAIR:
        gross = F.col("quantity") * F.col("price")
        return (
            clean.withColumn("gross_amount", gross)
            .withColumn("discount_amount", F.col("gross_amount") * F.col("discount") / 100)
            .withColumn("net_sales", F.col("gross_amount") - F.col("discount_amount"))
            .withColumns(
                {
                    "year": F.year("order_date"),
                    "month": F.month("order_date"),
                    "day_name": F.date_format("order_date", "EEEE"),
                    "week_number": F.weekofyear("order_date"),
                }
            )
        )
    raise ValueError(f"unknown profile {profile!r}")


def to_double(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast exact amounts to DOUBLE at the edge of a job."""
    return df.withColumns({c: F.col(c).cast("double") for c in columns if c in df.columns})


# --------------------------------------------------------------------------- dimensions


def clean_customers(shoppers: DataFrame, profile: str = STRICT) -> DataFrame:
    """One row per customer id.

    ``strict``: any single row per id (the first in landed order), NULL city
    set to 'Unknown'; names untouched.
    ``repair``: the first row per id in landed order, names trimmed and
    title-cased, NULL city 'Unknown', ``signup_date`` parsed.
    """
    first = one_row_per_key(shoppers, ["customer_id"], _order_of(shoppers))
    if profile == STRICT:
        return first.select(
            "customer_id", "customer_name", F.coalesce("city", F.lit(DEFAULT_CITY)).alias("city"), "state"
        )
    if profile == REPAIR:
        return first.select(
            "customer_id",
            clean_person_name(F.col("customer_name")).alias("customer_name"),
            "email",
            F.coalesce("city", F.lit(DEFAULT_CITY)).alias("city"),
            "state",
            iso_date_midnight("signup_date").alias("signup_date"),
        )
    raise ValueError(f"unknown profile {profile!r}")


def clean_products(listings: DataFrame, profile: str = STRICT) -> DataFrame:
    """Product dimension.

    ``strict``: one listing per product id (the first in landed order), NULL
    category 'General'.
    ``repair``: every listing kept, NULL category 'General', names stripped of
    edge white space.
    """
    if profile == STRICT:
        first = one_row_per_key(listings, ["product_id"], _order_of(listings))
        return first.select(
            "product_id",
            "product_name",
            F.coalesce("category", F.lit(DEFAULT_CATEGORY)).alias("category"),
            *[c for c in ("brand", "unit_price") if c in listings.columns],
        )
    if profile == REPAIR:
        return listings.select(
            "product_id",
            strip_whitespace(F.col("product_name")).alias("product_name"),
            F.coalesce("category", F.lit(DEFAULT_CATEGORY)).alias("category"),
            *[c for c in ("brand", "unit_price", "supplier_id") if c in listings.columns],
        )
    raise ValueError(f"unknown profile {profile!r}")


def enrich_sales(features: DataFrame, customers: DataFrame, products: DataFrame, profile: str = STRICT) -> DataFrame:
    """Left-join lines to customers on ``customer_id``, then to products on ``product_id``.

    Defaults are filled before the join, so an unmatched line has NULL
    names, city and category. In ``repair`` a product listed k times gives k rows.
    """
    if profile == STRICT:
        cust = customers.select("customer_id", "customer_name", "city", "state")
        prod = products.select("product_id", "product_name", "category")
    elif profile == REPAIR:
        cust = customers.select("customer_id", "customer_name", "city", "state", "signup_date")
        prod = products.select("product_id", "product_name", "category", "brand")
    else:
        raise ValueError(f"unknown profile {profile!r}")
    return features.join(cust, "customer_id", "left").join(prod, "product_id", "left").select(
        *features.columns, *[c for c in cust.columns if c != "customer_id"], *[c for c in prod.columns if c != "product_id"]
    )


def add_audit_columns(df: DataFrame, pipeline_name: str = PIPELINE_NAME, now: dt.datetime | None = None) -> DataFrame:
    """Stamp every row with one run instant and the pipeline name."""
    instant = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumns({"processed_timestamp": instant, "pipeline_name": F.lit(pipeline_name)})


# --------------------------------------------------------------------------- reports


def sales_kpis(enriched: DataFrame, profile: str = STRICT) -> DataFrame:
    """Headline figures over enriched lines (one row).

    ``strict``: ``total_sales`` (half-up cents, NULL on no rows),
    ``total_orders`` (lines with an order id), ``avg_order_value`` (unrounded
    mean per line). Expects exact decimal ``net_sales``.
    ``repair``: ``total_sales`` (half-even cents, 0 on no rows),
    ``total_orders`` and ``total_customers`` (distinct), ``average_order_value``
    (half-even cents) and ``top_category``.
    """
    if profile == STRICT:
        net = F.col("net_sales").cast(SUM_DECIMAL)
        return enriched.agg(
            F.round(F.sum(net), _CENT).cast("double").alias("total_sales"),
            F.count("order_id").alias("total_orders"),
            F.try_divide(F.sum(net).cast("double"), F.count(net)).alias("avg_order_value"),
        )
    if profile == REPAIR:
        net = F.col("net_sales").cast(WIDE_DECIMAL)
        top = top_category(enriched).select("top_category").scalar()
        return enriched.agg(
            F.coalesce(F.bround(F.sum(net), _CENT), F.lit(0)).cast("double").alias("total_sales"),
            F.bround(F.try_divide(F.sum(net), F.count(net)), _CENT).cast("double").alias("average_order_value"),
        ).select(
            "total_sales",
            count_values(enriched, "order_id").alias("total_orders"),
            count_values(enriched, "customer_id").alias("total_customers"),
            "average_order_value",
            top.alias("top_category"),
        )
    raise ValueError(f"unknown profile {profile!r}")


def top_category(enriched: DataFrame) -> DataFrame:
    """One row: the non-NULL category with the largest exact net sales; ties go to the first name.

    A grouped sum followed by a one-row ``min_by`` over (−total, name): no sort.
    """
    totals = (
        enriched.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum(F.col("net_sales").cast(WIDE_DECIMAL)).alias("total"))
    )
    return totals.agg(F.min_by("category", F.struct(-F.col("total"), F.col("category"))).alias("top_category"))


def segment_customers(enriched: DataFrame, profile: str = STRICT) -> DataFrame:
    """Spending per customer with a four-tier segment.

    ``strict``: per customer id (NULL id its own row) with the joined name,
    ``total_spending`` rounded to cents, tiers 100k / 50k / 10k on the rounded value.
    ``repair``: non-NULL ids, unrounded ``net_sales``, tiers 10k / 5k / 1k.
    """
    if profile == STRICT:
        total = F.round(F.sum(F.col("net_sales").cast(SUM_DECIMAL)), _CENT)
        per = enriched.groupBy("customer_id", "customer_name").agg(total.alias("total"))
        return per.select(
            "customer_id",
            "customer_name",
            F.col("total").cast("double").alias("total_spending"),
            tier(F.col("total"), STRICT_TIERS, STRICT_DEFAULT_TIER).alias("customer_segment"),
        )
    if profile == REPAIR:
        per = (
            enriched.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum(F.col("net_sales").cast(WIDE_DECIMAL)).alias("total"))
        )
        return per.select(
            "customer_id",
            F.col("total").cast("double").alias("net_sales"),
            tier(F.col("total"), REPAIR_TIERS, REPAIR_DEFAULT_TIER).alias("segment"),
        )
    raise ValueError(f"unknown profile {profile!r}")


def month_order() -> list[Column]:
    return [F.asc_nulls_first("sales_year"), F.asc_nulls_first("sales_month")]


def movement_order() -> list[Column]:
    return [F.desc("units_sold"), F.asc_nulls_first("product_id"), F.asc_nulls_first("product_name")]


def monthly_summary(enriched: DataFrame) -> DataFrame:
    """Strict: cents-rounded net sales and line counts per (year, month), ascending, NULL month first."""
    return (
        enriched.groupBy("sales_year", "sales_month")
        .agg(
            F.round(F.sum(F.col("net_sales").cast(SUM_DECIMAL)), _CENT).cast("double").alias("monthly_sales"),
            F.count("order_id").alias("total_orders"),
        )
        .orderBy(*month_order())
    )


def monthly_growth(enriched: DataFrame) -> DataFrame:
    """Repair: net sales per month present and growth in percent over the previous month present.

    The window runs over the monthly totals (one row per month), not over lines.
    """
    months = (
        enriched.where(F.col("order_date").isNotNull())
        .groupBy("year", "month")
        .agg(F.sum(F.col("net_sales").cast(WIDE_DECIMAL)).cast("double").alias("net_sales"))
    )
    prev = F.lag("net_sales").over(Window.orderBy("year", "month"))
    growth = (F.try_divide(F.col("net_sales"), prev) - 1) * 100
    return months.select("year", "month", "net_sales", growth.cast("double").alias("growth_rate")).orderBy(
        "year", "month"
    )


def top_products_by_category(enriched: DataFrame, k: int = 3) -> DataFrame:
    """Product names with dense rank ≤ k by exact net sales within their category (ties kept).

    Spark plans the rank filter as a per-category group limit over the
    grouped totals, never over lines.
    """
    totals = enriched.groupBy("category", "product_name").agg(
        F.sum(F.col("net_sales").cast(SUM_DECIMAL)).alias("sales")
    )
    ranked = totals.withColumn("rank", F.dense_rank().over(Window.partitionBy("category").orderBy(F.desc("sales"))))
    return ranked.where(F.col("rank") <= k).select(
        "category", "product_name", F.col("sales").cast("double").alias("sales"), "rank"
    )


def product_movement(enriched: DataFrame, profile: str = STRICT) -> DataFrame:
    """Units sold per (product id, name), largest first.

    ``strict`` keeps unknown products (NULL name); ``repair`` drops them.
    """
    rows = enriched
    if profile == REPAIR:
        rows = enriched.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
    elif profile != STRICT:
        raise ValueError(f"unknown profile {profile!r}")
    return (
        rows.groupBy("product_id", "product_name")
        .agg(F.sum("quantity").alias("units_sold"))
        .orderBy(*movement_order())
    )


def customer_monthly_spend(enriched: DataFrame) -> DataFrame:
    """Strict: cents-rounded net sales and line count per (customer, year, month) with known customer and date."""
    return (
        enriched.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "sales_year", "sales_month")
        .agg(
            F.round(F.sum(F.col("net_sales").cast(SUM_DECIMAL)), _CENT).cast("double").alias("net_sales"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def customer_rfm(enriched: DataFrame) -> DataFrame:
    """Strict: recency, frequency and spend per customer over lines with a known customer and date.

    ``recency_days`` counts days from the customer's last order date to the
    last order date of the whole table (a scalar subquery); ``orders`` counts
    distinct order ids, ``lines`` rows, ``net_sales`` the cents-rounded exact total.
    """
    rows = enriched.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    latest = rows.select(F.max("order_date")).scalar()
    per = rows.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.round(F.sum(F.col("net_sales").cast(SUM_DECIMAL)), _CENT).cast("double").alias("net_sales"),
    )
    return per.select(
        "customer_id", "last_order_date", F.datediff(latest, F.col("last_order_date")).alias("recency_days"),
        "orders", "lines", "net_sales",
    )


def monthly_basket_size(enriched: DataFrame) -> DataFrame:
    """Strict: per calendar month with known dates, distinct orders, lines, lines per order and net per order.

    Net per order divides the exact monthly total by the order count and rounds to cents.
    """
    rows = enriched.where(F.col("order_date").isNotNull() & F.col("order_id").isNotNull())
    per = rows.groupBy("sales_year", "sales_month").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("net_sales").cast(SUM_DECIMAL)).alias("_net"),
    )
    return per.select(
        "sales_year", "sales_month", "orders", "lines",
        (F.col("lines") / F.col("orders")).alias("lines_per_order"),
        F.round(F.col("_net") / F.col("orders"), _CENT).cast("double").alias("net_per_order"),
    )


# --------------------------------------------------------------------------- whole jobs


def read_sources(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The landed sales, customer and product tables; customers and products carry landed row order."""
    sales = spark.read.schema(LANDED_SALES_SCHEMA).parquet(table_path(base, "retail_lines"))
    cust = spark.read.schema(LANDED_CUSTOMER_SCHEMA).parquet(table_path(base, "shoppers"))
    prod = spark.read.schema(LANDED_PRODUCT_SCHEMA).parquet(table_path(base, "product_listings"))
    order = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return sales, cust.select("*", order.alias(ROW_ORDER)), prod.select("*", order.alias(ROW_ORDER))


def _fields(schema: StructType, names: list[str]) -> StructType:
    return StructType([schema[n] for n in names])


def read_csv_sources_strict(spark: SparkSession, sales: str, customers: str, products: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Three headed CSV sources with declared columns in a fixed order; a missing one is an error.

    Quoted cells may hold line breaks, so each file is parsed by one task.
    Land large sources as many files.
    """
    return (
        read_csv_typed(spark, sales, _fields(LANDED_SALES_SCHEMA, SALES_COLUMNS), True),
        read_csv_typed(spark, customers, _fields(LANDED_CUSTOMER_SCHEMA, ["customer_id", "customer_name", "city", "state"]), True, True),
        read_csv_typed(spark, products, _fields(LANDED_PRODUCT_SCHEMA, ["product_id", "product_name", "category"]), True, True),
    )


def read_csv_sources_repair(
    spark: SparkSession, sales: str, customers: str, products: str
) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Three headed CSV sources bound by header name; ``None`` if there is no sales source."""
    lines = read_csv_by_name(spark, sales, _fields(LANDED_SALES_SCHEMA, SALES_COLUMNS), True, strip_headers=True, missing_ok=True)
    if lines is None:
        return None
    listing = _fields(LANDED_PRODUCT_SCHEMA, ["product_id", "product_name", "category", "brand"])
    return (
        lines,
        read_csv_by_name(spark, customers, LANDED_CUSTOMER_SCHEMA, True, True),
        read_csv_by_name(spark, products, listing, True, True),
    )


def enrich(sales: DataFrame, customers: DataFrame, products: DataFrame, profile: str = STRICT) -> DataFrame:
    """Clean the three sources, add line amounts and join them; strict amounts are exact decimals.

    Customers and products that were grouped by their id are written first. Joined straight from the
    grouping they would keep its partitions, and then Spark cannot split those of customers or
    products with very many lines.
    """
    features = sales_features(clean_sales(sales, profile), profile, exact=True)
    cust, prod = materialized(clean_customers(customers, profile), "customers"), clean_products(products, profile)
    return enrich_sales(features, cust, materialized(prod, "products") if profile == STRICT else prod, profile)


def enriched_strict(spark: SparkSession, base: str, exact: bool = True) -> DataFrame:
    out = enrich(*read_sources(spark, base), STRICT)
    return out if exact else to_double(out, STRICT_AMOUNTS)


def enriched_repair(spark: SparkSession, base: str) -> DataFrame:
    return enrich(*read_sources(spark, base), REPAIR)


def run_sales_etl_strict(spark: SparkSession, base: str, dst: str, now: dt.datetime | None = None) -> dict[str, str]:
    """The strict job over the landed tables of ``base``; see :func:`strict_sales_job`."""
    return strict_sales_job(*read_sources(spark, base), dst, now)


def run_sales_etl_repair(spark: SparkSession, base: str, dst: str) -> dict[str, str] | None:
    """The repair job over the landed tables of ``base``; see :func:`repair_sales_job`.

    Started again with the same ``dst`` after a stop, it goes on with the
    outputs that are missing. Outputs are renewed once the landed files change.
    """
    return repair_sales_job(*read_sources(spark, base), dst, inputs_digest(spark, base, SOURCES))


def run_sales_etl_strict_csv(
    spark: SparkSession, sales: str, customers: str, products: str, dst: str, now: dt.datetime | None = None
) -> dict[str, str]:
    """The strict job over three CSV sources; fails if one is missing."""
    return strict_sales_job(*read_csv_sources_strict(spark, sales, customers, products), dst, now)


def run_sales_etl_repair_csv(spark: SparkSession, sales: str, customers: str, products: str, dst: str) -> dict[str, str] | None:
    """The repair job over three CSV sources; a missing sales source counts as an empty one."""
    sources = read_csv_sources_repair(spark, sales, customers, products)
    if sources is None:
        log.info("no sales input; nothing written")
        return None
    return repair_sales_job(*sources, dst)


def final_sales(sales: DataFrame, customers: DataFrame, products: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The strict job's main output: cleaned, enriched and stamped lines."""
    return add_audit_columns(to_double(enrich(sales, customers, products, STRICT), STRICT_AMOUNTS), now=now or dt.datetime.now(dt.timezone.utc))


def exact_amounts(final: DataFrame) -> DataFrame:
    """Written final sales with exact decimal amounts again; they were rounded to cents."""
    return final.withColumns({c: F.col(c).cast(SUM_DECIMAL) for c in STRICT_AMOUNTS})


# Reports that the strict job computes from its written final sales.
STRICT_REPORTS = {
    "customer_segments": segment_customers,
    "monthly_sales_summary": monthly_summary,
    "inventory_analysis": product_movement,
}


def strict_sales_job(
    sales: DataFrame, customers: DataFrame, products: DataFrame, dst: str, now: dt.datetime | None = None
) -> dict[str, str]:
    """Whole strict job: clean, enrich, stamp, report and write Parquet.

    Writes ``final_sales_data`` first, then computes ``customer_segments``,
    ``monthly_sales_summary``, ``inventory_analysis`` and ``top_products``
    from the written table (its cents-rounded amounts convert back to exact
    decimals), so every output sees the same rows and the same listing for
    a repeated id, and a lost executor never sends the reports back to the
    landed files. Logs the KPIs and returns the paths. Read and write errors
    fail the run.
    """
    spark = sales.sparkSession
    instant = now or dt.datetime.now(dt.timezone.utc)
    root = dst.rstrip("/")
    paths = {"final_sales_data": f"{root}/final_sales_data"}
    write_parquet(final_sales(sales, customers, products, instant), paths["final_sales_data"])
    enriched = exact_amounts(spark.read.parquet(paths["final_sales_data"]))
    outputs = {name: report(enriched) for name, report in STRICT_REPORTS.items()}
    outputs["top_products"] = top_products_by_category(enriched)
    for name, df in outputs.items():
        paths[name] = f"{root}/{name}"
        write_parquet(df, paths[name])
    kpis = sales_kpis(enriched, STRICT).first()
    log.info("strict sales KPIs: %s", kpis.asDict() if kpis else None)
    return paths


def _write_csv_counted(df: DataFrame, path: str) -> int:
    write_csv(df, path)
    return csv_reader(df.sparkSession, multi_line=True).schema(df.schema).csv(path).count()


def repair_sales_job(
    sales: DataFrame, customers: DataFrame, products: DataFrame, dst: str, made_from: str | None = None
) -> dict[str, str] | None:
    """Whole repair job: stop on empty sales, else repair, enrich, report and write headed CSV.

    Writes ``final_sales_data``, ``customer_segments``, ``monthly_sales_trends``
    and ``inventory_analysis`` under ``dst`` and logs the KPIs. The enriched
    lines are written once, to ``<dst>/_job``, and the four outputs read them
    there. ``made_from`` names the inputs: outputs that an earlier run finished
    from the same ones are kept; without it all are built. Returns the paths,
    or ``None`` when the sales input has no rows (nothing is written).
    """
    if sales.isEmpty():
        log.info("sales input is empty; nothing written")
        return None
    root, made_from = dst.rstrip("/"), made_from or uuid.uuid4().hex
    ledger = Ledger(sales.sparkSession, f"{root}/_job")
    enriched = ledger.output("enriched_sales", made_from, lambda: enrich(sales, customers, products, REPAIR))
    outputs = {
        "final_sales_data": lambda: enriched,
        "customer_segments": lambda: segment_customers(enriched, REPAIR),
        "monthly_sales_trends": lambda: monthly_growth(enriched),
        "inventory_analysis": lambda: product_movement(enriched, REPAIR),
    }
    paths = {name: ledger.finish(name, made_from, build, f"{root}/{name}", _write_csv_counted)["path"] for name, build in outputs.items()}
    kpis = sales_kpis(enriched, REPAIR).first()
    log.info("repair sales KPIs: %s", kpis.asDict() if kpis else None)
    return paths


# --------------------------------------------------------------------------- reports over a data folder


def _published_csv(report: DataFrame, name: str) -> DataFrame:
    """``report`` written as headed CSV into a new folder and read back."""
    path = new_run_dir(report.sparkSession, name)
    write_csv(report, path)
    return csv_reader(report.sparkSession, multi_line=True).schema(report.schema).csv(path)


def sales_typed_read(spark: SparkSession, base: str) -> DataFrame:
    return typed_sales(spark.read.schema(LANDED_SALES_SCHEMA).parquet(table_path(base, "retail_lines")))


def sales_row_dedup(spark: SparkSession, base: str) -> DataFrame:
    return dedup_rows(read_table(spark, base, "retail_lines"))


def sales_clean_strict(spark: SparkSession, base: str) -> DataFrame:
    return clean_sales(read_table(spark, base, "retail_lines"), STRICT)


def sales_clean_repair(spark: SparkSession, base: str) -> DataFrame:
    return clean_sales(read_table(spark, base, "retail_lines"), REPAIR)


def sales_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Write the rejected lines to a quarantine table and return it."""
    return materialized(quarantine_sales(read_table(spark, base, "retail_lines")), "quarantine")


def shopper_clean_strict(spark: SparkSession, base: str) -> DataFrame:
    return clean_customers(read_table(spark, base, "shoppers", with_row_order=True), STRICT)


def shopper_clean_repair(spark: SparkSession, base: str) -> DataFrame:
    return clean_customers(read_table(spark, base, "shoppers", with_row_order=True), REPAIR)


def catalog_clean_strict(spark: SparkSession, base: str) -> DataFrame:
    return clean_products(read_table(spark, base, "product_listings", with_row_order=True), STRICT)


def catalog_clean_repair(spark: SparkSession, base: str) -> DataFrame:
    return clean_products(read_table(spark, base, "product_listings"), REPAIR)


def sales_features_strict(spark: SparkSession, base: str) -> DataFrame:
    return sales_features(clean_sales(read_table(spark, base, "retail_lines"), STRICT), STRICT)


def sales_features_repair(spark: SparkSession, base: str) -> DataFrame:
    return sales_features(clean_sales(read_table(spark, base, "retail_lines"), REPAIR), REPAIR)


def sales_enrich_strict(spark: SparkSession, base: str) -> DataFrame:
    return enriched_strict(spark, base, exact=False)


def sales_enrich_repair(spark: SparkSession, base: str) -> DataFrame:
    return enriched_repair(spark, base)


def sales_kpis_strict(spark: SparkSession, base: str) -> DataFrame:
    return sales_kpis(enriched_strict(spark, base), STRICT)


def sales_kpis_repair(spark: SparkSession, base: str) -> DataFrame:
    return sales_kpis(enriched_repair(spark, base), REPAIR)


def top_category_report(spark: SparkSession, base: str) -> DataFrame:
    return top_category(enriched_repair(spark, base))


def customer_segments_strict(spark: SparkSession, base: str) -> DataFrame:
    return materialized(segment_customers(enriched_strict(spark, base), STRICT), "customer_segments")


def customer_segments_repair(spark: SparkSession, base: str) -> DataFrame:
    return _published_csv(segment_customers(enriched_repair(spark, base), REPAIR), "customer_segments")


def monthly_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    return materialized(monthly_summary(enriched_strict(spark, base)), "monthly_sales_summary").orderBy(*month_order())


def monthly_growth_report(spark: SparkSession, base: str) -> DataFrame:
    return _published_csv(monthly_growth(enriched_repair(spark, base)), "monthly_sales_trends").orderBy("year", "month")


def top_products_report(spark: SparkSession, base: str) -> DataFrame:
    return top_products_by_category(enriched_strict(spark, base))


def product_movement_strict(spark: SparkSession, base: str) -> DataFrame:
    return materialized(product_movement(enriched_strict(spark, base), STRICT), "inventory_analysis").orderBy(*movement_order())


def product_movement_repair(spark: SparkSession, base: str) -> DataFrame:
    return _published_csv(product_movement(enriched_repair(spark, base), REPAIR), "inventory_analysis").orderBy(*movement_order())


def customer_monthly_spend_report(spark: SparkSession, base: str) -> DataFrame:
    return customer_monthly_spend(enriched_strict(spark, base))


def customer_rfm_report(spark: SparkSession, base: str) -> DataFrame:
    return customer_rfm(enriched_strict(spark, base))


def monthly_basket_size_report(spark: SparkSession, base: str) -> DataFrame:
    return monthly_basket_size(enriched_strict(spark, base))


def sales_etl_strict(spark: SparkSession, base: str) -> DataFrame:
    """Run the strict job into a new folder under the shared checkpoint folder; return final_sales_data."""
    paths = run_sales_etl_strict(spark, base, new_run_dir(spark, "sales_etl_strict"))
    return spark.read.parquet(paths["final_sales_data"])


# Column types of final_sales_data when the repair job's CSV output is read back.
REPAIR_FINAL_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("product_id", LongType()),
        StructField("quantity", DoubleType()),
        StructField("price", DoubleType()),
        StructField("discount", DoubleType()),
        StructField("order_date", TimestampNTZType()),
        StructField("gross_amount", DoubleType()),
        StructField("discount_amount", DoubleType()),
        StructField("net_sales", DoubleType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day_name", StringType()),
        StructField("week_number", IntegerType()),
        StructField("customer_name", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("signup_date", TimestampNTZType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("brand", StringType()),
    ]
)


def read_repair_output(spark: SparkSession, paths: dict[str, str] | None) -> DataFrame:
    """final_sales_data of a repair run; no rows if the run wrote nothing."""
    if paths is None:
        return spark.createDataFrame([], REPAIR_FINAL_SCHEMA)
    return csv_reader(spark, multi_line=True).schema(REPAIR_FINAL_SCHEMA).csv(paths["final_sales_data"])


def sales_etl_repair(spark: SparkSession, base: str) -> DataFrame:
    """Run the repair job into a new folder; return final_sales_data (empty when the input is)."""
    return read_repair_output(spark, run_sales_etl_repair(spark, base, new_run_dir(spark, "sales_etl_repair")))
