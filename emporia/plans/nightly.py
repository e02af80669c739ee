"""The nightly run: sales outputs, order-entry outputs, and a dated archive of both.

Every output and every archived copy is an entry in a ledger, so a run that
stopped goes on with what is missing, a finished run does nothing when it is
started again, and new landed files renew just the outputs that read them.
"""

from __future__ import annotations

import datetime as dt
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.functions.files import ARCHIVE_PREFIX
from emporia.ledger import Ledger, inputs_digest
from emporia.plans import inventory, sales
from emporia.session import new_run_dir
from emporia.sources.tables import read_table

ORDER_TABLES = ("order_requests", "product_listings")
# Close of the half-year whose outputs are archived if no date is given.
CLOSING_DATE = dt.date(2024, 6, 30)


def run_nightly(spark: SparkSession, base: str, root: str, run_date: dt.date) -> DataFrame:
    """Build the nine outputs from the landed tables of ``base`` and archive them under ``run_date``.

    Returns ``output_name``, ``row_count`` and ``archive_path`` (below
    ``<root>/archive``) per output. An error stops the run and names its output.
    """
    ledger = Ledger(spark, root)
    of_sales, of_orders = inputs_digest(spark, base, sales.SOURCES), inputs_digest(spark, base, ORDER_TABLES)
    made_from = {}

    def output(name: str, inputs: str, build) -> DataFrame:
        made_from[name] = inputs
        return ledger.output(name, inputs, build)

    final = output("final_sales_data", of_sales, lambda: sales.final_sales(*sales.read_sources(spark, base)))
    for name, report in sales.STRICT_REPORTS.items():
        output(name, of_sales, lambda report=report: report(sales.exact_amounts(final)))

    created = cache(lambda: inventory.create_orders(read_table(spark, base, "order_requests"), inventory.loaded_products(spark, base)))
    orders = output("orders", of_orders, lambda: created()[0])
    items = output("order_items", of_orders, lambda: created()[1])
    output("inventory_status", inputs_digest(spark, base, ("stock_levels", "product_listings", "warehouses")), lambda: inventory.inventory_status_report(spark, base))
    output("top_selling_products", of_orders, lambda: inventory.top_selling_products(items, inventory.loaded_products(spark, base)))
    output("customer_order_summary", f"{of_orders} {inputs_digest(spark, base, ('shoppers',))}",
           lambda: inventory.customer_order_summary(orders, inventory.loaded_customers(spark, base)))

    archived = []
    for name, inputs in made_from.items():
        source = ledger.entry(name, inputs)["path"]
        path = f"{ARCHIVE_PREFIX}/{run_date:%Y/%m/%d}/{name}.parquet"
        copy = ledger.finish(path, source, lambda source=source: spark.read.parquet(source), f"{ledger.root}/archive/{path}")
        archived.append((name, copy["row_count"], path))
    return spark.createDataFrame(archived, "output_name string, row_count long, archive_path string")


def retail_nightly_run(spark: SparkSession, base: str) -> DataFrame:
    """One whole nightly run in a new folder under the shared checkpoint folder."""
    return run_nightly(spark, base, new_run_dir(spark, "nightly"), CLOSING_DATE)
