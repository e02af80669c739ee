"""Order entry and stock: master-data loads, priced orders and inventory reports.

Master tables are kept in slices by key (:mod:`emporia.sources.keyed`). A load
rewrites only the slices that hold its keys; the later row in landed order wins
within a batch, and reloading the same batch leaves the table unchanged. The
stock table is append-only. Rows that break a required field go to a
``<table>_rejects`` dataset.

Orders are priced in bulk: request items are exploded and joined to the
product table once, instead of one lookup per item. Order ids are computed
from the request id, so an order's lines carry their order id without a
second join. One commit record publishes the orders and lines of a batch, so an
order and its lines become visible together.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporia.functions.money import exact_mean
from emporia.operators.keys import assign_consecutive_keys
from emporia.operators.rows import one_row_per_key
from emporia.plans.sales import clean_sales
from emporia.session import materialized, new_run_dir
from emporia.sources.keyed import COMMITS, IDENTITY, SLICE, read_existing, read_slices, renew_slices, slice_of, table_state, upsert, with_identity
from emporia.sources.tables import ROW_ORDER, drop_row_order, read_table

BATCH = "batch_id"
ATTEMPT = "attempt"
PENDING = "PENDING"

SUPPLIER_COLUMNS = ["supplier_id", "supplier_name", "contact_email", "city", "created_at"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "unit_price", "supplier_id", "created_at"]
WAREHOUSE_COLUMNS = ["warehouse_id", "warehouse_name", "location"]
STOCK_COLUMNS = ["inventory_id", "product_id", "warehouse_id", "stock_quantity", "updated_at"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "city"]
ORDER_COLUMNS = ["request_id", "order_id", "customer_id", "order_status", "total_amount", "created_at"]


def _now_ntz(now: dt.datetime | None) -> Column:
    instant = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(instant.replace(tzinfo=None)).cast("timestamp_ntz")


# --------------------------------------------------------------------------- table maintenance


def append(batch: DataFrame, target: str) -> None:
    """Append ``batch`` to the table at ``target`` (created if absent); a rerun appends again."""
    batch.write.mode("append").parquet(target)


def split_required(batch: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every required field set, rows breaking a NOT NULL rule)."""
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    return batch.filter(ok), batch.filter(~ok)


def _content_id(rows: DataFrame) -> str:
    """A name for a set of rows that depends only on what they hold."""
    rows = drop_row_order(rows)
    count, digest = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))).first()
    return f"{count}_{digest or 0}"


def _write_rejects(rejects: DataFrame, target: str, batch_id: str) -> None:
    """Keep the rejects of a batch beside those of others; only a batch with the same id replaces them."""
    rejects.write.mode("overwrite").parquet(f"{target}_rejects/{BATCH}={batch_id}")


# --------------------------------------------------------------------------- master data loads


def load_suppliers(
    spark: SparkSession, batch: DataFrame, target: str, now: dt.datetime | None = None, batch_id: str | None = None
) -> DataFrame:
    """Suppliers need a name; a missing ``created_at`` takes the load time."""
    rows = batch.withColumn("created_at", F.coalesce(F.col("created_at").cast("timestamp_ntz"), _now_ntz(now)))
    ok, bad = split_required(rows, ["supplier_name"])
    _write_rejects(drop_row_order(bad), target, batch_id or _content_id(split_required(batch, ["supplier_name"])[1]))
    return upsert(spark, ok, target, ["supplier_id"], SUPPLIER_COLUMNS)


def load_products(
    spark: SparkSession, batch: DataFrame, target: str, now: dt.datetime | None = None, batch_id: str | None = None
) -> DataFrame:
    """Products need a name and a price; the later listing of an id replaces the earlier one.

    The table also keeps ``brand`` for the till reports.
    """
    rows = batch.withColumn("created_at", F.coalesce(F.col("created_at").cast("timestamp_ntz"), _now_ntz(now)))
    ok, bad = split_required(rows, ["product_name", "unit_price"])
    _write_rejects(drop_row_order(bad), target, batch_id or _content_id(split_required(batch, ["product_name", "unit_price"])[1]))
    return upsert(spark, ok, target, ["product_id"], PRODUCT_COLUMNS + ["brand"])


def apply_product_changes(spark: SparkSession, changes: DataFrame, target: str, batch_id: str) -> DataFrame:
    """Apply updates and deletes to the product table at ``target``; returns the table.

    ``changes`` has ``sequence``, ``product_id``, ``action`` ('update' or
    'delete') and ``unit_price``, and takes effect in order of ``sequence``:
    a product takes the price of its last update, and a delete removes it.
    Changes of products that the table does not hold at that point, updates
    without a price and unknown actions go to ``<table>_change_rejects``
    under ``batch_id``. Prices are amounts, so a batch that is applied again
    leaves the table as it is, and the rejects of its first run stay.
    """
    state = table_state(spark, target)
    if state is None:
        raise ValueError(f"there is no product table at {target}")
    own_slice = slice_of(["product_id"], state.slices, F.lit(""))
    renewed = [r[0] for r in changes.select(F.col("product_id").cast(state.schema["product_id"].dataType)).select(own_slice).distinct().collect()]
    table = read_slices(spark, target, state, renewed)
    deletes, updates = F.col("action") == "delete", (F.col("action") == "update") & F.col("unit_price").isNotNull()
    valid = F.coalesce(deletes | updates, F.lit(False))
    net = changes.where(valid).groupBy("product_id").agg(
        F.min(F.when(deletes, F.col("sequence"))).alias("deleted_at"),
        F.max_by("unit_price", F.when(updates, F.col("sequence"))).alias("new_price"),
    )
    rejects = f"{target}_change_rejects/{BATCH}={batch_id}"
    if read_existing(spark, rejects) is None:
        held = net.join(table.select("product_id"), "product_id", "left_semi").select("product_id", "deleted_at", F.lit(True).alias("held"))
        late = F.col("sequence") > F.col("deleted_at")
        applied = valid & F.coalesce("held", F.lit(False)) & ~F.coalesce(late, F.lit(False))
        changes.join(held, "product_id", "left").where(~applied).select(*changes.columns).write.mode("overwrite").parquet(rejects)
    changed = table.join(net, "product_id", "left").where(F.col("deleted_at").isNull())
    changed = changed.withColumn("unit_price", F.coalesce("new_price", "unit_price")).select(*table.columns)
    placed = with_identity(changed, ["product_id"], table.columns).withColumn(SLICE, slice_of(["product_id"], state.slices)).drop(IDENTITY)
    return renew_slices(spark, placed, target, state, state.slices, renewed)


def load_warehouses(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Warehouses have no required field."""
    return upsert(spark, batch, target, ["warehouse_id"], WAREHOUSE_COLUMNS)


def load_customers(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Customers have no required field; a later re-registration of an id replaces the earlier one."""
    return upsert(spark, batch, target, ["customer_id"], CUSTOMER_COLUMNS)


def load_stock(spark: SparkSession, batch: DataFrame, target: str, now: dt.datetime | None = None) -> DataFrame:
    """Stock records are appended as given; a missing ``updated_at`` takes the load time."""
    rows = batch.withColumn("updated_at", F.coalesce(F.col("updated_at").cast("timestamp_ntz"), _now_ntz(now)))
    append(rows.select(*STOCK_COLUMNS), target)
    return spark.read.parquet(target)


# --------------------------------------------------------------------------- orders


def request_items(requests: DataFrame, outer: bool = False) -> DataFrame:
    """One row per item of each request with its 0-based ``item_position``.

    With ``outer`` a request with an empty or NULL item list keeps one row with NULL item fields.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    cols = ["request_id"] + (["customer_id"] if outer else [])
    exploded = requests.select(*cols, explode("items").alias("item_position", "item"))
    return exploded.select(
        *cols,
        F.col("item_position").cast("int").alias("item_position"),
        F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"),
    )


def price_order_lines(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Items of known products priced at the product's current ``unit_price``; unknown products are skipped."""
    prices = products.select("product_id", "unit_price")
    return request_items(requests).join(prices, "product_id", "inner").select(
        "request_id", "item_position", "product_id", "quantity", "unit_price"
    )


def order_id_of(request_id: Column, requests: DataFrame, first_id: Column | int = 1) -> Column:
    """Order id as a function of the request id: ``first_id + (request_id - min request id)``."""
    low = requests.select(F.min("request_id")).scalar()
    first = first_id if isinstance(first_id, Column) else F.lit(first_id)
    return (first + request_id - low).cast("bigint")


def create_orders(
    requests: DataFrame,
    products: DataFrame,
    now: dt.datetime | None = None,
    first_order_id: Column | int = 1,
    first_item_id: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """(orders, order_items) for a batch of requests.

    One PENDING order per request, even with no valid item; ``total_amount``
    is the sum of ``unit_price * quantity`` over priced lines with a
    quantity, 0 when there is none. Stock is neither checked nor reduced.
    Lines get consecutive ``order_item_id`` keys from ``first_item_id`` in
    (order, position) order.
    """
    prices = products.select("product_id", "unit_price")
    priced = request_items(requests, outer=True).join(prices, "product_id", "left")
    amount = F.when(F.col("quantity").isNotNull(), F.col("unit_price") * F.col("quantity"))
    orders = priced.groupBy("request_id").agg(
        F.any_value("customer_id").alias("customer_id"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
    )
    order_id = order_id_of(F.col("request_id"), requests, first_order_id)
    orders = orders.select(
        "request_id",
        order_id.alias("order_id"),
        "customer_id",
        F.lit(PENDING).alias("order_status"),
        F.col("total_amount").cast("double").alias("total_amount"),
        _now_ntz(now).alias("created_at"),
    )
    items = price_order_lines(requests, products).withColumn("order_id", order_id_of(F.col("request_id"), requests, first_order_id))
    items = assign_consecutive_keys(
        items.select("order_id", "request_id", "item_position", "product_id", "quantity", "unit_price"),
        "order_item_id",
        ["order_id", "item_position"],
        start=first_item_id,
    )
    return orders, items


def write_orders(orders: DataFrame, items: DataFrame, root: str, batch_id: str) -> None:
    """Write orders and lines of a batch, then publish both with one commit record.

    Every attempt has folders of its own, so a retry that stops half-way
    leaves the batch as it was; once committed, it replaces the batch.
    """
    spark, attempt = orders.sparkSession, f"a{uuid.uuid4().hex}"
    items.write.parquet(f"{root}/order_items/{BATCH}={batch_id}/{ATTEMPT}={attempt}")
    orders.write.parquet(f"{root}/orders/{BATCH}={batch_id}/{ATTEMPT}={attempt}")
    commits = read_existing(spark, f"{root}/orders{COMMITS}")
    number = 0 if commits is None else commits.where(F.col(BATCH) == batch_id).count()
    record = spark.createDataFrame([(batch_id, attempt, number)], f"{BATCH} string, {ATTEMPT} string, number bigint")
    record.write.mode("append").parquet(f"{root}/orders{COMMITS}")


def read_orders(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(orders, order_items) of the last committed attempt of each batch."""
    commits = spark.read.parquet(f"{root}/orders{COMMITS}")
    current = commits.groupBy(BATCH).agg(F.max_by(ATTEMPT, "number").alias(ATTEMPT)).select(ATTEMPT)
    return tuple(
        spark.read.parquet(f"{root}/{name}").join(current, ATTEMPT, "left_semi").drop(BATCH, ATTEMPT) for name in ("orders", "order_items"))


def next_id(spark: SparkSession, path: str, key: str) -> int:
    """One more than the largest ``key`` stored at ``path`` (1 for a new table)."""
    try:
        row = spark.read.parquet(path).agg(F.max(key)).first()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return 1
        raise
    return 1 if row is None or row[0] is None else int(row[0]) + 1


def next_order_id(spark: SparkSession, root: str) -> int:
    return next_id(spark, f"{root}/orders", "order_id")


# --------------------------------------------------------------------------- reports


def inventory_status(stock: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Every stock record of a known product in a known warehouse, with both names; not summed."""
    return (
        stock.join(products.select("product_id", "product_name"), "product_id", "inner")
        .join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id", "inner")
        .select("inventory_id", "product_name", "warehouse_name", "stock_quantity")
    )


def top_selling_products(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units ordered per product name (namesakes merge), largest first."""
    return (
        order_lines.join(products.select("product_id", "product_name"), "product_id", "inner")
        .groupBy("product_name")
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"))
        .orderBy(F.desc("units_sold"), F.asc("product_name"))
    )


def customer_order_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Total order value per customer name over every order; customers without orders are absent."""
    return (
        orders.join(customers.select("customer_id", "customer_name"), "customer_id", "inner")
        .groupBy("customer_name")
        .agg(F.sum("total_amount").alias("total_spent"))
    )


def current_stock(stock: DataFrame) -> DataFrame:
    """Latest record per (product, warehouse) — latest ``updated_at``, then larger id — summed per product.

    Two grouped aggregates; the first collapses each pair map-side, so a
    product with very many records costs no more than a pair count per task.
    """
    latest = stock.groupBy("product_id", "warehouse_id").agg(
        F.max_by("stock_quantity", F.struct("updated_at", "inventory_id")).alias("stock_quantity")
    )
    return latest.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("warehouses"), F.sum("stock_quantity").alias("stock_on_hand")
    )


def stock_changes(stock: DataFrame) -> DataFrame:
    """Stock records as changes of a product's total stock: ``product_id``, ``at`` and ``change``.

    Each record replaces the one before it in the same warehouse. Records are
    ordered within a day only; the stock at the start of a day comes from the
    last record of each earlier day, so a busy shelf is spread over tasks.
    """
    shelf = ["product_id", "warehouse_id"]
    rows = stock.select(
        *shelf, F.to_date("updated_at").alias("day"), F.col("updated_at").alias("at"), "inventory_id",
        F.coalesce("stock_quantity", F.lit(0)).alias("level"),
    )
    days = rows.groupBy(*shelf, "day").agg(F.max_by("level", F.struct("at", "inventory_id")).alias("closing"))
    days = days.select(
        *[F.col(c).alias(f"_{c}") for c in [*shelf, "day"]],
        F.lag("closing", 1, 0).over(Window.partitionBy(*shelf).orderBy("day")).alias("opening"),
    )
    same = [rows[c].eqNullSafe(days[f"_{c}"]) for c in [*shelf, "day"]]
    before = F.lag("level").over(Window.partitionBy(*shelf, "day").orderBy("at", "inventory_id"))
    return rows.join(days, same).select("product_id", "at", (F.col("level") - F.coalesce(before, F.col("opening"))).alias("change"))


def check_stock_at_request(requests: DataFrame, stock: DataFrame) -> DataFrame:
    """Per request and product, the quantity asked for and the stock on record at that moment.

    Stock is the sum over warehouses of each one's latest record up to the
    request (NULL counts as 0). Requests and stock changes are merged into
    one timeline per product, and the stock is the running total of the
    changes: no request is paired with all records of its product. Timelines
    are cut into days, each starting from the total of the days before.
    """
    items = requests.select("request_id", F.col("requested_at").alias("at"), F.explode("items").alias("item"))
    asked = (
        items.where(F.col("item.product_id").isNotNull() & (F.col("item.quantity") > 0))
        .groupBy("request_id", F.col("item.product_id").alias("product_id"))
        .agg(F.sum("item.quantity").alias("requested_quantity"), F.any_value("at").alias("at"))
    )
    timeline = stock_changes(stock).unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    timeline = materialized(timeline.where(F.col("product_id").isNotNull()), "stock_timeline")
    days = timeline.groupBy("product_id", "day").agg(F.coalesce(F.sum("change"), F.lit(0)).alias("change"))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("product_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("opening"))
    # The frame ends with the last change at the very moment of the request.
    so_far = F.coalesce(F.sum("change").over(Window.partitionBy("product_id", "day").orderBy("at")), F.lit(0))
    known = timeline.withColumn("so_far", so_far).where(F.col("request_id").isNotNull()).join(days, ["product_id", "day"])
    return known.select(
        "request_id", "product_id", "requested_quantity", (F.col("opening") + F.col("so_far")).alias("stock_at_request")
    ).withColumn("in_stock", F.col("stock_at_request") >= F.col("requested_quantity"))


def supplier_catalog_coverage(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier id of the product table (NULL its own row): products listed, products with a
    category, their exact mean unit price, and the supplier's name when the supplier table knows it.
    """
    per = products.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("category").alias("categorized"),
        exact_mean(F.col("unit_price")).alias("avg_unit_price"),
    )
    names = suppliers.select("supplier_id", "supplier_name")
    return per.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", F.col("supplier_name").isNotNull().alias("known_supplier"),
        "products", "categorized", "avg_unit_price",
    )


def stock_by_warehouse(stock: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Current stock per warehouse: the latest record per (product, warehouse), summed per warehouse.

    ``products`` counts the pairs, ``stock_on_hand`` sums their quantities
    (NULLs ignored), ``negative_records`` counts latest records below zero.
    Unknown warehouses are kept with a NULL name.
    """
    latest = stock.groupBy("product_id", "warehouse_id").agg(
        F.max_by("stock_quantity", F.struct("updated_at", "inventory_id")).alias("stock_quantity")
    )
    per = latest.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("stock_quantity").alias("stock_on_hand"),
        F.count_if(F.col("stock_quantity") < 0).alias("negative_records"),
    )
    return per.join(warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id", "left").select(
        "warehouse_id", "warehouse_name", "products", "stock_on_hand", "negative_records"
    )


def inventory_utilization(stock: DataFrame, clean_lines: DataFrame) -> DataFrame:
    """Stock set against sales per product.

    ``stock_on_hand`` is the current stock (:func:`current_stock`);
    ``units_sold`` sums strictly cleaned sales; ``sell_through`` is
    units_sold / (units_sold + stock_on_hand); ``avg_daily_units`` spreads
    units over the days the sales table spans; ``days_of_cover`` is
    stock_on_hand / avg_daily_units. Products seen in only one side are kept.
    """
    on_hand = current_stock(stock).select("product_id", "stock_on_hand")
    dated = clean_lines.where(F.col("product_id").isNotNull())
    span = dated.select(
        (F.datediff(F.max("order_date"), F.min("order_date")) + 1).cast("double")
    ).scalar()
    sold = dated.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    both = on_hand.join(sold, "product_id", "full_outer")
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    stock_q = F.col("stock_on_hand")
    daily = F.try_divide(units.cast("double"), span)
    return both.select(
        "product_id",
        stock_q.alias("stock_on_hand"),
        units.alias("units_sold"),
        F.try_divide(units.cast("double"), (units + F.coalesce(stock_q, F.lit(0))).cast("double")).alias(
            "sell_through"
        ),
        daily.alias("avg_daily_units"),
        F.try_divide(stock_q.cast("double"), daily).alias("days_of_cover"),
    )


# --------------------------------------------------------------------------- whole job


def run_inventory_orders(
    spark: SparkSession, base: str, root: str, now: dt.datetime | None = None, batch_id: str | None = None
) -> dict[str, DataFrame]:
    """Load master data, create priced orders from requests and write the three reports under ``root``.

    Returns the tables and reports by name. Master loads are upserts, so a
    rerun of the same batches does not duplicate master rows; stock is
    appended again by design.
    """
    bid = batch_id or uuid.uuid4().hex
    suppliers = load_suppliers(spark, read_table(spark, base, "supply_firms", with_row_order=True), f"{root}/suppliers", now, bid)
    products = load_products(
        spark, read_table(spark, base, "product_listings", with_row_order=True), f"{root}/products", now, bid
    )
    warehouses = load_warehouses(spark, read_table(spark, base, "warehouses", with_row_order=True), f"{root}/warehouses")
    stock = load_stock(spark, read_table(spark, base, "stock_levels"), f"{root}/inventory", now)
    customers = load_customers(spark, read_table(spark, base, "shoppers", with_row_order=True), f"{root}/customers")
    requests = read_table(spark, base, "order_requests")
    orders, items = create_orders(
        requests, products, now, next_order_id(spark, root), next_id(spark, f"{root}/order_items", "order_item_id")
    )
    write_orders(orders, items, root, bid)
    orders, items = read_orders(spark, root)
    reports = {
        "inventory_status": inventory_status(stock, products, warehouses),
        "top_selling_products": top_selling_products(items, products),
        "customer_order_summary": customer_order_summary(orders, customers),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{root}/reports/{name}")
    return {
        "suppliers": suppliers,
        "products": products,
        "warehouses": warehouses,
        "inventory": stock,
        "customers": customers,
        "orders": orders,
        "order_items": items,
        **{name: spark.read.parquet(f"{root}/reports/{name}") for name in reports},
    }


# --------------------------------------------------------------------------- reports over a data folder


def _loaded_products(spark: SparkSession, base: str) -> DataFrame:
    """The product table as loaded from the landed listings into an empty target (with brand)."""
    listings = read_table(spark, base, "product_listings", with_row_order=True)
    ok, _ = split_required(listings, ["product_name", "unit_price"])
    return one_row_per_key(ok, ["product_id"], F.col(ROW_ORDER), keep="last").select(*PRODUCT_COLUMNS, "brand")


def loaded_products(spark: SparkSession, base: str) -> DataFrame:
    """Public view of the loaded product table with brand, for reports that join products."""
    return _loaded_products(spark, base)


def loaded_customers(spark: SparkSession, base: str) -> DataFrame:
    """The customer table as loaded from the landed registrations into an empty target."""
    shoppers = read_table(spark, base, "shoppers", with_row_order=True)
    return one_row_per_key(shoppers, ["customer_id"], F.col(ROW_ORDER), keep="last").select(*CUSTOMER_COLUMNS)


def supplier_load(spark: SparkSession, base: str) -> DataFrame:
    return load_suppliers(spark, read_table(spark, base, "supply_firms", with_row_order=True), new_run_dir(spark, "suppliers"))


def product_load(spark: SparkSession, base: str) -> DataFrame:
    target = new_run_dir(spark, "products")
    table = load_products(spark, read_table(spark, base, "product_listings", with_row_order=True), target)
    return table.select(*PRODUCT_COLUMNS)


def warehouse_load(spark: SparkSession, base: str) -> DataFrame:
    return load_warehouses(
        spark, read_table(spark, base, "warehouses", with_row_order=True), new_run_dir(spark, "warehouses")
    )


def stock_load(spark: SparkSession, base: str) -> DataFrame:
    return load_stock(spark, read_table(spark, base, "stock_levels"), new_run_dir(spark, "inventory"))


def shopper_load(spark: SparkSession, base: str) -> DataFrame:
    return load_customers(
        spark, read_table(spark, base, "shoppers", with_row_order=True), new_run_dir(spark, "customers")
    )


def order_line_pricing(spark: SparkSession, base: str) -> DataFrame:
    return price_order_lines(read_table(spark, base, "order_requests"), _loaded_products(spark, base))


def order_creation(spark: SparkSession, base: str) -> DataFrame:
    root = new_run_dir(spark, "orders")
    orders, items = create_orders(read_table(spark, base, "order_requests"), _loaded_products(spark, base))
    write_orders(orders, items, root, "0")
    return read_orders(spark, root)[0]


def inventory_status_report(spark: SparkSession, base: str) -> DataFrame:
    landed = read_table(spark, base, "warehouses", with_row_order=True)
    warehouses = one_row_per_key(landed, ["warehouse_id"], F.col(ROW_ORDER), keep="last").select(*WAREHOUSE_COLUMNS)
    return inventory_status(read_table(spark, base, "stock_levels"), _loaded_products(spark, base), warehouses)


def top_selling_products_report(spark: SparkSession, base: str) -> DataFrame:
    products = _loaded_products(spark, base)
    return top_selling_products(price_order_lines(read_table(spark, base, "order_requests"), products), products)


def customer_order_summary_report(spark: SparkSession, base: str) -> DataFrame:
    orders, _ = create_orders(read_table(spark, base, "order_requests"), _loaded_products(spark, base))
    return customer_order_summary(orders, loaded_customers(spark, base))


def inventory_order_run(spark: SparkSession, base: str) -> DataFrame:
    return run_inventory_orders(spark, base, new_run_dir(spark, "inventory_order_run"))["orders"]


def current_stock_by_product(spark: SparkSession, base: str) -> DataFrame:
    return current_stock(read_table(spark, base, "stock_levels"))


def supplier_catalog_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    landed = read_table(spark, base, "supply_firms", with_row_order=True)
    named, _ = split_required(landed, ["supplier_name"])
    suppliers = one_row_per_key(named, ["supplier_id"], F.col(ROW_ORDER), keep="last").select(*SUPPLIER_COLUMNS)
    return supplier_catalog_coverage(_loaded_products(spark, base), suppliers)


def stock_by_warehouse_report(spark: SparkSession, base: str) -> DataFrame:
    landed = read_table(spark, base, "warehouses", with_row_order=True)
    warehouses = one_row_per_key(landed, ["warehouse_id"], F.col(ROW_ORDER), keep="last").select(*WAREHOUSE_COLUMNS)
    return stock_by_warehouse(read_table(spark, base, "stock_levels"), warehouses)


def inventory_utilization_report(spark: SparkSession, base: str) -> DataFrame:
    return inventory_utilization(
        read_table(spark, base, "stock_levels"), clean_sales(read_table(spark, base, "retail_lines"), "strict")
    )


def order_stock_check(spark: SparkSession, base: str) -> DataFrame:
    return check_stock_at_request(read_table(spark, base, "order_requests"), read_table(spark, base, "stock_levels"))
