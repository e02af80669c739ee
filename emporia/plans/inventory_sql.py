"""DuckDB SQL stating the order-entry and stock reports, used by the tests."""

from emporia.plans.tills_sql import LOADED_PRODUCTS


def _last_per_key(table: str, key: str, columns: str, where: str = "TRUE") -> str:
    return f"""
WITH s AS (SELECT *, row_number() OVER () AS rn FROM {table}),
f AS (SELECT * FROM s WHERE {where}),
l AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY rn DESC) AS k FROM f)
SELECT {columns} FROM l WHERE k = 1
"""


SUPPLIER_LOAD = _last_per_key(
    "supply_firms", "supplier_id", "supplier_id, supplier_name, contact_email, city, created_at",
    "supplier_name IS NOT NULL",
)
PRODUCT_LOAD = f"SELECT product_id, product_name, category, unit_price, supplier_id, created_at FROM ({LOADED_PRODUCTS})"
WAREHOUSE_LOAD = _last_per_key("warehouses", "warehouse_id", "warehouse_id, warehouse_name, location")
SHOPPER_LOAD = _last_per_key("shoppers", "customer_id", "customer_id, customer_name, email, city")
STOCK_LOAD = "SELECT inventory_id, product_id, warehouse_id, stock_quantity, updated_at FROM stock_levels"

_ITEMS = """
SELECT request_id, customer_id, i, items[i].product_id AS product_id, items[i].quantity AS quantity
FROM (SELECT request_id, customer_id, items, unnest(generate_series(1, len(items))) AS i
      FROM order_requests WHERE items IS NOT NULL AND len(items) > 0)
"""

ORDER_LINE_PRICING = f"""
WITH e AS ({_ITEMS}), p AS ({LOADED_PRODUCTS})
SELECT e.request_id, CAST(e.i - 1 AS INTEGER) AS item_position, e.product_id, e.quantity, p.unit_price
FROM e JOIN p ON e.product_id = p.product_id
"""

# Order ids and creation times are assigned by the run; the tests compare the other columns.
ORDER_TOTALS = f"""
WITH l AS ({ORDER_LINE_PRICING})
SELECT r.request_id, r.customer_id, 'PENDING' AS order_status,
  coalesce((SELECT sum(l.unit_price * l.quantity) FROM l WHERE l.request_id = r.request_id), 0.0) AS total_amount
FROM order_requests r
"""

INVENTORY_STATUS = f"""
WITH p AS ({LOADED_PRODUCTS}), w AS ({WAREHOUSE_LOAD})
SELECT s.inventory_id, p.product_name, w.warehouse_name, s.stock_quantity
FROM stock_levels s JOIN p ON s.product_id = p.product_id JOIN w ON s.warehouse_id = w.warehouse_id
"""

TOP_SELLING_PRODUCTS = f"""
WITH l AS ({ORDER_LINE_PRICING}), p AS ({LOADED_PRODUCTS})
SELECT p.product_name, CAST(sum(l.quantity) AS BIGINT) AS units_sold
FROM l JOIN p ON l.product_id = p.product_id GROUP BY p.product_name
"""

CUSTOMER_ORDER_SUMMARY = f"""
WITH o AS ({ORDER_TOTALS}), c AS ({SHOPPER_LOAD})
SELECT c.customer_name, sum(o.total_amount) AS total_spent
FROM o JOIN c ON o.customer_id = c.customer_id GROUP BY c.customer_name
"""

CURRENT_STOCK_BY_PRODUCT = """
WITH l AS (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
    ORDER BY updated_at DESC, inventory_id DESC) AS k FROM stock_levels)
SELECT product_id, count(*) AS warehouses, CAST(sum(stock_quantity) AS BIGINT) AS stock_on_hand
FROM l WHERE k = 1 GROUP BY product_id
"""

STOCK_BY_WAREHOUSE = f"""
WITH l AS (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
    ORDER BY updated_at DESC, inventory_id DESC) AS k FROM stock_levels),
p AS (SELECT warehouse_id, count(*) AS products, CAST(sum(stock_quantity) AS BIGINT) AS stock_on_hand,
    count(*) FILTER (WHERE stock_quantity < 0) AS negative_records FROM l WHERE k = 1 GROUP BY warehouse_id),
w AS ({WAREHOUSE_LOAD})
SELECT p.warehouse_id, w.warehouse_name, p.products, p.stock_on_hand, p.negative_records
FROM p LEFT JOIN w ON p.warehouse_id = w.warehouse_id
"""

SUPPLIER_CATALOG_COVERAGE = f"""
WITH p AS ({LOADED_PRODUCTS}), s AS ({SUPPLIER_LOAD}),
g AS (SELECT supplier_id, count(*) AS products, count(category) AS categorized, avg(unit_price) AS avg_unit_price
  FROM p GROUP BY supplier_id)
SELECT g.supplier_id, s.supplier_name, s.supplier_name IS NOT NULL AS known_supplier, g.products, g.categorized,
  g.avg_unit_price
FROM g LEFT JOIN s ON g.supplier_id = s.supplier_id
"""

ORDER_STOCK_CHECK = """
WITH i AS (SELECT request_id, requested_at, unnest(items) AS item FROM order_requests),
a AS (SELECT request_id, requested_at, item.product_id AS product_id, sum(item.quantity)::BIGINT AS requested_quantity
  FROM i WHERE item.product_id IS NOT NULL AND item.quantity > 0 GROUP BY ALL),
l AS (SELECT request_id, product_id, warehouse_id, coalesce(stock_quantity, 0) AS q,
    row_number() OVER (PARTITION BY request_id, product_id, warehouse_id ORDER BY updated_at DESC, inventory_id DESC) AS k
  FROM a JOIN stock_levels USING (product_id) WHERE updated_at <= requested_at),
s AS (SELECT request_id, product_id, sum(q)::BIGINT AS q FROM l WHERE k = 1 GROUP BY ALL)
SELECT request_id, product_id, requested_quantity, coalesce(q, 0) AS stock_at_request, coalesce(q, 0) >= requested_quantity AS in_stock
FROM a LEFT JOIN s USING (request_id, product_id)
"""
