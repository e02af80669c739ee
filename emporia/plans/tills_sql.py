"""DuckDB SQL stating the till reports, used by the tests to check the Spark jobs."""

LOADED_PRODUCTS = """
WITH s AS (SELECT *, row_number() OVER () AS rn FROM product_listings),
f AS (SELECT * FROM s WHERE product_name IS NOT NULL AND unit_price IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY rn DESC) AS k FROM f)
SELECT product_id, product_name, category, unit_price, supplier_id, created_at, brand FROM l WHERE k = 1
"""

TXN_METRICS = """
SELECT transaction_id, product_id, store_id, quantity, price, price * quantity AS revenue, price * 0.05 AS tax,
  CAST(sum(quantity) OVER (PARTITION BY product_id) AS BIGINT) AS total_prod_vol
FROM pos_txns
"""

STORE_REVENUE = "SELECT store_id, sum(price) AS total_store_revenue FROM pos_txns GROUP BY store_id"

STORE_METRICS = """
SELECT store_id, CAST(sum(quantity) AS BIGINT) AS total_items,
  CAST(coalesce(sum(CASE WHEN price > 100 THEN quantity END), 0) AS BIGINT) AS bulk_expensive_items,
  avg(price * quantity) AS avg_transaction_value
FROM pos_txns GROUP BY store_id
"""

CATEGORY_REVENUE = f"""
WITH p AS ({LOADED_PRODUCTS})
SELECT p.category, coalesce(sum(t.quantity * p.unit_price), 0.0) AS category_total
FROM pos_txns t LEFT JOIN p ON t.product_id = p.product_id GROUP BY p.category
"""

CATEGORY_TXN_FILTER = f"""
WITH p AS ({LOADED_PRODUCTS})
SELECT t.transaction_id, t.product_id, t.store_id, t.quantity, t.price, t.txn_ts, t.received_at, p.category, p.brand
FROM pos_txns t JOIN p ON t.product_id = p.product_id WHERE p.category = 'Electronics'
"""

BRAND_BENCHMARK = f"""
WITH p AS ({LOADED_PRODUCTS}),
f AS (
  SELECT t.transaction_id AS order_id, t.price * t.quantity AS amount, p.category, p.brand, s.city
  FROM pos_txns t LEFT JOIN p ON t.product_id = p.product_id LEFT JOIN stores s ON t.store_id = s.store_id),
k AS (SELECT * FROM f WHERE category = 'Electronics')
SELECT order_id, city, brand, amount, avg(amount) OVER (PARTITION BY brand) AS brand_avg_sale FROM k
"""

STORE_VS_GLOBAL_AVG = """
SELECT store_id, (SELECT avg(price) FROM pos_txns) AS global_avg, avg(price) OVER (PARTITION BY store_id) AS store_avg
FROM pos_txns
"""

REGION_SALES_SHARE = """
WITH r AS (
  SELECT s.region, sum(t.price * t.quantity) AS regional_total
  FROM pos_txns t LEFT JOIN stores s ON t.store_id = s.store_id GROUP BY s.region)
SELECT region, regional_total, regional_total / sum(regional_total) OVER () AS share FROM r
"""

TXN_PARTITIONED_WRITE = """
SELECT transaction_id, product_id, store_id, quantity, price, txn_ts, received_at, CAST(txn_ts AS DATE) AS txn_date
FROM pos_txns
"""

TXN_PARTITION_READ = f"""
SELECT * FROM ({TXN_PARTITIONED_WRITE}) WHERE txn_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
"""

TILL_STREAM_DEDUP = "SELECT DISTINCT ON (transaction_id) * FROM pos_txns"

TILL_STREAM_HOURLY_REVENUE = """
WITH u AS (SELECT DISTINCT ON (transaction_id) * FROM pos_txns)
SELECT store_id, date_trunc('hour', txn_ts) AS hour_start, count(*) AS txn_count, sum(price * quantity) AS revenue
FROM u GROUP BY store_id, date_trunc('hour', txn_ts)
"""

LATE_TILL_ARRIVALS = """
WITH u AS (SELECT DISTINCT ON (transaction_id) *,
    CAST(trunc((epoch_us(received_at) - epoch_us(txn_ts)) / 60000000.0) AS BIGINT) AS delay FROM pos_txns)
SELECT store_id, count(*) AS transactions, count(*) FILTER (WHERE delay > 60) AS late,
  count(*) FILTER (WHERE delay > 60) / count(*) AS late_share, max(delay) AS max_delay_minutes
FROM u GROUP BY store_id
"""

TILL_SALES_CUBE = f"""
WITH t AS (SELECT DISTINCT transaction_id, store_id, product_id, quantity, price, date_trunc('month', txn_ts)::DATE AS month FROM pos_txns),
s AS (SELECT region, category, month, quantity, price FROM t LEFT JOIN stores USING (store_id) LEFT JOIN ({LOADED_PRODUCTS}) USING (product_id))
SELECT CASE grouping(region, category, month) WHEN 0 THEN 'region,category,month' WHEN 1 THEN 'region,category' WHEN 2 THEN 'region,month'
    WHEN 3 THEN 'region' WHEN 4 THEN 'category,month' WHEN 5 THEN 'category' WHEN 6 THEN 'month' ELSE 'total' END AS grouped_by,
  region, category, month, count(*) AS transactions, sum(quantity)::BIGINT AS units, sum(price * quantity) AS revenue
FROM s GROUP BY CUBE (region, category, month)
"""
