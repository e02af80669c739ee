"""DuckDB SQL stating the sales reports, used by the tests to check the Spark jobs.

The tables are views under their landed names. Each constant states one
report directly from the landed tables; shared steps are composed from the
fragments below. Landed row order is ``row_number() OVER ()`` of a scan.
"""

_DATE = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST("
    "split_part({c}, '-', 1) || '-' || lpad(split_part({c}, '-', 2), 2, '0') || '-' || "
    "lpad(split_part({c}, '-', 3), 2, '0') AS DATE) END"
)
_INT = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
_DEC = "CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END"
_TRIM = "regexp_replace({c}, '^[\\t\\n\\v\\f\\r\\x{{85}}\\p{{Z}}]+|[\\t\\n\\v\\f\\r\\x{{85}}\\p{{Z}}]+$', '', 'g')"
_TITLE = (
    "CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)', 1), "
    "lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END"
)

DISTINCT_LINES = (
    "SELECT DISTINCT order_id, customer_id, product_id, quantity, price, discount, order_date FROM retail_lines"
)

TYPED_LINES = f"""
SELECT order_id, customer_id, product_id,
  {_INT.format(c='quantity')} AS quantity,
  {_DEC.format(c='price')} AS price,
  {_DEC.format(c='discount')} AS discount,
  order_date
FROM retail_lines
"""

STRICT_CLEAN = f"""
WITH d AS ({DISTINCT_LINES}),
t AS (
  SELECT order_id, customer_id, product_id,
    {_INT.format(c='quantity')} AS quantity,
    {_DEC.format(c='price')} AS price,
    {_DEC.format(c='discount')} AS discount,
    order_date
  FROM d)
SELECT order_id, customer_id, product_id, quantity, price, coalesce(discount, 0.0) AS discount,
  {_DATE.format(c='order_date')} AS order_date
FROM t WHERE quantity > 0 AND price > 0
"""

STRICT_FEATURES = f"""
WITH c AS ({STRICT_CLEAN}),
g AS (
  SELECT *, round(CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(18,6)), 2) AS g FROM c),
a AS (
  SELECT *, round(CAST(g AS DECIMAL(18,2)) * (CAST(discount AS DECIMAL(9,4)) * 0.01), 2) AS da FROM g)
SELECT order_id, customer_id, product_id, quantity, price, discount, order_date,
  CAST(g AS DOUBLE) AS gross_sales, CAST(da AS DOUBLE) AS discount_amount, CAST(g - da AS DOUBLE) AS net_sales,
  CAST(year(order_date) AS INTEGER) AS sales_year, CAST(month(order_date) AS INTEGER) AS sales_month,
  CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
  g - da AS net_exact
FROM a
"""

STRICT_CUSTOMERS = """
WITH s AS (SELECT *, row_number() OVER () AS rn FROM shoppers),
f AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rn) AS k FROM s)
SELECT customer_id, customer_name, coalesce(city, 'Unknown') AS city, state FROM f WHERE k = 1
"""

STRICT_PRODUCTS = """
WITH s AS (SELECT *, row_number() OVER () AS rn FROM product_listings),
f AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY rn) AS k FROM s)
SELECT product_id, product_name, coalesce(category, 'General') AS category, brand, unit_price FROM f WHERE k = 1
"""

STRICT_ENRICHED = f"""
WITH x AS ({STRICT_FEATURES}), c AS ({STRICT_CUSTOMERS}), p AS ({STRICT_PRODUCTS})
SELECT x.order_id, x.customer_id, x.product_id, x.quantity, x.price, x.discount, x.order_date,
  x.gross_sales, x.discount_amount, x.net_sales, x.sales_year, x.sales_month, x.day_of_week,
  c.customer_name, c.city, c.state, p.product_name, p.category, x.net_exact
FROM x LEFT JOIN c ON x.customer_id = c.customer_id LEFT JOIN p ON x.product_id = p.product_id
"""

REPAIR_CLEAN = f"""
WITH d AS ({DISTINCT_LINES}),
t AS (
  SELECT order_id, customer_id, product_id,
    {_DEC.format(c='quantity')} AS quantity,
    {_DEC.format(c='price')} AS price,
    coalesce({_DEC.format(c='discount')}, 0.0) AS discount,
    order_date
  FROM d),
s AS (SELECT median(quantity) AS mq, avg(price) AS mp FROM t)
SELECT order_id, customer_id, product_id,
  coalesce(quantity, (SELECT mq FROM s)) AS quantity,
  coalesce(price, (SELECT mp FROM s)) AS price,
  discount,
  CAST({_DATE.format(c='order_date')} AS TIMESTAMP) AS order_date
FROM t
WHERE coalesce(quantity, (SELECT mq FROM s)) > 0 AND coalesce(price, (SELECT mp FROM s)) > 0
"""

REPAIR_FEATURES = f"""
WITH c AS ({REPAIR_CLEAN})
SELECT *, quantity * price AS gross_amount, quantity * price * discount / 100 AS discount_amount,
  quantity * price - quantity * price * discount / 100 AS net_sales,
  CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
  dayname(order_date) AS day_name, CAST(weekofyear(order_date) AS INTEGER) AS week_number
FROM c
"""

REPAIR_CUSTOMERS = f"""
WITH s AS (SELECT *, row_number() OVER () AS rn FROM shoppers),
f AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rn) AS k FROM s)
SELECT customer_id, {_TITLE.format(c=_TRIM.format(c='customer_name'))} AS customer_name, email,
  coalesce(city, 'Unknown') AS city, state, CAST({_DATE.format(c='signup_date')} AS TIMESTAMP) AS signup_date
FROM f WHERE k = 1
"""

REPAIR_PRODUCTS = f"""
SELECT product_id, {_TRIM.format(c='product_name')} AS product_name, coalesce(category, 'General') AS category,
  brand, unit_price, supplier_id
FROM product_listings
"""

REPAIR_ENRICHED = f"""
WITH x AS ({REPAIR_FEATURES}), c AS ({REPAIR_CUSTOMERS}), p AS ({REPAIR_PRODUCTS})
SELECT x.order_id, x.customer_id, x.product_id, x.quantity, x.price, x.discount, x.order_date,
  x.gross_amount, x.discount_amount, x.net_sales, x.year, x.month, x.day_name, x.week_number,
  c.customer_name, c.city, c.state, c.signup_date, p.product_name, p.category, p.brand
FROM x LEFT JOIN c ON x.customer_id = c.customer_id LEFT JOIN p ON x.product_id = p.product_id
"""

_STRICT_COLS = (
    "order_id, customer_id, product_id, quantity, price, discount, order_date, gross_sales, discount_amount, "
    "net_sales, sales_year, sales_month, day_of_week"
)

SALES_TYPED_READ = TYPED_LINES
SALES_ROW_DEDUP = "SELECT DISTINCT * FROM retail_lines"
SALES_CLEAN_STRICT = STRICT_CLEAN
SALES_CLEAN_REPAIR = REPAIR_CLEAN
SALES_QUARANTINE = f"""
WITH d AS ({DISTINCT_LINES}),
t AS (SELECT *, {_INT.format(c='quantity')} AS q, {_DEC.format(c='price')} AS p FROM d)
SELECT order_id, customer_id, product_id, quantity, price, discount, order_date,
  concat_ws(',', CASE WHEN q IS NULL OR q <= 0 THEN 'quantity' END, CASE WHEN p IS NULL OR p <= 0 THEN 'price' END) AS reason
FROM t WHERE q IS NULL OR q <= 0 OR p IS NULL OR p <= 0
"""
SHOPPER_CLEAN_STRICT = STRICT_CUSTOMERS
SHOPPER_CLEAN_REPAIR = REPAIR_CUSTOMERS
CATALOG_CLEAN_STRICT = STRICT_PRODUCTS
CATALOG_CLEAN_REPAIR = REPAIR_PRODUCTS
SALES_FEATURES_STRICT = f"SELECT {_STRICT_COLS} FROM ({STRICT_FEATURES})"
SALES_FEATURES_REPAIR = REPAIR_FEATURES
SALES_ENRICH_STRICT = f"SELECT * EXCLUDE (net_exact) FROM ({STRICT_ENRICHED})"
SALES_ENRICH_REPAIR = REPAIR_ENRICHED

SALES_KPIS_STRICT = f"""
SELECT CAST(round(sum(net_exact), 2) AS DOUBLE) AS total_sales, count(order_id) AS total_orders,
  CAST(sum(net_exact) AS DOUBLE) / count(net_exact) AS avg_order_value
FROM ({STRICT_ENRICHED})
"""

TOP_CATEGORY = f"""
WITH t AS (SELECT category, sum(CAST(net_sales AS DECIMAL(38,12))) AS total FROM ({REPAIR_ENRICHED})
  WHERE category IS NOT NULL GROUP BY category)
SELECT (SELECT category FROM t ORDER BY total DESC, category ASC LIMIT 1) AS top_category
"""

SALES_KPIS_REPAIR = f"""
WITH e AS ({REPAIR_ENRICHED}),
t AS (SELECT category, sum(CAST(net_sales AS DECIMAL(38,12))) AS total FROM e
  WHERE category IS NOT NULL GROUP BY category)
SELECT CAST(coalesce(round_even(sum(CAST(net_sales AS DECIMAL(38,12))), 2), 0) AS DOUBLE) AS total_sales,
  count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
  CAST(round_even(sum(CAST(net_sales AS DECIMAL(38,12))) / count(net_sales), 2) AS DOUBLE) AS average_order_value,
  (SELECT category FROM t ORDER BY total DESC, category ASC LIMIT 1) AS top_category
FROM e
"""

CUSTOMER_SEGMENTS_STRICT = f"""
WITH s AS (SELECT customer_id, customer_name, round(sum(net_exact), 2) AS t FROM ({STRICT_ENRICHED})
  GROUP BY customer_id, customer_name)
SELECT customer_id, customer_name, CAST(t AS DOUBLE) AS total_spending,
  CASE WHEN t >= 100000 THEN 'PLATINUM' WHEN t >= 50000 THEN 'GOLD' WHEN t >= 10000 THEN 'SILVER' ELSE 'REGULAR' END
    AS customer_segment
FROM s
"""

CUSTOMER_SEGMENTS_REPAIR = f"""
WITH s AS (SELECT customer_id, sum(CAST(net_sales AS DECIMAL(38,12))) AS t FROM ({REPAIR_ENRICHED})
  WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CAST(t AS DOUBLE) AS net_sales,
  CASE WHEN t >= 10000 THEN 'Premium' WHEN t >= 5000 THEN 'Gold' WHEN t >= 1000 THEN 'Silver' ELSE 'Regular' END AS segment
FROM s
"""

MONTHLY_SALES_SUMMARY = f"""
SELECT sales_year, sales_month, CAST(round(sum(net_exact), 2) AS DOUBLE) AS monthly_sales,
  count(order_id) AS total_orders
FROM ({STRICT_ENRICHED}) GROUP BY sales_year, sales_month
"""

MONTHLY_GROWTH = f"""
WITH m AS (SELECT year, month, CAST(sum(CAST(net_sales AS DECIMAL(38,12))) AS DOUBLE) AS net_sales
  FROM ({REPAIR_ENRICHED}) WHERE order_date IS NOT NULL GROUP BY year, month)
SELECT year, month, net_sales,
  CASE WHEN lag(net_sales) OVER (ORDER BY year, month) = 0 THEN NULL
    ELSE (net_sales / lag(net_sales) OVER (ORDER BY year, month) - 1) * 100 END AS growth_rate
FROM m
"""

TOP_PRODUCTS_BY_CATEGORY = f"""
WITH s AS (SELECT category, product_name, sum(net_exact) AS sales FROM ({STRICT_ENRICHED})
  GROUP BY category, product_name),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY category ORDER BY sales DESC) AS INTEGER) AS rank FROM s)
SELECT category, product_name, CAST(sales AS DOUBLE) AS sales, rank FROM r WHERE rank <= 3
"""

PRODUCT_MOVEMENT_STRICT = f"""
SELECT product_id, product_name, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM ({STRICT_ENRICHED}) GROUP BY product_id, product_name
"""

PRODUCT_MOVEMENT_REPAIR = f"""
SELECT product_id, product_name, sum(quantity) AS units_sold
FROM ({REPAIR_ENRICHED}) WHERE product_id IS NOT NULL AND product_name IS NOT NULL
GROUP BY product_id, product_name
"""

CUSTOMER_MONTHLY_SPEND = f"""
SELECT customer_id, sales_year, sales_month, CAST(round(sum(net_exact), 2) AS DOUBLE) AS net_sales,
  count(*) AS lines
FROM ({STRICT_ENRICHED}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id, sales_year, sales_month
"""

SALES_ETL_REPAIR = REPAIR_ENRICHED
SALES_INCREMENTAL_INGEST = SALES_FEATURES_STRICT

CSV_INFERRED_READ = f"""
SELECT order_id, customer_id, product_id,
  CAST(NULLIF(quantity, '') AS DOUBLE) AS quantity, NULLIF(price, '') AS price,
  CAST(NULLIF(discount, '') AS BIGINT) AS discount, NULLIF(order_date, '') AS order_date
FROM retail_lines
"""

CUSTOMER_RFM = f"""
WITH e AS (SELECT * FROM ({STRICT_ENRICHED}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT customer_id, max(order_date) AS last_order_date,
  CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM e)) AS INTEGER) AS recency_days,
  count(DISTINCT order_id) AS orders, count(*) AS lines, CAST(round(sum(net_exact), 2) AS DOUBLE) AS net_sales
FROM e GROUP BY customer_id
"""

MONTHLY_BASKET_SIZE = f"""
WITH e AS (SELECT * FROM ({STRICT_ENRICHED}) WHERE order_date IS NOT NULL AND order_id IS NOT NULL),
m AS (SELECT sales_year, sales_month, count(DISTINCT order_id) AS orders, count(*) AS lines,
  sum(net_exact) AS net FROM e GROUP BY sales_year, sales_month)
SELECT sales_year, sales_month, orders, lines, lines / orders AS lines_per_order,
  CAST(round(net / orders, 2) AS DOUBLE) AS net_per_order
FROM m
"""
