"""DuckDB SQL stating the buying reports and the reference audit, used by the tests to check the Spark jobs."""

from emporia.plans.references import PARENT_KEYS, REFERENCES
from emporia.plans.sales_sql import SALES_CLEAN_STRICT

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM ({SALES_CLEAN_STRICT}) WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
t AS (SELECT count(DISTINCT order_id) AS t FROM b),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS k
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, k AS orders_together, k / t AS support, k / na.n AS confidence_a_to_b, k / nb.n AS confidence_b_to_a,
  (k / t) / ((na.n / t) * (nb.n / t)) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b, t
"""

CUSTOMER_RETENTION = f"""
WITH s AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS m FROM ({SALES_CLEAN_STRICT})
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM s GROUP BY customer_id),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, m)::INT AS months_since, count(DISTINCT customer_id) AS active_customers,
  cohort_size, count(DISTINCT customer_id) / cohort_size AS retention
FROM s JOIN c USING (customer_id) JOIN z USING (cohort_month) GROUP BY cohort_month, m, cohort_size
"""


def _reference(table: str, column: str, parent: str) -> str:
    source = "(SELECT unnest(items).product_id AS k FROM order_requests)" if "." in column else f"(SELECT {column} AS k FROM {table})"
    orphan = f"k IS NOT NULL AND k NOT IN (SELECT {PARENT_KEYS[parent]} FROM {parent} WHERE {PARENT_KEYS[parent]} IS NOT NULL)"
    return f"""SELECT '{table}.{column}' AS reference, '{parent}' AS parent_table, count(*) AS row_count,
      count(*) FILTER (WHERE k IS NULL) AS null_keys, count(*) FILTER (WHERE {orphan}) AS orphan_rows,
      count(DISTINCT k) FILTER (WHERE {orphan}) AS orphan_keys FROM {source}"""


ORPHAN_KEY_AUDIT = " UNION ALL ".join(_reference(t, c, parent) for t, columns in REFERENCES.items() for c, parent in columns)
