"""emporia: batch and streaming retail analytics on Spark DataFrames.

The package turns landed retail data (sales lines, customers, products, stock,
order requests, till transactions, road incidents and taxi trips) into cleaned
tables, reports and archives. Every operator is a DataFrame-to-DataFrame
function built from Spark's public API, so Catalyst plans the work and the
same code runs on a laptop or a large cluster.

Subpackages:

- ``functions``: column expressions (text parsing, title case, tiers, ...).
- ``sources``: readers and writers (typed CSV, inferred CSV, JSON sections,
  zstd and partitioned Parquet).
- ``operators``: generic relational building blocks (dedup, impute, group
  means, dense ranks, profiles, slices).
- ``plans``: the domain jobs (sales, inventory, tills, incidents, taxi trips,
  file archive, forecasting and anomaly flags).
- ``streaming``: incremental ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
