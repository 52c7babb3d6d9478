"""Membership analytics for a shop selling a paid fast-delivery membership, on Spark.

Every report is a function of Spark DataFrames (or a folder of tables) and an explicit
reporting day, built from Spark SQL built-in functions so that Catalyst can prune columns,
push filters into the Parquet scans and keep the work inside whole-stage code generation.

Layout:

* ``memberlens.sources``   -- table schemas, schema-checked reads, shard-range reads.
* ``memberlens.functions`` -- column helpers: local (UTC+7) dates, ISO-week keys, package labels.
* ``memberlens.operators`` -- reusable relational building blocks (null-aware anti-join,
  window-to-day range joins, distinct counts under several conditions, interval merging,
  replacement-chain walking, tagged metric rows).
* ``memberlens.plans``     -- the reports and jobs themselves.
* ``memberlens.streaming`` -- Structured Streaming versions of the running counters.
"""

from memberlens.sources.tables import ShopTables

__all__ = ["ShopTables"]
