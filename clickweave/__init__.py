"""clickweave: clickstream analytics as composable Spark DataFrame jobs.

Every operator is a plain function that takes and returns DataFrames and
builds its plan from Spark's built-in expressions, so Catalyst can prune
columns, push filters into the Parquet scan and combine aggregates on the
map side.  Python runs only where Spark has no native operator (keyed
timers, user-registered functions), and then through Arrow batches.
"""

__all__ = ["session", "schemas"]
