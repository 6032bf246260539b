"""Runnable jobs: each takes ``(spark, root)`` where ``root`` holds the stored
tables (``<root>/<table>.parquet``), reads what it needs and returns the
result DataFrame.  Reference SQL for DuckDB sits beside the job it checks."""
