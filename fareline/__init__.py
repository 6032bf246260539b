"""fareline: taxi and for-hire-vehicle trip analytics on Spark.

Batch ETL of raw trip feeds into a canonical partitioned trip table, daily and
hourly demand rollups, market-share analysis, dashboard series, live stream
counting, record processing, radius search and zone geometry -- all written as
DataFrame / Structured Streaming jobs so Catalyst plans them and the work
scales with the cluster.
"""

__all__ = ["session"]
