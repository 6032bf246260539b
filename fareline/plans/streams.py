"""Streaming jobs run over the stored stream tables (available-now trigger).

Each run keeps its checkpoints and outputs in a fresh folder under the
session's checkpoint root and returns the job's final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.session import new_work_dir, use_utc
from fareline.streaming import counting
from fareline.streaming import records as record_stream


def _table(root: str, name: str) -> str:
    """A stored table as a stream source, be it one file or a folder of part files.

    A stream takes a plain path for a folder; a pattern may name either.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def minute_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """The live counting job: stagger-window counts appended as windows close."""
    use_utc(spark)
    out = new_work_dir(spark, "minute_count_stream")
    return counting.run_minute_count_stream(spark, _table(root, "trip_event_stream"), out)


def minute_counts_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Append-mode minute counts behind a 10-minute pickup-time watermark."""
    use_utc(spark)
    out = new_work_dir(spark, "minute_counts_watermarked")
    return counting.run_watermarked_counts(spark, _table(root, "trip_event_stream"), out)


def live_pickup_index_stream(spark: SparkSession, root: str) -> DataFrame:
    """The record-processing job: responses, counts and the live pickup set."""
    use_utc(spark)
    out = new_work_dir(spark, "live_pickup_index")
    return record_stream.run_live_pickup_index(spark, _table(root, "record_batches"), out)
