"""Rollups that charts and dashboard SQL read instead of raw feeds.

The daily rollup is kept per load (cab type and source month), as the feed imports write it
beside the trips.  Where no import keeps one, it is built from the raw tables on first use
and read from then on; so is the table of live minute counts.  A rollup is built again once
any file of its tables has changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import events, rollups
from fareline.plans.common import canonical
from fareline.plans.live import stream_records
from fareline.session import new_work_dir, use_utc
from fareline.sources.tables import table_path
from fareline.sources.writers import write_daily

FEED_TABLES = ("yellow_trips_raw", "green_trips_raw", "fhv_trips_raw")


def _version(spark: SparkSession, root: str, tables: tuple[str, ...]) -> str:
    """A digest of the tables' file names, sizes and times; reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load([table_path(root, t) for t in tables])
    part = F.concat_ws(":", "_metadata.file_path", "_metadata.file_size", F.unix_micros("_metadata.file_modification_time"))
    return files.agg(F.sha2(F.array_join(F.sort_array(F.collect_list(part)), ","), 256)).first()[0]


def _built_once(spark: SparkSession, root: str, tables: tuple[str, ...], name: str, build: Callable[[str], None]) -> str:
    """The folder that ``build`` has written for the tables' present version, in this session or now."""
    setting = f"fareline.{name}.{_version(spark, root, tables)}"
    folder = spark.conf.get(setting, None)
    if folder is None:
        folder = new_work_dir(spark, name)
        build(folder)
        spark.conf.set(setting, folder)
    return folder


def daily_rollup(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Trips per cab type, date and zone, summed over the loads of a stored daily rollup.

    ``stored``: the rollup that imports keep; by default one built from the raw tables under
    ``root``.  Its files are sorted by date, so a chart's date range skips most of them.
    """
    use_utc(spark)
    if stored is None:
        stored = _built_once(spark, root, FEED_TABLES, "daily_rollup", lambda folder: write_daily(
            rollups.daily_rollup_by_load(canonical(spark, root)), folder))
    loads = spark.read.schema("date date, pickup_location_id int, trips long, cab_type string, source_month string").parquet(stored)
    return loads.groupBy("cab_type", "date", "pickup_location_id").agg(F.sum("trips").alias("trips"))


def live_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stagger-window counts of the live stream, stored on first use."""
    use_utc(spark)
    return spark.read.parquet(_built_once(spark, root, ("trip_event_stream",), "live_minute_counts", lambda folder: (
        events.stagger_counts(events.parse_trip_events(stream_records(spark, root))).write.parquet(folder))))
