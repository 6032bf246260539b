"""Maintaining the driver position table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import nearby
from fareline.session import new_work_dir


def upsert_positions(spark: SparkSession, pings: DataFrame, out_path: str,
                     current_path: str | None = None) -> DataFrame:
    """Merge ``pings`` into the position table at ``current_path`` and write
    the merged table to ``out_path`` (a new version; the current one is only
    read).  Merging is an upsert keyed on driver id where an older ping never
    overwrites a newer one, so replaying a batch of pings changes nothing."""
    if current_path is None:
        merged = nearby.latest_positions(pings.select(*nearby.PING_COLUMNS))
    else:
        merged = nearby.merge_positions(spark.read.parquet(current_path), pings)
    merged.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def upsert_positions_job(spark: SparkSession, pings: DataFrame, current_path: str | None = None) -> DataFrame:
    """Merge pings into the table at ``current_path`` as a new version in a fresh folder.

    Without a current table, one is built from the first day's pings and the later
    pings are merged into it, as a daily run would.
    """
    if current_path is None:
        current_path = new_work_dir(spark, "driver_positions")
        day = F.to_date("ping_ts")
        first = F.lit(pings.agg(F.min(day)).first()[0])
        upsert_positions(spark, pings.filter(day == first), current_path)
        pings = pings.filter(day > first)
    return upsert_positions(spark, pings, new_work_dir(spark, "driver_positions"), current_path)
