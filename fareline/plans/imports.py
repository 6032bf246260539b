"""Monthly feed loads into the partitioned trips table and its daily rollup.

A load is one feed and one or more source months.  Trips are written with
dynamic partition overwrite, so a load replaces exactly its (feed, source
month) partitions: loading a month again, or months in any order, leaves the
same table.  The daily rollup of a load is computed from the trips just
written (partition-pruned read), not by recomputing the normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareline import schemas
from fareline.functions.parse import source_month
from fareline.operators import normalize, rollups
from fareline.plans import oracle_sql as q
from fareline.plans.common import raw
from fareline.session import new_work_dir
from fareline.sources.tables import deliveries, read_feed_csv
from fareline.sources.writers import clear_months, materialize, read_trips, write_daily, write_trips


FEEDS = ("yellow", "green", "fhv")


def loaded_months(feed_raw: DataFrame) -> list:
    """Distinct source months of a load: a short list of partition values."""
    return [r[0] for r in feed_raw.select(source_month(F.col("source_file"))).distinct().collect()]


def _in_months(month: Column, months: list) -> Column:
    """Whether ``month`` is one of ``months``, which may hold None."""
    found = month.isin(*[m for m in months if m is not None])
    return F.coalesce(found, F.lit(None in months))


def import_feed(spark: SparkSession, feed: str, feed_raw: DataFrame, trips_root: str,
                daily_root: str, months: list | None = None) -> list:
    """Load ``feed`` rows of the given source months (default: all present).

    Returns the months loaded.
    """
    rows = feed_raw
    if months is not None:
        rows = rows.filter(_in_months(source_month(F.col("source_file")), months))
    else:
        months = loaded_months(rows)
    trips = normalize.normalize_feed(rows, feed)
    seen = Observation()  # the months that have trips, noted while these are written
    write_trips(trips.observe(seen, F.collect_set(F.struct("source_month")).alias("months")), trips_root)
    kept = set() if trips.isEmpty() else {r[0] for r in seen.get["months"]}
    clear_months(spark, trips_root, feed, [m for m in months if m not in kept], schemas.CANONICAL_TRIPS)
    written = read_trips(spark, trips_root).filter(F.col("cab_type") == feed)
    daily = rollups.daily_rollup_by_load(written.filter(_in_months(F.col("source_month"), months)))
    write_daily(daily, daily_root)
    clear_months(spark, daily_root, feed, [m for m in months if m not in kept], daily.schema)
    return months


def import_delivered_files(spark: SparkSession, landing_root: str, trips_root: str, daily_root: str,
                           malformed_root: str) -> None:
    """Load the monthly CSV files under ``<landing_root>/<feed>/`` of all three feeds.

    Lines that do not fit a feed's layout go to ``malformed_root`` with their file's name.
    Every loaded file is listed there too, once, with a NULL line: so a mended file's load
    replaces its old lines, as its trips replace the earlier ones.
    """
    for feed in FEEDS:
        delivered = materialize(read_feed_csv(spark, feed, f"{landing_root}/{feed}"),
                                new_work_dir(spark, f"{feed}_delivered"))
        files = deliveries(spark, f"{landing_root}/{feed}").select("source_file")  # also those without a row
        import_feed(spark, feed, delivered.filter(F.col("malformed").isNull()).drop("malformed"),
                    trips_root, daily_root, loaded_months(files))
        lines = delivered.select("source_file", "malformed").filter(F.col("malformed").isNotNull()).unionByName(
            files.withColumn("malformed", F.lit(None).cast("string")))
        (lines.withColumns({"cab_type": F.lit(feed), "source_month": source_month(F.col("source_file"))})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("cab_type", "source_month").parquet(malformed_root))


def import_feed_job(spark: SparkSession, root: str, feed: str) -> DataFrame:
    trips_root = new_work_dir(spark, f"{feed}_trips")
    daily_root = new_work_dir(spark, f"{feed}_daily")
    import_feed(spark, feed, raw(spark, root, feed), trips_root, daily_root)
    return read_trips(spark, trips_root).filter(F.col("cab_type") == feed)


def import_yellow_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load every yellow source month; returns the written yellow trips."""
    return import_feed_job(spark, root, "yellow")


def import_green_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load every green source month; returns the written green trips."""
    return import_feed_job(spark, root, "green")


def import_fhv_feed(spark: SparkSession, root: str) -> DataFrame:
    """Load every FHV source month; returns the written FHV trips."""
    return import_feed_job(spark, root, "fhv")


IMPORT_YELLOW_FEED_SQL = q.with_canonical("SELECT * FROM canonical_trips WHERE cab_type = 'yellow'")
IMPORT_GREEN_FEED_SQL = q.with_canonical("SELECT * FROM canonical_trips WHERE cab_type = 'green'")
IMPORT_FHV_FEED_SQL = q.with_canonical("SELECT * FROM canonical_trips WHERE cab_type = 'fhv'")
