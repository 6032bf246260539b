"""Writers for the trips table, its rollup and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareline import schemas


def write_trips(trips: DataFrame, root: str, mode: str = "overwrite") -> None:
    """Write canonical trips as Parquet partitioned by cab type and source month.

    Overwrite is dynamic: only the (cab type, source month) partitions present
    in ``trips`` are replaced, so loading one month never touches another.
    A rebalance lets adaptive execution split a month that holds a large share
    of all rows over several tasks and files, and rows are sorted by pickup
    time inside each file so time filters skip row groups.
    """
    cols = [c for c in schemas.CANONICAL_COLUMNS if c not in schemas.TRIP_PARTITIONS]
    (trips.select(*cols, *schemas.TRIP_PARTITIONS)
     .hint("rebalance", *schemas.TRIP_PARTITIONS)
     .sortWithinPartitions(*schemas.TRIP_PARTITIONS, "tpep_pickup_datetime")
     .write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*schemas.TRIP_PARTITIONS)
     .parquet(root))


def write_daily(daily: DataFrame, root: str, mode: str = "overwrite") -> None:
    """Write a per-load daily rollup, replacing only the loads it contains.

    Rows are sorted by date inside each file, so a date range skips the others.
    """
    (daily.hint("rebalance", *schemas.TRIP_PARTITIONS)
     .sortWithinPartitions(*schemas.TRIP_PARTITIONS, "date")
     .write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*schemas.TRIP_PARTITIONS)
     .parquet(root))


def clear_months(spark: SparkSession, root: str, feed: str, months: list, schema: StructType) -> None:
    """Replace a feed's months by nothing, for loads from which no row was left.

    A dynamic overwrite only replaces partitions that it has rows for.
    """
    fields = [f for f in schema if f.name not in schemas.TRIP_PARTITIONS]
    for month in months:
        value = "__HIVE_DEFAULT_PARTITION__" if month is None else month
        (spark.createDataFrame([], StructType(fields)).write.mode("overwrite")
         .parquet(f"{root}/cab_type={feed}/source_month={value}"))


def export_csv(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """Headered CSV; with ``order_by`` the rows are written in that order.

    The ordered export is a global sort (range partitioning), and Spark
    writes the sorted partitions as part files in order.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.write.mode("overwrite").option("header", True).csv(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a derived table (replacing any earlier version) and return it read
    back, so later steps read the stored result instead of recomputing it and
    the lineage is cut at a shared, durable copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_trips(spark, root: str) -> DataFrame:
    """The written trips table with partition discovery, in canonical column order."""
    return spark.read.schema(schemas.CANONICAL_TRIPS).parquet(root).select(*schemas.CANONICAL_COLUMNS)


