"""Declaring the raw feeds and the trips table in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline import schemas

FEED_TABLES = {"yellow": "yellow_feed", "green": "green_feed", "fhv": "fhv_feed"}


def _ddl(fields) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in fields)


def register_tables(spark: SparkSession, feeds: dict[str, tuple[str, str]],
                    trips_root: str) -> list[str]:
    """Register the raw feeds as external tables over their files and the
    trips table as a partitioned Parquet table, then discover its partitions.

    ``feeds`` maps a feed name to ``(path, format)``: CSV files bind the
    feed's fixed layout by position after one header line; landed Parquet
    files are read with the same layout.  Dropping and re-creating keeps
    re-registration idempotent (external tables never own their files).
    """
    names = []
    for feed, (path, fmt) in feeds.items():
        name = FEED_TABLES[feed]
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        options = "OPTIONS (header 'true')" if fmt == "csv" else ""
        spark.sql(f"CREATE TABLE {name} ({_ddl(schemas.FEED_LAYOUTS[feed].fields)}) "
                  f"USING {fmt} {options} LOCATION '{path}'")
        names.append(name)
    data_cols = [f for f in schemas.CANONICAL_TRIPS.fields if f.name not in schemas.TRIP_PARTITIONS]
    part_cols = [f for f in schemas.CANONICAL_TRIPS.fields if f.name in schemas.TRIP_PARTITIONS]
    spark.sql("DROP TABLE IF EXISTS trips")
    spark.sql(f"CREATE TABLE trips ({_ddl(data_cols + part_cols)}) USING parquet "
              f"PARTITIONED BY ({', '.join(schemas.TRIP_PARTITIONS)}) LOCATION '{trips_root}'")
    spark.catalog.recoverPartitions("trips")
    return names + ["trips"]


def declared_columns(spark: SparkSession, tables: list[str]) -> DataFrame:
    """One row per declared column of the given catalog tables, in order."""
    rows = []
    for t in tables:
        for i, c in enumerate(spark.catalog.listColumns(t), start=1):
            rows.append((t, i, c.name, c.dataType, bool(c.isPartition)))
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, "
                                       "data_type string, is_partition boolean")
