"""Reading the stored tables.

Every table is one Parquet dataset named ``<root>/<name>.parquet``.  Raw feeds
are read with their fixed layout so the scan reads only declared columns and
a drifting file cannot change the types downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareline import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


# A scan in so many splits is parallel as it is; shuffling it first would cost more.
ENOUGH_SPLITS = 32


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row parsing of a small input at least one task per core.

    An input of ENOUGH_SPLITS file splits or more is returned unchanged, however large
    the cluster; a file stored as a single row group would otherwise be parsed by one
    task, so it is spread round-robin over the default parallelism.
    """
    from pyspark.sql import functions as F

    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() >= min(target, ENOUGH_SPLITS):
            return df
    except Exception:
        # Sessions without direct access to partitions (Spark Connect).
        return df
    # Rows are dealt by their position in the scan: even, deterministic on
    # retry, and with no sort (unlike a round-robin repartition).
    return df.repartition(target, F.pmod(F.monotonically_increasing_id(), F.lit(target)))


def read_raw_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """One landed raw feed (``yellow``, ``green`` or ``fhv``) with its layout."""
    layout = schemas.with_source_file(schemas.FEED_LAYOUTS[feed])
    return spread(read_table(spark, root, f"{feed}_trips_raw", layout))


def read_feed_csv(spark: SparkSession, feed: str, path: str | list[str]) -> DataFrame:
    """A raw feed as delivered: headered, comma-separated CSV bound by position.

    An empty field and one that fails its declared type are NULL; white space inside
    values is kept, since base numbers and times are matched exactly downstream.
    ``malformed`` holds the whole line of a record with more or fewer fields than the
    layout.  ``source_file`` is the file's name, or that of the folder
    ``source_file=<name>`` that holds its parts.
    """
    from pyspark.sql import functions as F

    layout = schemas.FEED_LAYOUTS[feed]
    text = schemas.columns(", ".join(f"{name} STRING" for name in [*layout.names, "malformed"]))
    df = (spark.read.schema(text).option("header", True).option("recursiveFileLookup", True)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "malformed")
          .option("columnPruning", False)  # otherwise only the fields in use are counted
          .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False).csv(path))
    return df.select(*[F.when(F.col(f.name) != "", F.col(f.name)).try_cast(f.dataType).alias(f.name) for f in layout],
                     "malformed", delivered_name().alias("source_file"))


def delivered_name() -> Column:
    """The name a monthly file was delivered under: its own, or that of the folder of its parts."""
    from pyspark.sql import functions as F

    path, named = F.col("_metadata.file_path"), "source_file="
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(folder.startswith(named) & (folder != named), folder.substr(len(named) + 1, 1 << 20)).otherwise(
        F.substring_index(path, "/", -1))


def deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """(source_file, version, paths) of every monthly file under a folder; reads no content.

    The version changes when any of the file's parts is new, gone or written again.
    """
    from pyspark.sql import functions as F

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing).select(
        delivered_name().alias("source_file"), F.col("_metadata.file_path").alias("path"),
        F.concat_ws(":", "_metadata.file_path", F.unix_micros("_metadata.file_modification_time"), "_metadata.file_size").alias("part"))
    return files.groupBy("source_file").agg(
        F.sha2(F.array_join(F.sort_array(F.collect_list("part")), ","), 256).alias("version"), F.collect_list("path").alias("paths"))


def read_csv(spark: SparkSession, paths: str | list[str], sep: str = ",") -> DataFrame:
    """CSV with column names from the header and every value as text."""
    return spark.read.option("header", True).option("sep", sep).csv(paths)


def read_zone_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Zone shapes with their attributes and polygons in state-plane feet.

    The GeoJSON text becomes ``polygons`` (a Polygon is a one-element list);
    the shapefile bookkeeping columns (object id, length, area) are dropped.
    """
    from fareline.operators.zones import polygons

    shapes = spark.read.parquet(path)
    keep = [c for c in shapes.columns
            if c.lower() not in ("objectid", "shape_leng", "shape_area", "geometry")]
    from pyspark.sql import functions as F
    return shapes.select(*keep, polygons(F.col("geometry")).alias("polygons"))
