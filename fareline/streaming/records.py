"""The record processor as a streaming job.

Delivered batches are consumed as a stream.  Three queries share the source,
each with its own checkpoint and exactly-once file sink: per-record
responses, per-batch counts, and the live pickup set.  The set is an
upsert keyed on the event's JSON value: a streaming de-duplication whose
state remembers every key seen (nothing expires), so a repeated event,
a redelivered batch or a replay after restart adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline import schemas
from fareline.functions.parse import json_key
from fareline.operators import records
from fareline.session import accept_repeated_names


def read_batches(spark: SparkSession, source: str, glob: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    accept_repeated_names(spark)
    reader = spark.readStream.schema(schemas.RECORD_BATCH).option("maxFileAge", "36500d")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def live_pickup_updates(batches: DataFrame) -> DataFrame:
    """New live pickups only: accepted events not seen before.

    De-duplication keys on a SHA-256 digest of the event's JSON key,
    which keeps the remembered state small per event.
    """
    t = records.transform_records(records.decode_records(batches))
    ok = t.filter(F.col("result") == records.OK).select(
        F.sha2(json_key(F.col("payload")), 256).alias("key"),
        F.col("payload").alias("raw"))
    return ok.dropDuplicates(["key"]).select(*records.pickup_fields(F.col("raw")))


def start_live_pickup_index(spark: SparkSession, source: str, out_root: str,
                            glob: str | None = None, max_files: int | None = None,
                            processing_time: str | None = None) -> list:
    """Start the three record-processing queries and return them.

    Layout under ``out_root``: ``responses``, ``counts``, ``pickups`` and
    ``_checkpoints``.  Without ``processing_time`` the queries process what
    has arrived and stop (available-now); with it (for example
    ``"30 seconds"``) they keep running.
    """
    b = read_batches(spark, source, glob, max_files)
    ck = f"{out_root}/_checkpoints"
    outputs = (("responses", records.transform_records(records.decode_records(b)).drop("payload")),
               ("counts", records.record_counts(b)),
               ("pickups", live_pickup_updates(b)))
    queries = []
    for name, df in outputs:
        w = (df.writeStream.format("parquet").option("path", f"{out_root}/{name}")
             .option("checkpointLocation", f"{ck}/{name}").outputMode("append"))
        w = w.trigger(processingTime=processing_time) if processing_time \
            else w.trigger(availableNow=True)
        queries.append(w.start())
    return queries


def run_live_pickup_index(spark: SparkSession, source: str, out_root: str,
                          glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Process all arrived batches (available-now) and return the live set."""
    for q in start_live_pickup_index(spark, source, out_root, glob, max_files):
        q.awaitTermination()
    return spark.read.parquet(f"{out_root}/pickups")
