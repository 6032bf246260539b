"""Intermediate tables in the shared work folder, and the session setting for long texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.session import new_work_dir


def use_small_batches(spark: SparkSession) -> None:
    """Hands Python workers a few megabytes of text at a time, whatever the texts' lengths.

    By number of rows alone, a batch of long texts would fill a worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and reads it back.

    Later uses do not compute it again, and a lost executor cannot lose it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
