"""Exact medians per group that no single task has to gather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch errs by at most a ten-thousandth of a group's rows, far less than the bracket allows.
BRACKET, ACCURACY = (0.499, 0.501), 10_000


def with_medians(rows: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    """One row per group: the keys, ``trips`` (rows) and an exact median per value column.

    ``values`` names the medians and their columns, which must not be NULL.  An even number
    of rows gives the mean of the two middle values.  A sketch brackets each median; only
    the few values inside the bracket are ordered, so a group may hold most of all rows.
    ``rows`` is read twice.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("name"), F.col(column).cast("double").alias("value"))
                      for name, column in values.items()])
    long = rows.select(*keys, F.inline(pairs))
    group = [*keys, "name"]
    bounds = long.groupBy(*group).agg(
        F.count("*").alias("n"), F.percentile_approx("value", list(BRACKET), ACCURACY).alias("b"))
    bounds = bounds.select(*group, "n", F.col("b")[0].alias("low"), F.col("b")[1].alias("high"))
    # Values below the bracket are counted as one; equal values inside it are counted before they are ordered.
    inside = long.join(bounds, group).filter(F.col("value") <= F.col("high")).withColumn(
        "value", F.when(F.col("value") >= F.col("low"), F.col("value")))
    counted = inside.groupBy(*group, "n", "value").agg(F.count("*").alias("here"))
    upto = Window.partitionBy(*group).orderBy(F.col("value").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("last", F.sum("here").over(upto))

    def at(rank):
        return F.max(F.when((F.col("last") >= rank) & (F.col("last") - F.col("here") < rank), F.col("value")))

    n = F.col("n")
    middle = ranked.groupBy(*group, "n").agg(
        ((at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2).alias("median"))
    return middle.groupBy(*keys).agg(F.max("n").alias("trips"), *[
        F.max(F.when(F.col("name") == name, F.col("median"))).alias(name) for name in values])
