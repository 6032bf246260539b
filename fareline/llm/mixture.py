"""Mixing sources to target weights by systematic sampling.

Sources share a word budget by weight, each up to a multiple of its own size.  Within
a source every document has the same expected number of copies; these are prefix-summed,
one random offset is added, and a document is emitted once per integer crossed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BANDS_PER_DOUBLING = 16
SLICES = 16


def word_count(text: str = "text") -> Column:
    """Number of white-space separated words in the whole text, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target size per source from rows (source, size).

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times the total size.  A target stops at ``most`` times the source's
    size and the excess is shared again by weight, which ends at one common level:
    target = min(most * size, level * weight).  The windows here hold one row per
    source, never documents.  Needs share <= most.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    by_source = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                 .withColumn("weight", turn)
                 .withColumn("full_at", most * F.col("source_size") / F.col("weight")))
    everything = Window.partitionBy()
    fuller = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy("full_at")
    below = F.sum("source_size").over(fuller) - F.sum("source_size").over(same)
    lighter = F.sum("weight").over(fuller) - F.sum("weight").over(same)
    level = ((share * F.sum("source_size").over(everything) - most * below)
             / (F.sum("weight").over(everything) - lighter))
    levelled = by_source.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everything)
    return (levelled.withColumn("common", open_level)
            .select("source", "source_size",
                    F.least(most * F.col("source_size"), F.coalesce(
                        F.col("common") * F.col("weight"), most * F.col("source_size"))).alias("target")))


def sample_mixture(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0, seed: int = 42) -> DataFrame:
    """Adds source_size, target and copies to rows with doc_id, source and size (words).

    Documents of a source stand in an order that rises and then falls in size, so the
    words taken stay near the target.  Ranks come from counts of small cells (source,
    side, size band, slice of ids) plus the rank inside a cell: a source that holds a
    third of all rows is spread over thousands of cells.  The result depends only on
    the rows and the seed.  A source without words gets 0 copies; equal rows may get
    different copies; null ids, sources and sizes (taken as 0) are allowed.  Existing
    columns named like the added ones are replaced.
    """
    rows = docs.drop("source_size", "target", "copies").withColumn(
        "size", F.coalesce(F.col("size"), F.lit(0)).cast("long"))
    targets = source_targets(rows.select("source", "size"), weights, share, most)
    mixed = F.xxhash64(F.lit(seed), F.col("doc_id"))
    side = F.pmod(mixed, F.lit(2))
    band = F.floor(F.log2(F.col("size") + 1) * BANDS_PER_DOUBLING)
    falls = F.when(side == 0, 1).otherwise(-1)
    cells = rows.withColumn("_cell", F.struct(
        F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("source"),
        side.alias("side"), (band * falls).alias("band"),
        F.pmod(F.shiftright(mixed, 8), F.lit(SLICES)).alias("slice")))
    counts = cells.groupBy("_cell").agg(F.count("*").alias("_n"))
    before = (Window.partitionBy("_cell.no_source", "_cell.source").orderBy("_cell")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    starts = (starts.join(targets.select(
        F.col("source").isNull().alias("_no_source"), F.coalesce("source", F.lit("")).alias("_source"),
        "source_size", "target"),
        (F.col("_cell.no_source") == F.col("_no_source")) & (F.col("_cell.source") == F.col("_source")))
        .drop("_no_source", "_source"))
    inside = Window.partitionBy("_cell").orderBy(F.col("size") * falls, "doc_id")
    ranked = cells.withColumn("_rank", F.row_number().over(inside)).join(starts, "_cell")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = (F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(1024)) + 0.5) / 1024
    place = F.col("_before") + F.col("_rank")
    copies = F.floor(place * expected + offset) - F.floor((place - 1) * expected + offset)
    return (ranked.withColumn("copies", F.least(copies, F.ceil(F.lit(most))).cast("long"))
            .drop("_cell", "_rank", "_before"))
