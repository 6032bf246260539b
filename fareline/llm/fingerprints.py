"""Document fingerprints by SimHash, in built-in column expressions only.

The hash of every term votes with the term's weight on each of 64 signed bits.  Permuted
block tables find all fingerprints within a Hamming radius: fingerprints that differ in
few bits agree in some choice of blocks, which is then the leading part of a table's key.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Documents in one window when neighbours are looked up.
RUN_LENGTH = 1000
#: Runs are described in one small row each, which are broadcast up to this many.
BROADCAST_ROWS = 1_000_000


def term_hashes(text: Column) -> Column:
    """Hashes of the overlapping word pairs of a text; of the whole text if it has one word or none.

    Pairs weigh by how often they occur, as each occurrence votes.
    """
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                       F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))
    return F.when(F.size(pairs) > 0, pairs).otherwise(F.array(F.xxhash64(text)))


def _votes(h: Column) -> list[Column]:
    """Counts of set bits, two per 64-bit sum: bit i below and bit i + 32 above."""
    both = F.lit((1 << 32) | 1)
    return [F.sum(F.shiftrightunsigned(h, i).bitwiseAND(both)) for i in range(32)]


def _fingerprint(votes: list[Column], n: Column) -> Column:
    """The bits that more than half of the n hashes have."""
    low = F.lit((1 << 32) - 1)
    bits = F.lit(0).cast("long")
    for i, v in enumerate(votes):
        for bit, ones in ((i, v.bitwiseAND(low)), (i + 32, F.shiftrightunsigned(v, 32))):
            bits = bits.bitwiseOR(F.when(ones * 2 > n, F.lit(1 << bit if bit < 63 else -(1 << 63))).otherwise(F.lit(0)))
    return bits


def fingerprint_texts(rows: DataFrame, texts: str = "texts") -> DataFrame:
    """Replaces an array of texts by ``fingerprints``, an array in the same order.

    The other columns must tell the rows apart.  Terms are counted before the shuffle,
    which moves one row per text, so long texts and frequent terms cost no more.
    """
    keys = [c for c in rows.columns if c != texts]
    terms = (rows.select(*keys, F.posexplode(F.transform(texts, term_hashes)).alias("_text", "_hashes"))
             .select(*keys, "_text", F.explode("_hashes").alias("_hash")))
    votes = [v.alias(f"_v{i}") for i, v in enumerate(_votes(F.col("_hash")))]
    counted = terms.groupBy(*keys, "_text").agg(F.count("*").alias("_n"), *votes)
    prints = counted.select(*keys, F.struct("_text", _fingerprint(
        [F.col(f"_v{i}") for i in range(32)], F.col("_n")).alias("f")).alias("_print"))
    return prints.groupBy(*keys).agg(F.array_sort(F.collect_list("_print"))["f"].alias("fingerprints"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def _runs(docs: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Adds ``_run``, consecutive ranges of the key with about RUN_LENGTH rows each; and their number."""
    steps = 64
    count, bounds = docs.agg(F.count("*"), F.percentile_approx(
        key, [i / steps for i in range(steps + 1)], 10_000)).first()
    inner = max(1, count // steps // RUN_LENGTH)
    k, run = F.col(key).cast("double"), F.lit(-1).cast("long")
    for i, (low, high) in enumerate(zip((bounds or [])[:-1], (bounds or [])[1:])):
        part = F.floor((k - low) / max(high - low, 1) * inner)
        run = F.when(F.col(key) >= low, i * inner + F.least(part, F.lit(inner - 1))).otherwise(run)
    return docs.withColumn("_run", run), steps * inner + 1


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text, of an edited copy and of the next document's text.

    The last half of a text (rounded down, in code points) gives way to as many code
    points from the start of the document that follows by ``key``, or all it has; the
    first document follows the last.  Columns: the key, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, next_fingerprint.

    Texts are shuffled once, into short runs of the key; the first document of each run
    is also sent to the run before.  Null texts count as empty.  Null keys come first;
    rows with equal keys are ordered by their text's hash.
    """
    ranged, runs = _runs(docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text")), key)
    order, everything = Window.orderBy("_from"), Window.partitionBy()  # one row per run
    heads = ranged.groupBy(F.col("_run").alias("_from")).agg(F.min(key).alias("_head")).select(
        F.when(F.col("_from") >= 0, F.col("_head")).alias("_head"), "_from",
        F.coalesce(F.lag("_from").over(order), F.max("_from").over(everything)).alias("_to"))
    if runs <= BROADCAST_ROWS:  # otherwise their texts would be shuffled for this join too
        heads = F.broadcast(heads)
    firsts = ranged.join(heads, (F.col("_run") == F.col("_from")) & F.col(key).eqNullSafe(F.col("_head")))
    rows = (ranged.withColumn("_copy", F.lit(False))
            .unionByName(firsts.select(key, "text", F.col("_to").alias("_run"), F.lit(True).alias("_copy"))))
    inside = Window.partitionBy("_run").orderBy("_copy", F.col(key).asc_nulls_first(), F.xxhash64("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring(F.coalesce("_next", F.lit("")), F.lit(1), half))
    pairs = (rows.select("*", F.lead("text").over(inside).alias("_next"), F.row_number().over(inside).alias("_place"))
             .select(key, "_run", "_place", "_copy", F.length("text").cast("long").alias("n_chars"),
                     F.array("text", edited).alias("texts"))
             .select("*", F.sha2(F.col("texts")[1], 256).alias("edited_sha256")))
    prints = fingerprint_texts(pairs)
    follows = F.lead(F.col("fingerprints")[0]).over(Window.partitionBy("_run").orderBy("_place"))
    return (prints.withColumn("next_fingerprint", follows).filter(~F.col("_copy"))
            .select(key, "n_chars", "edited_sha256", F.col("fingerprints")[0].alias("fingerprint"),
                    F.col("fingerprints")[1].alias("edited_fingerprint"), "next_fingerprint"))


def near_fingerprints(prints: DataFrame, queries: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """(query, fingerprint) for all fingerprints at most ``radius`` bits from each query.

    Both inputs have one column, ``fingerprint``; equal values are searched once.  Each
    table moves ``blocks - radius`` of the blocks to the front of the key.
    """
    if not 0 <= radius < blocks <= 64:
        raise ValueError("radius must be below blocks")
    edges = [64 * i // blocks for i in range(blocks + 1)]

    def tables(df: DataFrame, name: str) -> DataFrame:
        f, keys = F.col("fingerprint"), []
        for n, chosen in enumerate(combinations(range(blocks), blocks - radius)):
            mask = sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.struct(F.lit(n).alias("table"), f.bitwiseAND(F.lit(signed)).alias("front")))
        return df.select("fingerprint").distinct().select(f.alias(name), F.explode(F.array(*keys)).alias("key"))

    found = tables(queries, "query").join(tables(prints, "fingerprint"), "key")
    return found.filter(F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))) <= radius).select(
        "query", "fingerprint").distinct()
