"""Near-duplicate groups by SimHash and a byte-position inverted index.

Two 64-bit fingerprints that differ in at most r bits agree in at least 8 - r of their
eight bytes.  The index lists fingerprints by the bytes at chosen positions, the shared
positional bytes of each pair found are counted, and pairs with enough are verified.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.components import connected_components
from fareline.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def simhash(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(b" ".join(s), SEED) for s in zip(*[words[i:] for i in range(size)])),
                         dtype="<u8", count=len(words) - size + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 16384):
        part = hashes[start:start + 16384].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def with_simhash(docs: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """Adds ``fingerprint``; null and blank texts get zero, short ones hash as a whole."""
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(x, shingle_words) for x in texts], dtype="int64")

    return docs.withColumn("fingerprint", fingerprints(F.col(text)))


def index_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Byte positions to index together, so that every linked pair agrees in one set.

    With four or more equal bytes, triples inside or between neighbours of three groups
    of positions suffice; with fewer, every set of the guaranteed size is needed.
    """
    matches = 8 - max_bits
    if matches < 1:
        raise ValueError("max_bits must be below 8")
    if matches < 4:
        return list(combinations(range(8), matches))
    group = (0, 0, 0, 1, 1, 1, 2, 2)
    allowed = {(g, g, h) for g in range(3) for h in (g, (g + 1) % 3)}
    return [t for t in combinations(range(8), 3)
            if any(tuple(group[i] for i in p) in allowed for p in (t, (t[1], t[2], t[0]), (t[0], t[2], t[1])))]


def _chains(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect one posting list's fingerprints as closely as all its pairs would.

    Every fingerprint reached takes its neighbours out of the rest, so a crowded list
    of near copies is emptied in a few passes and gives one link per member.
    """
    rest = members
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = np.uint64(reached.pop())
            differing = rest ^ here
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = (shared >= 8 - max_bits) & (np.bitwise_count(differing) <= max_bits)
            if near.any():
                found, rest = rest[near], rest[~near]
                yield from ((int(here.view(np.int64)), x) for x in found.view(np.int64).tolist())
                reached.extend(found)


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) of at most ``max_bits`` differing bits among distinct fingerprints.

    They connect exactly the fingerprints that all such pairs connect, without listing
    every pair of a crowded group.
    """
    f = F.col("fingerprint")
    keys = []
    for n, positions in enumerate(index_positions(max_bits)):
        key = F.lit(n).cast("long")
        for p in positions:
            key = F.shiftleft(key, 8).bitwiseOR(F.shiftrightunsigned(f, 8 * p).bitwiseAND(F.lit(255)))
        keys.append(key)
    index = distinct.select(F.explode(F.array(*keys)).alias("key"), f)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, members = None, np.empty(0, np.uint64)
        for batch in batches:
            keys, prints = batch["key"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
            if not len(keys):
                continue
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[starts[1:], len(keys)]
            links = []
            if keys[0] == key:  # the list goes on from the last batch
                members = np.r_[members, prints[:ends[0]]]
                starts, ends = starts[1:], ends[1:]
            if len(starts):
                links += _chains(members, max_bits)
                for i, j in zip(starts[:-1], ends[:-1]):
                    if j - i > 1:
                        links += _chains(prints[i:j], max_bits)
                key, members = keys[-1], prints[starts[-1]:]
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])
        if links := list(_chains(members, max_bits)):
            yield pd.DataFrame(links, columns=["a", "b"])

    listed = index.repartition("key").sortWithinPartitions("key")
    return listed.mapInPandas(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per document.

    A component holds all documents that links of at most ``max_bits`` differing bits
    connect, and is named by its smallest id.  Equal texts always share one.  Copies are
    folded into one fingerprint before the search.  Null ids stay rows of their own
    fingerprint's component; an empty table gives an empty result.
    """
    prints = stored(with_simhash(docs.select("doc_id", text), shingle_words, text)
                    .select("doc_id", "fingerprint"), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "classes")
    groups = connected_components(linked_fingerprints(classes, max_bits))
    named = classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    ids = named.join(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    grouped = classes.join(ids.select("fingerprint", "component_id"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(grouped, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near duplicates of a document with a smaller id."""
    found = near_duplicates(docs, shingle_words, max_bits)
    return docs.join(found.filter(F.col("doc_id") != F.col("component_id")).select("doc_id"), "doc_id", "left_anti")
