"""Ranked lexical search by hashed max-sketches.

A document's impact for a term is what the term adds to its score.  Its sketch keeps, for
each cell that terms hash to, the highest impact there, so the sum of a query's cells is never
below its score.  These bounds come from one matrix product for all queries and many documents.
Documents are then scored exactly in order of falling bounds, until a bound is lower than the
scores already found.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS = 1024
SEEDS = (3, 14)  # one sketch for each; the lower of their bounds holds
#: So many queries are searched for in one pass over the documents.
BLOCK = 1000
_DOCUMENTS = 2048  # sketched together
_SEGMENT = 1 << 22
# Letters and digits, A-Z lower-cased, and all bytes of other characters; the rest parts terms.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_NO_ID = (1 << 63) - 1  # in place of null, which would turn a batch's ids into floats; sorts last


def _segments(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text, some megabytes at a time."""
    folded, start = (text or b"").translate(_FOLD), 0
    while start < len(folded):
        end = folded.find(b" ", start + _SEGMENT)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


class Queries:
    """A block of queries, their terms by number, and how often each query holds a term."""

    def __init__(self, texts: list[list[str]]) -> None:
        counts = [Counter(t for x in parts for s in _segments(x.encode()) for t in s) for parts in texts]
        self.index = {t: i for i, t in enumerate(sorted(set().union(*counts)))}
        self.terms = [np.array([self.index[t] for t in c], dtype=np.int64) for c in counts]
        self.times = [np.array(list(c.values()), dtype=np.int64) for c in counts]

    def cells(self, seed: int) -> np.ndarray:
        return np.array([xxhash.xxh64_intdigest(t, seed) % CELLS for t in self.index], dtype=np.int64)

    def by_cell(self, seed: int) -> np.ndarray:
        cells, table = self.cells(seed), np.zeros((CELLS, len(self.terms)), dtype=np.float32)
        for i, (terms, times) in enumerate(zip(self.terms, self.times)):
            np.add.at(table[:, i], cells[terms], times)
        return table


class Weights:
    """Term weights and length norms over the whole collection."""

    def __init__(self, docs: DataFrame, queries: Queries) -> None:
        index = queries.index

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found, documents, words = Counter(), 0, 0
            for batch in batches:
                for text in batch["text"]:
                    own, size = set(), 0
                    for terms in _segments(text):
                        size += len(terms)
                        own |= index.keys() & set(terms)
                    found.update(own)
                    documents, words = documents + (size > 0), words + size
            yield pd.DataFrame([(-1, documents), (-2, words), *((index[t], n) for t, n in found.items())], columns=["term", "n"])

        totals = dict(docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
        self.documents, self.words = totals.get(-1, 0), totals.get(-2, 0)
        self.terms = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * totals.get(i, 0) + 1)))
                               for i in range(len(index))], dtype=np.int64)

    def impacts(self, terms: np.ndarray, times: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """What each term adds to the score of a document with ``sizes`` terms."""
        norms = 100 - 75 + 75 * sizes * self.documents // self.words
        return self.terms[terms] * (1_000_000_000 * times // (1000 * times + 8 * norms))


class Best:
    """The highest-scoring documents of every query; equal scores go by the lower id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.found = [np.empty((0, 2), dtype=np.int64)] * queries  # (-score, doc_id) in order
        self.least = np.ones(queries)  # the score that a further document has to reach

    def add(self, query: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        rows = np.vstack([self.found[query], np.column_stack([-scores, doc_ids])[scores > 0]])
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))[:self.k]]
        self.found[query] = rows
        if len(rows) == self.k:
            self.least[query] = -rows[-1, 0]


def _search_batch(doc_ids: np.ndarray, texts: list, queries: Queries, weights: Weights, tables: list, best: Best) -> None:
    """Adds what a few thousand documents hold for every query."""
    width, get = len(queries.index), queries.index.get
    sizes, keys = np.zeros(len(texts), dtype=np.int64), [np.empty(0, np.int64)]
    for d, text in enumerate(texts):
        for terms in _segments(text):
            sizes[d] += len(terms)
            own = np.fromiter(map(get, terms, repeat(-1)), np.int64, len(terms))
            keys.append(own[own >= 0] + d * width)
    keys, times = np.unique(np.concatenate(keys), return_counts=True)
    if not len(keys):
        return
    docs, terms = np.divmod(keys, width)
    impacts = weights.impacts(terms, times, sizes[docs])
    bounds = None
    for cells, by_cell in tables:
        sketch = np.zeros((len(texts), CELLS), dtype=np.float32)
        np.maximum.at(sketch, (docs, cells[terms]), impacts.astype(np.float32))
        total = sketch @ by_cell
        bounds = total if bounds is None else np.minimum(bounds, total)
    bounds = bounds.T * 1.0001  # above any rounding of the sums
    for query in np.flatnonzero(bounds.max(axis=1) >= best.least):
        own = bounds[query]
        order = np.flatnonzero(own >= best.least[query])
        order, start, step = order[np.argsort(-own[order], kind="stable")], 0, best.k
        while start < len(order) and own[order[start]] >= best.least[query]:
            asked = order[start:start + step]
            wanted = asked[:, None] * width + queries.terms[query]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            scores = np.where(keys[at] == wanted, impacts[at], 0) @ queries.times[query]
            best.add(int(query), scores, doc_ids[asked])
            start, step = start + step, 2 * step


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(query, doc_id, score): every task's best documents for each query."""
    weights = Weights(docs, queries)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(len(queries.terms), k)
        tables = [(queries.cells(seed), queries.by_cell(seed)) for seed in SEEDS]
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            texts = batch["text"].tolist()
            for i in range(0, len(texts), _DOCUMENTS):
                _search_batch(doc_ids[i:i + _DOCUMENTS], texts[i:i + _DOCUMENTS], queries, weights, tables, best)
        for query, rows in enumerate(best.found):
            yield pd.DataFrame({"query": query, "doc_id": rows[:, 1], "score": -rows[:, 0]})

    return docs.mapInPandas(search, "query int, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every item: item_id, rank from 1, doc_id, score.

    Only scores above zero count, so an item without terms, or with terms that no document
    holds, has no rows.  Rows of ``items`` with the same item_id are one query with all their
    different texts.  Every row of ``docs`` is a document of its own, also with a repeated id;
    those without an id come after others of the same score.  An empty table finds nothing.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("binary").alias("text"))
    whole = items.groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts"))
    blocks = items.count() // BLOCK + 1
    found = []
    for block in range(blocks):
        rows = whole.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        names = items.sparkSession.createDataFrame(
            [(i, r["item_id"]) for i, r in enumerate(rows)], f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        matches = _search_block(docs, Queries([r["texts"] for r in rows]), k).join(F.broadcast(names), "query")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
            "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
        found.append(ranked if blocks == 1 else stored(ranked, "matches"))
    result = found[0]
    for other in found[1:]:
        result = result.union(other)
    return result
