"""Ranked search against scoring every document for every query."""

import math
import os
import re
from collections import Counter

import pytest

from fareline.llm import queries, ranked_search
from fareline.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def scored(docs, items, k=10):
    """item_id -> [(rank, doc_id, score)] by plain loops."""
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    held = Counter(t for _, c in counts for t in c)
    total, words = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    found = {}
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            if c:
                m = 100 - 75 + 75 * sum(c.values()) * total // words
                score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                            * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if t in c)
                if score > 0:
                    scores.append((-score, doc_id is None, doc_id))
        found[item_id] = [(i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:k])]
    return {i: rows for i, rows in found.items() if rows}


def _by_item(df):
    found = {}
    for r in df.orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    return found


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_stored_documents(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    items = {}
    for r in spark.read.parquet(f"{root}/benchmark.parquet").collect():
        items.setdefault(r.item_id, set()).add(r.text or "")
    assert _by_item(queries.benchmark_matches(spark, root)) == scored(docs, [(i, " ".join(t)) for i, t in items.items()])


# Made-up rows: nulls, blanks, ties, repeated ids and rows, long texts, rare characters.
DOCS = [(5, "the Cat sat"), (4, "the cat sat"), (4, "the cat sat"), (None, "the cat sat"), (7, None), (8, " .,"),
        (9, "the the the dog"), (10, "Été d'été 日本 cat"), (11, "filler words " * 3000 + "cat"), (12, "x9 \x00x9\x7fX9")] + [
        (100 + i, "the cat sat " + "on " * (i % 7)) for i in range(60)]
ITEMS = [(1, "cat cat dog"), (2, "THE"), (3, None), (4, ""), (5, "nowhere"), (6, "x9 été"), (7, "the cat sat on")]


@pytest.mark.parametrize("segment, cells, block", [(1 << 22, 1024, 1000), (5, 2, 3)])
def test_odd_rows(spark, monkeypatch, segment, cells, block):
    """The second case crowds the sketches, cuts texts often and searches in several blocks."""
    monkeypatch.setattr(ranked_search, "_SEGMENT", segment)
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    docs = spark.createDataFrame([(*r, 0) for r in DOCS], "doc_id int, text string, score int").repartition(3)
    items = spark.createDataFrame([(*r, "x") for r in ITEMS], "item_id long, text string, doc_id string")
    assert _by_item(search_documents(docs, items)) == scored(DOCS, ITEMS)
    assert _by_item(search_documents(docs, items, k=2)) == scored(DOCS, ITEMS, k=2)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
