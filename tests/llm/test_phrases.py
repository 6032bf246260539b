"""Phrase mining against counting every phrase in plain Python."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest

from fareline.llm import phrases, queries
from fareline.llm.phrases import collocations
from tests.llm.brute_force import documents

LOWER = {c: c + 32 for c in range(65, 91)}


def mined(rows, at_least=100, covered=100, top=2000):
    """(lang, rank, phrase, a, l, r, n, score) by counting all phrases."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            counts[lang].update(tuple(found[i:i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= at_least and len(p) > 1}
        hidden = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= covered * f[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in hidden:
                score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s)
                   for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(result)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_stored_documents(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    rows = spark.read.parquet(f"{root}/documents.parquet").select("lang", "text").collect()
    wanted = mined(rows)
    assert len(wanted) > 50
    assert sorted(map(tuple, queries.standing_phrases(spark, root).collect())) == wanted


@pytest.mark.parametrize("cells, buffered, chunk", [(1 << 24, 3_000_000, 1 << 19), (64, 10, 40)])
def test_odd_rows(spark, monkeypatch, tmp_path, cells, buffered, chunk):
    """Made-up texts: few words in many orders, repeats, marks, odd spaces, nulls.

    The second case lets many phrases share a cell and cuts texts and sums often.
    """
    monkeypatch.setattr(phrases, "_CELLS", cells)
    monkeypatch.setattr(phrases, "_BUFFERED", buffered)
    monkeypatch.setattr(phrases, "_CHUNK_BYTES", chunk)
    random.seed(7)
    words = ["a", "B", "b", "c", "été", "É", "d\x00", "\x1cq", "日本", "x" * 50]
    texts = ["".join(random.choice(words) + random.choice([" ", " ", " ", "\t", "  ", ", ", "\n", "\r", " . "])
                     for _ in range(random.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " ,. ", "a a a a a a a a", "new york city hall " * 40, "new york city hall"]
    rows = [(i, t, random.choice(["en", None, "und"]), "s") for i, t in enumerate(texts)]
    docs = documents(spark, str(tmp_path), rows)
    for limits in ({"at_least": 12}, {"at_least": 30, "covered": 80, "top": 7}):
        assert sorted(map(tuple, collocations(docs, **limits).collect())) == mined([(r[2], r[1]) for r in rows], **limits)


def test_few_or_no_rows(spark):
    docs = spark.createDataFrame([("en", "a b " * 200, 1, 2)], "lang string, text string, shard int, n int")
    assert collocations(docs.limit(0)).count() == 0
    assert sorted(map(tuple, collocations(docs).collect())) == mined([("en", "a b " * 200)])
