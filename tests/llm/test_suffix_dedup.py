import hashlib
import random

from fareline.llm import queries, suffix_dedup
from tests.llm.brute_force import documents, texts_of


def _expected(rows):
    """Removed byte runs by looking up every 100-byte string in a dictionary."""
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_small_texts(spark, tmp_path):
    random.seed(3)
    word = ["".join(random.choices("abcdé ", k=random.randint(2, 9))) for _ in range(400)]
    passage = " ".join(random.choices(word, k=40))
    rows = [(None, passage), (1, None), (2, ""), (3, "x" * 99), (4, "x" * 100), (5, "x" * 350), (6, passage[:100])]
    for i in range(7, 60):
        own = random.choices(word, k=random.randint(1, 60))
        at = random.randint(0, len(own))
        cut = sorted(random.sample(range(len(passage)), 2))
        rows.append((i, " ".join(own[:at]) + passage[cut[0]:cut[1]] + " ".join(own[at:])))
    rows += [(60, rows[20][1]), (61, rows[20][1][:-3] + "end"), (62, "ab" * 300), (63, "c" + "ab" * 150)]
    documents(spark, tmp_path, rows)
    got = queries.repeated_substrings(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == _expected(rows)


def test_stored_texts(spark, sf0001):
    got = queries.repeated_substrings(spark, sf0001).collect()
    assert sorted(map(tuple, got), key=str) == _expected(texts_of(spark, sf0001))


def test_blind_trie_orders_and_groups():
    random.seed(1)
    rows = ["".join(random.choices("ab", k=6)).encode() for _ in range(80)]
    groups = suffix_dedup._blind_trie(rows)
    assert [rows[g[0]] for g in groups] == sorted(set(rows))
    assert all(rows[i] == rows[g[0]] for g in groups for i in g) and sum(map(len, groups)) == 80


def test_empty_table(spark, tmp_path):
    documents(spark, tmp_path, [])
    assert queries.repeated_substrings(spark, str(tmp_path)).count() == 0
