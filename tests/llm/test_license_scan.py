"""Reworded licence notices against a search that tries every template at every place."""

import random

from fareline.llm import license_scan
from fareline.llm.license_scan import CITATIONS, LEAST_SCORE, NAMES, NOTICES, SHIFT, split_words


def _stands(template, words):
    """Whether the template stands anywhere in the text, by trying every start."""
    notice, keys = split_words(template.notice), [split_words(k) for k in template.keys]
    shift, least = (SHIFT, LEAST_SCORE) if keys else (0, 1)
    for s in range(-len(notice), len(words)):
        near = sum(w in words[max(s + i - shift, 0):max(s + i + shift + 1, 0)] for i, w in enumerate(notice))
        part = words[max(s - shift, 0):max(s + len(notice) + shift, 0)]
        if near >= least * len(notice) - 1e-9 and all(
                any(part[i:i + len(k)] == k for i in range(len(part))) for k in keys):
            return True
    return False


def _reworded(words, share):
    out = []
    for w in words:
        chance = random.random() / share if share else 1
        out += [] if chance < 0.2 else ["changed"] if chance < 0.8 else [w, "added"] if chance < 1 else [w]
    return out


def test_reworded_notices_match_brute_force(spark):
    random.seed(3)
    filler = "the of software license version public 2 0 free use copy mit gnu and or word file".split()
    texts = [None, "", "license", "MIT licence", "SPDX: Apache-2.0", "mit license mit license"]
    for template in NOTICES:
        for share in (0, 0.05, 0.1, 0.2, 0.3):
            body = _reworded(template.notice.split(), share)
            texts.append(" ".join(random.choices(filler, k=random.choice([0, 5, 60])) + body + random.choices(filler, k=9)))
    texts.append(" ".join(random.choices(filler, k=3000)))
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    docs = docs.union(docs.filter("doc_id = 5"))
    got = license_scan.scan_licenses(docs).collect()
    assert len(got) == len(texts) + 1
    wanted = 0
    for r in got:
        words = split_words(r.text)
        want = {t.name for t in CITATIONS + NAMES + NOTICES if _stands(t, words)}
        assert {m.template for m in r.licenses} == want and r.n_words == len(words), r.text
        wanted += len(want & {t.name for t in NOTICES})
    assert wanted >= 3 * len(NOTICES)


def test_every_copy_has_its_place(spark):
    notice = NOTICES[0].notice
    text = " ".join(["a b c", notice, "x", notice.replace("merge", "join"), notice])
    row = license_scan.scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    n = len(notice.split())
    found = [(m.word, m.score) for m in row.licenses if m.template == "mit_text"]
    assert found == [(3, 1.0), (4 + n, (n - 1) / n), (4 + 2 * n, 1.0)]
    assert license_scan.scan_licenses(spark.createDataFrame([], "text string")).count() == 0
