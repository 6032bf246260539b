"""Licence scan through a positional index of rare licence words.

The index holds every word of every licence template with its positions.  In each text the
rarest licence words, measured over all documents, are looked up.  Where enough of them
stand at the distances they have in a template, the place is compared with the whole
template, and its mandatory key phrases must stand there word by word.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Share of a notice's words that must stand at their places.
LEAST_SCORE = 0.8
#: Words may have moved this far, as after an insertion.
SHIFT = 3
#: Rare words looked up beyond the number that may be missing.
SPARE_WORDS = 4


@dataclass(frozen=True)
class Template:
    """A licence text; with ``keys`` it may be reworded around these phrases, without it stands as it is."""

    name: str
    label: str
    notice: str
    keys: tuple[str, ...] = ()


#: Names of licences as they are cited.
CITATIONS = (
    Template("mit_name", "mit", "mit license"),
    Template("apache_name", "apache", "apache license"),
    Template("gpl_name", "gpl", "general public license"),
)
#: Other names, with version, in British spelling or as identifiers.
NAMES = (
    Template("mit_licence", "mit", "mit licence"),
    Template("apache_licence", "apache", "apache licence"),
    Template("gpl_licence", "gpl", "general public licence"),
    Template("apache_2_id", "apache-2.0", "apache 2 0"),
    Template("apache_2_name", "apache-2.0", "apache license version 2 0"),
    Template("gpl_2_name", "gpl-2.0", "gnu general public license version 2"),
    Template("gpl_3_name", "gpl-3.0", "gnu general public license version 3"),
    Template("gpl_2_id", "gpl-2.0", "gpl 2 0"),
    Template("gpl_3_id", "gpl-3.0", "gpl 3 0"),
    Template("lgpl_name", "lgpl", "lesser general public license"),
    Template("agpl_name", "agpl", "affero general public license"),
    Template("mpl_name", "mpl", "mozilla public license"),
    Template("bsd_name", "bsd", "bsd license"),
    Template("bsd_2_id", "bsd", "bsd 2 clause"),
    Template("bsd_3_id", "bsd", "bsd 3 clause"),
    Template("cc_by_nc", "cc-by-nc", "cc by nc"),
    Template("cc_by_sa", "cc-by-sa", "cc by sa"),
    Template("mit_grant", "mit-text", "permission is hereby granted free of charge"),
    Template("bsd_grant", "bsd", "redistribution and use in source and binary forms"),
)
#: Notices that files carry, as their licences word them.
NOTICES = (
    Template("mit_text", "mit-text",
             "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files the software to deal in the software without restriction including "
             "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
             "copies of the software", ("free of charge",)),
    Template("apache_2_text", "apache-2.0",
             "licensed under the apache license version 2 0 the license you may not use this file except in "
             "compliance with the license you may obtain a copy of the license at", ("apache license",)),
    Template("gpl_2_text", "gpl-2.0",
             "this program is free software you can redistribute it and or modify it under the terms of the gnu "
             "general public license as published by the free software foundation either version 2 of the license "
             "or at your option any later version", ("gnu general public license", "version 2")),
    Template("gpl_3_text", "gpl-3.0",
             "this program is free software you can redistribute it and or modify it under the terms of the gnu "
             "general public license as published by the free software foundation either version 3 of the license "
             "or at your option any later version", ("gnu general public license", "version 3")),
    Template("bsd_text", "bsd",
             "redistribution and use in source and binary forms with or without modification are permitted provided "
             "that the following conditions are met", ("source and binary forms",)),
    Template("bsd_3_text", "bsd",
             "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
             "promote products derived from this software without specific prior written permission",
             ("endorse or promote",)),
    Template("isc_text", "isc",
             "permission to use copy modify and or distribute this software for any purpose with or without fee is "
             "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
             ("without fee",)),
    Template("mpl_text", "mpl",
             "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl "
             "was not distributed with this file you can obtain one at", ("mozilla public license",)),
    Template("unlicense_text", "unlicense",
             "this is free and unencumbered software released into the public domain anyone is free to copy modify "
             "publish use compile sell or distribute this software", ("public domain",)),
)

# Lower case, and one space for every ASCII character that is not a digit or letter.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
              for b in range(256))

MATCHES = "array<struct<template:string,label:string,word:long,score:double>>"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class _Indexed:
    """A template's words and positions, rarest words first."""

    def __init__(self, template: Template, seen: dict[str, int]) -> None:
        self.template = template
        self.notice = split_words(template.notice)
        self.keys = [split_words(k) for k in template.keys]
        self.shift = SHIFT if self.keys else 0
        self.may_miss = int(len(self.notice) * (1 - LEAST_SCORE) + 1e-9) if self.keys else 0
        self.postings: dict[bytes, list[int]] = {}
        for i, w in enumerate(self.notice):
            self.postings.setdefault(w, []).append(i)
        self.rare = sorted(self.postings, key=lambda w: (seen[w.decode()], w))

    def looked_up(self, present: set[bytes]) -> list[bytes]:
        """The text's rarest words of this template; none if too few are there for a match."""
        here = [w for w in self.rare if w in present]
        return here[:self.may_miss + SPARE_WORDS] if len(here) >= len(self.rare) - self.may_miss else []

    def likely_starts(self, chosen: list[bytes], places: dict[bytes, list[int]]) -> set[int]:
        """Starts around which all looked-up words but those that may miss have their relative position."""
        hits = sorted((place - i, w) for w in chosen for i in self.postings[w] for place in places[w])
        near: Counter[bytes] = Counter()
        first, starts = 0, set()
        for start, w in hits:
            near[w] += 1
            while hits[first][0] < start - 2 * self.shift:
                near[hits[first][1]] -= 1
                if not near[hits[first][1]]:
                    del near[hits[first][1]]
                first += 1
            if len(near) >= len(chosen) - self.may_miss:
                starts.update(range(start - self.shift, start + self.shift + 1))
        return starts

    def score(self, words: list[bytes], start: int) -> tuple[float, int]:
        """Share of the notice's words found near their places, and how many stand exactly there.

        Zero where too few are found or a key phrase is missing.
        """
        low = max(start - self.shift, 0)
        part = words[low:max(start + len(self.notice) + self.shift, 0)]
        at = start - low
        exact = sum(0 <= at + i < len(part) and part[at + i] == w for i, w in enumerate(self.notice))
        found = exact if not self.shift else sum(
            w in part[max(at + i - self.shift, 0):max(at + i + self.shift + 1, 0)] for i, w in enumerate(self.notice))
        if found < len(self.notice) - self.may_miss or not all(
                any(part[i:i + len(k)] == k for i in range(len(part))) for k in self.keys):
            return 0.0, 0
        return found / len(self.notice), exact

    def matches(self, words: list[bytes], starts: set[int]) -> Iterator[tuple[int, float]]:
        """The best start of each group of neighbouring ones."""
        best, last = None, None
        for start in sorted(starts):
            score, exact = self.score(words, start)
            if not score:
                continue
            if best and start - last > self.shift:
                yield -best[2], best[0]
                best = None
            best, last = max(best or (0.0, 0, 0), (score, exact, -start)), start
        if best:
            yield -best[2], best[0]


def document_frequencies(docs: DataFrame, templates: tuple[Template, ...], text: str = "text") -> dict[str, int]:
    """In how many documents each template word occurs, over all documents.

    The result has one entry per distinct template word, whatever the corpus's size.
    """
    vocabulary = {w for t in templates for w in split_words(t.notice)}

    @F.pandas_udf("array<string>")
    def present(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [w.decode() for w in vocabulary.intersection(split_words(x))])

    found = docs.select(F.explode(present(F.col(text))).alias("word")).groupBy("word").count().collect()
    return {w.decode(): 0 for w in vocabulary} | {r["word"]: r["count"] for r in found}


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = CITATIONS + NAMES + NOTICES,
                  text: str = "text") -> DataFrame:
    """Adds n_words and licenses: every place where a template stands, by word position.

    A notice with key phrases is also found with up to a fifth of its words changed or
    missing, as long as the others stand within three words of their places; its score is
    the share found.  Null and empty texts have no words and no matches.  Every occurrence
    in the whole text is returned; repeated rows are scanned each on their own, and all
    columns stay as they are, but for n_words and licenses, which are replaced if there.
    """
    seen = document_frequencies(docs, templates, text)
    index = [_Indexed(t, seen) for t in templates]
    vocabulary = {w for t in index for w in t.postings}

    def find(words: list[bytes]) -> list[tuple[str, str, int, float]]:
        present = vocabulary.intersection(words)
        asked = [(t, chosen) for t in index if (chosen := t.looked_up(present))]
        places: dict[bytes, list[int]] = {w: [] for _, chosen in asked for w in chosen}
        if places:
            for i, w in enumerate(words):
                if w in places:
                    places[w].append(i)
        found = [(t.template.name, t.template.label, max(start, 0), score) for t, chosen in asked
                 for start, score in t.matches(words, t.likely_starts(chosen, places))]
        return sorted(found, key=lambda m: (m[2], m[0]))

    @F.pandas_udf(f"n_words long, licenses {MATCHES}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for x in texts:
                words = split_words(x)
                rows.append((len(words), [dict(zip(("template", "label", "word", "score"), m)) for m in find(words)]))
            yield pd.DataFrame(rows, columns=["n_words", "licenses"])

    scanned = docs.select("*", scan(F.col(text)).alias("_licence_scan"))
    return scanned.withColumns({c: F.col(f"_licence_scan.{c}") for c in ("n_words", "licenses")}).drop("_licence_scan")
