"""Language identification from character n-grams.

Sparse multinomial logistic regression on TF-IDF weights of hashed character n-grams,
trained with follow-the-regularised-leader and elastic-net penalties, then calibrated
with one temperature on documents that training did not see.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
ORDERS = (1, 2, 3)
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
CHUNK_CHARS = 1 << 18
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row per n-gram bucket, IDF included, and a column per language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def _chunks(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Lower-cased texts as code points with non-letters folded to 0, some documents at a time.

    Yields (index of the first text, code points, start of each text); texts are apart
    by one 0, and a text is never cut.
    """
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= CHUNK_CHARS):
            size += len(texts[last])
            last += 1
        part = [x.lower() for x in texts[first:last]]
        points = np.frombuffer(("\0".join(part) + "\0").encode("utf-32-le", "surrogatepass"), dtype="<u4")
        used = np.flatnonzero(np.bincount(points))
        letter = np.zeros(used[-1] + 1, dtype=np.uint64)
        letter[used] = [c if chr(c).isalpha() else 0 for c in used.tolist()]
        starts = np.cumsum([0, *(len(x) + 1 for x in part[:-1])])
        yield first, letter[points], starts
        first = last


def _buckets(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket of the n-gram that ends at each position, and whether it holds a letter there."""
    grams, here = np.zeros_like(letters), letters
    for order in range(1, max(ORDERS) + 1):
        grams = np.r_[np.zeros(1, np.uint64), grams[:-1]] * np.uint64(0x1000003) + here + np.uint64(1)
        if order in ORDERS:
            yield ((grams + np.uint64(order)) * _MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), here > 0


def _document_frequencies(docs: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many documents each bucket occurs; one number per bucket reaches the driver."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            texts = batch.iloc[:, 0].fillna("").tolist()
            rows += len(texts)
            for _, letters, starts in _chunks(texts):
                doc = np.zeros(len(letters), dtype=np.int32)
                doc[starts[1:]] = 1
                doc = np.cumsum(doc, dtype=np.int32)
                for low in range(0, len(starts), 512):
                    a = starts[low]
                    b = starts[low + 512] if low + 512 < len(starts) else len(letters)
                    seen = np.zeros((min(512, len(starts) - low), BUCKETS), dtype=bool)
                    for bucket, real in _buckets(letters[a:b]):
                        seen[doc[a:b][real] - low, bucket[real]] = True
                    total += seen.sum(axis=0)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": np.r_[used, -1], "n": np.r_[total[used], rows]})

    found = docs.select(text).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts, rows = np.zeros(BUCKETS), 0
    for bucket, n in found:
        if bucket < 0:
            rows = n
        else:
            counts[bucket] = n
    return counts, rows


def _sample(docs: DataFrame, per_language: int, text: str, lang: str) -> list:
    """About ``per_language`` documents of each language as n-gram counts, picked by a hash of the id."""
    share = {r[0]: min(1.0, per_language / r[1]) for r in docs.groupBy(lang).count().collect()}
    if not share:
        return []
    pick = F.element_at(F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), F.col(lang))

    @F.pandas_udf("buckets binary, counts binary")
    def features(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for x in texts.fillna(""):
            _, letters, _ = next(_chunks([x]))
            total = sum(np.bincount(bucket[real], minlength=BUCKETS) for bucket, real in _buckets(letters))
            used = np.flatnonzero(total)
            rows.append((used.astype("<i4").tobytes(), total[used].astype("<f4").tobytes()))
        return pd.DataFrame(rows, columns=["buckets", "counts"])

    place = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    picked = docs.filter(place < pick).select("doc_id", lang, features(F.col(text)).alias("f"))
    return picked.select(lang, "f.buckets", "f.counts", F.xxhash64("doc_id").alias("turn")).orderBy("turn").collect()


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language_model(docs: DataFrame, per_language: int = 400, epochs: int = 4, alpha: float = 0.5,
                       beta: float = 1.0, l1: float = 0.002, l2: float = 0.0001, text: str = "text",
                       lang: str = "lang") -> LanguageModel:
    """Learns from all labelled documents for IDF and a bounded sample for the weights.

    ``per_language``: about how many documents of each language the regression sees; a
    fifth of them only set the temperature.  Rows without text or label are left out.
    Without any labelled row the model knows no language.
    """
    labelled = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    seen, rows = _document_frequencies(labelled, text)
    idf = np.log((1 + rows) / (1 + seen)) + 0.1
    sample = _sample(labelled, per_language, text, lang)
    languages = tuple(sorted({r[0] for r in sample}))
    data = []
    for name, buckets, counts, _ in sample:
        at, n = np.frombuffer(buckets, "<i4"), np.frombuffer(counts, "<f4").astype(float)
        if len(at):
            data.append((at, 10 * n / n.sum() * idf[at], languages.index(name)))
    held = data[::5] if len(data) >= 20 else data
    train = [d for i, d in enumerate(data) if i % 5] if len(data) >= 20 else data
    size = len(languages)
    z, n = np.zeros((BUCKETS + 1, size)), np.zeros((BUCKETS + 1, size))

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for at, x, label in train:
            at, x = np.r_[at, BUCKETS], np.r_[x, 1.0]  # the last row is the bias
            w = weights(at)
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = x[:, None] * error
            squares = gradient ** 2
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / alpha * w
            n[at] += squares
    w = weights(np.arange(BUCKETS + 1))
    temperature = 1.0
    if held:
        scores = np.array([x @ w[at] + w[-1] for at, x, _ in held])
        labels = [label for *_, label in held]
        choices = np.geomspace(0.05, 20, 60)
        loss = [-np.log(_softmax(scores / t)[range(len(held)), labels] + 1e-12).mean() for t in choices]
        temperature = float(choices[int(np.argmin(loss))])
    return LanguageModel(languages, (10 * idf[:, None] * w[:-1]).astype(np.float32), w[-1], temperature)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds lang_pred and score, the calibrated probability, from the whole text.

    A null text and one without a letter get ``und`` and 0, as does every text under a
    model that knows no language.  Existing columns of these names are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            known, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if model.languages:
                for first, letters, starts in _chunks(texts.fillna("").tolist()):
                    real = letters > 0
                    sums, counts = np.zeros((len(starts), len(model.languages))), np.zeros(len(starts))
                    for bucket, real in _buckets(letters):
                        sums += np.add.reduceat(model.weights[bucket] * real[:, None], starts, axis=0)
                        counts += np.add.reduceat(real, starts, dtype=np.int64)
                    odds = _softmax((sums / np.maximum(counts, 1)[:, None] + model.bias) / model.temperature)
                    found = np.flatnonzero(counts)
                    best = odds.argmax(axis=1)
                    known[first + found] = np.array(model.languages, dtype=object)[best[found]]
                    scores[first + found] = odds[found, best[found]]
            yield pd.DataFrame({"lang_pred": known, "score": scores})

    return (docs.withColumn("_language", predict(F.col(text)))
            .withColumn("lang_pred", F.col("_language.lang_pred")).withColumn("score", F.col("_language.score"))
            .drop("_language"))
