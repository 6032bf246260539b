"""Phrases whose words stand together more often than chance, by dynamic itemset counting.

Texts are dealt into shards that are scanned in turn, again and again.  Words are counted from
the first shard on.  A longer phrase is counted from the scan after both its parts (all words
but the last, all but the first) are known to be frequent, through one full cycle of shards, so
that phrases of all lengths are counted in the same scans.

What is known to be frequent is a table of fixed size with one cell for many phrases.  Sharing a
cell can only start a count too early, which costs time but leaves it right: each phrase is still
counted in every shard exactly once.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.storage import stored
from fareline.session import new_work_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONGEST = 5
SHARDS = 4
_CELLS = 1 << 24
_CLOSED = 255
_CHUNK_BYTES = 1 << 18
_BUFFERED = 3_000_000  # occurrences that are summed together before they leave a task
_BROADCAST_KEYS = 1_000_000
_SPACE, _BREAK = 32, 10
_FOLD = bytes(b + 32 if 65 <= b <= 90 else _BREAK if 10 <= b <= 13 or chr(b) in ".,;:!?" else _SPACE if b == 9 else b
              for b in range(256))
_BYTES = np.random.default_rng(13).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(size: int) -> np.ndarray:
    """Powers of _BASE and of its inverse; made in each task, as they are large to send."""
    factors = np.array([[1] + [_BASE] * size, [1] + [pow(_BASE, -1, 1 << 64)] * size], dtype=np.uint64)
    return np.cumprod(factors, axis=1, dtype=np.uint64)


def language_key(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(lang))


class Words:
    """Folded text of one language: where its words are, and keys of the phrases that begin there."""

    def __init__(self, data: bytes, lang: str, powers: np.ndarray) -> None:
        self.data = data
        text = np.frombuffer(data, np.uint8)
        gap = (text == _SPACE) | (text == _BREAK)
        self.starts = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
        self.ends = np.flatnonzero(~gap & np.r_[gap[1:], True]) + 1
        if len(text) > _CHUNK_BYTES:  # one piece longer than a chunk
            powers = _powers(len(text))
        ahead, back = powers
        sums = np.r_[np.uint64(0), np.cumsum(_BYTES[text] * ahead[:len(text)], dtype=np.uint64)]
        self.keys = _mixed(_mixed((sums[self.ends] - sums[self.starts]) * back[self.starts]) + language_key(lang))
        piece = np.cumsum(text == _BREAK)[self.starts]
        self.joined = np.r_[piece[1:] == piece[:-1], False]  # the next word is in the same piece

    def by_length(self, opened: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(length, places, keys, since) of phrases whose parts are open, and the step since when."""
        at, keys, since = np.arange(len(self.keys)), self.keys, np.zeros(len(self.keys), dtype=np.uint8)
        yield 1, at, keys, since
        for length in range(2, LONGEST + 1):
            # A shared cell may be open before the phrase itself was counted at all.
            since = np.maximum(since, opened[keys % np.uint64(_CELLS)])
            # Both parts are at hand where the next place is the next word.
            first = np.flatnonzero(self.joined[at[:-1] + length - 2] & (at[1:] == at[:-1] + 1)) if len(at) else at
            since = np.maximum(since[first], since[first + 1])
            good = since < _CLOSED
            first, since = first[good], since[good]
            keys = _mixed(keys[first] * np.uint64(3) + self.keys[at[first] + length - 1])
            at = at[first]
            yield length, at, keys, since

    def phrase(self, at: int, length: int) -> str:
        return b" ".join(self.data[self.starts[at]:self.ends[at + length - 1]].split()).decode()


def _chunks(batch: pd.DataFrame, powers: np.ndarray) -> Iterator[tuple[str, Words, np.ndarray]]:
    """(language, words, row of each word), some hundred kilobytes at a time; no phrase is parted."""
    for lang, part in batch.groupby("lang"):
        begins = np.cumsum([0, *(len(t) + 1 for t in part["text"])])[:-1]
        data, rows = b"\n".join(part["text"]).translate(_FOLD), part["row"].to_numpy()
        start = 0
        while start < len(data):
            end = len(data)
            if end - start > _CHUNK_BYTES:  # at the last end of a piece, or the first one after
                end = data.rfind(b"\n", start, start + _CHUNK_BYTES) + 1 or data.find(b"\n", start) + 1 or len(data)
            words = Words(data[start:end], lang, powers)
            until = np.searchsorted(words.starts, np.r_[begins[1:], len(data)] - start)
            yield lang, words, np.repeat(rows, np.diff(until, prepend=0))
            start = end


def _summed(parts: list[tuple]) -> pd.DataFrame:
    """Counts by key; ``parts`` hold (keys, length, last step, rows, times)."""
    keys, length, last, rows, times = (np.concatenate(x) for x in zip(*parts))
    keys, first, group = np.unique(keys, return_index=True, return_inverse=True)
    return pd.DataFrame({"key": keys.view(np.int64), "length": length[first], "last": last[first], "row": rows[first],
                         "n": np.bincount(group, weights=times).astype(np.int64)})


def _packed(opened: np.ndarray) -> bytes:
    """The cells as sent to tasks; most are closed, and every step sends them anew."""
    return zlib.compress(opened.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8)


_COUNTS = "key long, length byte, last short, row long, n long"


def _count_shard(shard: DataFrame, opened: np.ndarray, step: int) -> DataFrame:
    """Occurrences in one shard of all phrases that are being counted at this step."""
    packed = _packed(opened)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened, powers, parts, held = _unpacked(packed), _powers(_CHUNK_BYTES), [], 0
        for batch in batches:
            for lang, words, rows in _chunks(batch, powers):
                for length, at, keys, since in words.by_length(opened):
                    active = (since <= step) & (step < since + np.int64(SHARDS))
                    keys, last = keys[active], since[active] + np.int16(SHARDS - 1)
                    parts.append((keys, np.full(len(keys), length, np.int8), last, rows[at[active]], np.ones(len(keys))))
                    held += len(keys)
                if step < SHARDS:
                    parts.append((np.array([language_key(lang)]), np.zeros(1, np.int8), np.full(1, SHARDS - 1, np.int16),
                                  np.zeros(1, np.int64), np.array([float(len(words.keys))])))
            if held > _BUFFERED:
                yield _summed(parts)
                parts, held = [], 0
        if parts:
            yield _summed(parts)

    return shard.mapInPandas(count, _COUNTS)


def _open(opened: np.ndarray, frequent: DataFrame, step: int) -> bool:
    """Marks the cells of frequent phrases as open from ``step`` on; tells whether any was closed.

    A word of 64 cells comes as one row, so at most _CELLS / 64 rows reach the driver.
    """
    cell = F.pmod(F.col("key"), F.lit(_CELLS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(key, {_CELLS}) % 64 as int))")
    rows = frequent.groupBy(F.floor(cell / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    if rows.empty:
        return False
    bits = np.unpackbits(rows["bits"].to_numpy(dtype="<i8").view(np.uint8), bitorder="little").reshape(-1, 64)
    row, offset = np.nonzero(bits)
    cells = rows["word"].to_numpy(dtype=np.int64)[row] * 64 + offset
    cells = cells[opened[cells] == _CLOSED]
    opened[cells] = step
    return len(cells) > 0


def frequent_phrases(shards: DataFrame, at_least: int) -> tuple[DataFrame, np.ndarray]:
    """(key, length, row, n) of all phrases up to LONGEST words with ``at_least`` occurrences, and their cells.

    ``shards`` has columns lang, text (binary), row and shard; the row given back holds the phrase.
    Length 0 stands for all words of a language.  Between full sums a phrase is known to be
    frequent when one task alone has seen enough of it.
    """
    extended = (F.col("n") >= at_least) & F.col("length").between(1, LONGEST - 1)
    opened = np.full(_CELLS, _CLOSED, dtype=np.uint8)
    fresh, step, latest = [], 0, 0
    while True:
        fresh.append(stored(_count_shard(shards.filter(F.col("shard") == step % SHARDS), opened, step), "phrase-counts"))
        if _open(opened, fresh[-1].filter(extended), step + 1):
            latest = step + 1
        if step and step % SHARDS == 0:
            total = reduce(DataFrame.union, fresh).groupBy("key").agg(
                F.first("length").alias("length"), F.first("last").alias("last"), F.min("row").alias("row"), F.sum("n").alias("n"))
            counts = stored(total.filter((F.col("n") >= at_least) | (F.col("last") > step)), "phrase-totals")
            fresh = [counts]
            if _open(opened, counts.filter(extended), step + 1):
                latest = step + 1
            if latest + SHARDS - 1 <= step:
                return counts.filter(F.col("n") >= at_least), opened
        step += 1


def _spelled(shards: DataFrame, counts: DataFrame, opened: np.ndarray) -> DataFrame:
    """(key, lang, lang_key, phrase, firsts, rests): frequent phrases, with the keys of all their cuts.

    Each is read from the one row that its count names.
    """
    names, packed = ["key", "lang", "lang_key", "phrase", "firsts", "rests"], _packed(opened)

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened, powers = _unpacked(packed), _powers(_CHUNK_BYTES)
        for batch in batches:
            found = []
            for i, wanted in enumerate(batch["wanted"]):
                left = np.sort(wanted)
                for lang, words, _ in _chunks(batch.iloc[i:i + 1], powers):
                    by_place = []
                    for length, at, keys, _ in words.by_length(opened):
                        own = keys.view(np.int64)
                        table = np.zeros(len(words.keys), dtype=np.int64)
                        table[at] = own
                        by_place.append(table)
                        hits = np.flatnonzero(left[np.searchsorted(left, own).clip(max=len(left) - 1)] == own) if len(left) else []
                        hits = {int(own[h]): int(at[h]) for h in hits}
                        left = np.setdiff1d(left, list(hits))
                        found += [(key, lang, int(language_key(lang).view(np.int64)), words.phrase(place, length),
                                   [int(by_place[k - 1][place]) for k in range(1, length)],
                                   [int(by_place[length - k - 1][place + k]) for k in range(1, length)])
                                  for key, place in hits.items()]
            yield pd.DataFrame(found, columns=names)

    longer = counts.filter(F.col("length") > 1)
    wanted = longer.groupBy(F.col("row").alias("_row")).agg(F.collect_list("key").alias("wanted"))
    if longer.count() <= _BROADCAST_KEYS:  # some megabytes; otherwise the texts are shuffled once
        wanted = F.broadcast(wanted)
    return shards.join(wanted, F.col("row") == F.col("_row")).select("lang", "text", "row", "wanted").mapInPandas(
        spell, "key long, lang string, lang_key long, phrase string, firsts array<long>, rests array<long>")


def collocations(docs: DataFrame, at_least: int = 100, covered: int = 100, top: int = 2000) -> DataFrame:
    """Each language's phrases of two to five words that stand out: lang, rank, phrase, a, l, r, n, score.

    A phrase occurs ``a`` times among the language's ``n`` words; of all ways to cut it in two, with
    ``l`` and ``r`` occurrences of the parts, the one with the lowest score floor(1000 a n / (l r)) counts.
    Phrases inside a longer one that has at least ``covered`` per cent of their occurrences are left out.
    Case matters only outside A-Z; punctuation and line ends part phrases.  Null texts are empty, a null
    language is ``und``, repeated rows count each time, and no text gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    # Rows are dealt in turn, so that copies of one text do not meet in one shard.
    folder = new_work_dir(docs.sparkSession, "shards")
    texts.withColumn("row", F.monotonically_increasing_id()).withColumn("shard", F.col("row") % SHARDS).write.option(
        "compression", "zstd").partitionBy("shard").parquet(folder)
    shards = docs.sparkSession.read.schema("lang string, text binary, row long, shard int").parquet(folder)
    counts, opened = frequent_phrases(shards, at_least)

    def of(key: str, name: str) -> DataFrame:
        return counts.select(F.col("key").alias(key), F.col("n").alias(name))

    spelled = stored(_spelled(shards, counts, opened).join(of("key", "a"), "key"), "phrases")
    parts = spelled.select("key", "a", F.explode(F.array(F.element_at("firsts", -1), F.element_at("rests", 1))).alias("part"))
    inside = parts.join(of("part", "n"), "part").filter(100 * F.col("a") >= covered * F.col("n")).select(F.col("part").alias("key"))
    cuts = (spelled.join(inside.distinct(), "key", "left_anti").join(of("lang_key", "n"), "lang_key")
            .select("lang", "phrase", "a", "n", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "parts"))
            .select("*", F.col("parts.firsts").alias("first"), F.col("parts.rests").alias("rest"))
            .join(of("first", "l"), "first").join(of("rest", "r"), "rest"))
    # Decimals of 38 digits hold these products; ``div`` rounds down without a fraction in between.
    scored = cuts.withColumn("score", F.expr(
        "(1000BD * cast(a as decimal(16, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score"))
