"""Packing token pieces into fixed-length sequences by cutting-stock column generation.

Documents are cut into full, half and quarter sequences and one short rest, so that
every gap can be filled.  A linear programme over the histogram of lengths chooses
patterns (which lengths share a sequence); dynamic programming over a knapsack prices
new patterns.  Patterns are rounded down, what is left is packed best-fit, and the
ranked pieces of each length take their places.
"""

from __future__ import annotations

import math
import re
import sys
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 4096
#: A piece is as long as the first of these that fits, or what is left of its document.
CUTS = (CAPACITY, CAPACITY // 2, CAPACITY // 4)
#: Lengths are rounded up to this many tokens in the programme.
UNIT = 8
#: Pieces up to this length are bundled, so that rounding costs them next to nothing.
SHORT = 128
SLICES = 256
_CACHED_WORDS = 600_000

# Chunks of Latin letters, digits and most punctuation split into words by one simple rule.
_NOT_PLAIN = re.compile(r"""[^A-Za-z0-9À-ÖØ-öø-ÿ!"#$%&()*+,\-./:;=>?@\[\]\\^_`{|}~ \t\n\r]""")
_PIECES = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
_SEPARATORS = re.compile(r"[\x1c-\x1f]")  # white space to Python only


class WordEncoder(dict):
    """Token ids of whole texts; maps each white-space separated chunk to its ids.

    For a tokenizer that drops white space and encodes words apart from each other;
    the ids are those of encoding the text at once.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {}
        self.plain = False
        # Byte-level vocabularies write each byte as one printable character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.shown = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}

    def _word(self, word: str) -> bytes:
        if (ids := self.words.get(word)) is None:
            tokens = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.shown))
            ids = self.words[word] = array("I", [t.id for t in tokens]).tobytes()
        return ids

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if self.plain or not _NOT_PLAIN.search(chunk):
            ids = b"".join(map(self._word, _PIECES.findall(chunk.lower())))
        else:
            ids = self._whole(chunk)
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Unsigned 32-bit ids in little-endian machine order."""
        if _SEPARATORS.search(text):
            return self._whole(text)
        if len(self) > _CACHED_WORDS:
            self.clear()
            self.words.clear()
        self.plain = not _NOT_PLAIN.search(text)
        return b"".join(map(self.__getitem__, text.split()))


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 2, text: str = "text") -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens): each document's ids and ``end_id``, cut into pieces."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(definition)
        for batch in batches:
            rows = []
            for doc_id, x in zip(batch["doc_id"], batch["text"]):
                ids = (encoder.encode(x) if x else b"") + end
                start, tokens = 0, len(ids) // 4
                while start < tokens:
                    length = next((c for c in CUTS if c <= tokens - start), tokens - start)
                    rows.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), tokens))
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype(
                {"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text")).mapInPandas(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def _best_pattern(values: np.ndarray) -> np.ndarray:
    """How many pieces of each size fill one sequence at the highest total value."""
    room = len(values)
    best, last = np.zeros(room + 1), np.zeros(room + 1, dtype=int)
    for c in range(1, room + 1):
        totals = best[c - 1::-1][:c] + values[:c]
        last[c] = totals.argmax()
        best[c] = totals[last[c]]
    pattern, c = np.zeros(room, dtype=int), room
    while c > 0 and best[c] > 0:
        pattern[last[c]] += 1
        c -= last[c] + 1
    return pattern


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Gauss-Jordan elimination; numpy's own inverse can wait for ever on its threads beside a running JVM."""
    n = len(matrix)
    rows = np.hstack([matrix.astype(float), np.eye(n)])
    for i in range(n):
        pivot = i + int(np.abs(rows[i:, i]).argmax())
        rows[[i, pivot]] = rows[[pivot, i]]
        rows[i] /= rows[i, i]
        factors = rows[:, i].copy()
        factors[i] = 0
        rows -= np.outer(factors, rows[i])
    return rows[:, n:]


def _relaxed_patterns(demand: np.ndarray, passes: int = 4000, tolerance: float = 0.002) -> list[tuple[np.ndarray, float]]:
    """Patterns and how often each is used in the linear programme's solution.

    ``demand``: pieces by size in units.  Stopping after ``passes`` still covers all demand.
    """
    room, sizes = len(demand), np.flatnonzero(demand)
    patterns = np.zeros((len(sizes), room), dtype=int)
    patterns[range(len(sizes)), sizes] = room // (sizes + 1)
    inverse = np.diag(1.0 / patterns[range(len(sizes)), sizes])
    # Slightly uneven demand: without ties, the programme can't return to patterns it has left.
    wanted = demand[sizes] + np.random.default_rng(0).random(len(sizes)) * 1e-3
    used = inverse @ wanted
    for turn in range(passes):
        prices = np.zeros(room)
        prices[sizes] = np.maximum(inverse.sum(axis=0), 0)
        column = _best_pattern(prices) * (prices > 0)  # room without value stays free
        if prices @ column < 1 + tolerance:
            break
        change = inverse @ column[sizes]
        steps = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(steps.argmin())
        if not np.isfinite(steps[out]):
            break
        patterns[out] = column
        if turn % 200 == 199:
            inverse = _inverse(patterns[:, sizes].T)
        else:
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
        used = np.maximum(inverse @ wanted, 0)
    return list(zip(patterns, used))


def plan_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole repeats that hold exactly the demanded pieces by size.

    Rounding leaves at most a few pieces per size, which are packed best-fit, largest first.
    """
    left, plan = demand.astype(int).copy(), []
    if demand.any():
        for pattern, times in _relaxed_patterns(demand):
            times = int(times + 0.01)
            if pattern.any():
                times = min(times, int((left[pattern > 0] // pattern[pattern > 0]).min()))
            if times > 0 and pattern.any():
                plan.append((pattern, times))
                left -= times * pattern
    room = len(demand)
    spaces: list[list] = [[] for _ in range(room + 1)]  # open sequences by free room
    for size in range(room, 0, -1):
        for _ in range(left[size - 1]):
            free = next((r for r in range(size, room + 1) if spaces[r]), None)
            pattern = spaces[free].pop() if free else np.zeros(room, dtype=int)
            pattern[size - 1] += 1
            spaces[(free or room) - size].append(pattern)
    return plan + [(p, 1) for group in spaces for p in group]


def bundle_pieces(counts: dict[int, int]) -> tuple[np.ndarray, dict[int, list[tuple[int, int, int, int]]]]:
    """Items to pack by size in units, and which pieces each item holds.

    ``counts``: pieces by length; those above SHORT by their length rounded up.  Equal short
    pieces share an item that is whole units long; enough stay single to fill gaps that
    are smaller than a bundle.  Returns, for each length, rows of (first piece, pieces an
    item, size, first item).
    """
    demand, layout = np.zeros(CAPACITY // UNIT, dtype=int), {}
    for length, n in sorted(counts.items()):
        together = UNIT // math.gcd(length, UNIT) if length <= SHORT else 1
        bundles = (n - math.ceil(n * length * together / CAPACITY)) // together if together > 1 else 0
        parts = layout[length] = []
        for first, per_item, items in ((0, together, bundles), (bundles * together, 1, n - bundles * together)):
            if items:
                size = -(-length * per_item // UNIT)
                parts.append((first, per_item, size, int(demand[size - 1])))
                demand[size - 1] += items
    return demand, layout


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """Adds sequence_id and offset to pieces of at most CAPACITY tokens.

    Only the histogram of lengths reaches the driver.  Ranks within a length come from
    counts of slices of ids, so a length shared by a third of all pieces is spread out.
    """
    rounded = F.when(F.col("length") <= SHORT, F.col("length")).otherwise(F.ceil(F.col("length") / UNIT) * UNIT)
    cells = pieces.withColumn("_size", rounded.cast("int")).withColumn(
        "_slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SLICES)))
    counts = cells.groupBy("_size", "_slice").agg(F.count("*").alias("_n"))
    demand, layout = bundle_pieces(dict(map(tuple, counts.groupBy("_size").agg(F.sum("_n")).collect())))
    places: dict[int, list[tuple[int, int, int]]] = {}
    filled, first_id = np.zeros(len(demand), dtype=int), 0
    for pattern, times in plan_patterns(demand):
        for s in np.flatnonzero(pattern):
            places.setdefault(int(s) + 1, []).append((int(filled[s]), first_id, times))
            filled[s] += times * pattern[s]
        first_id += times
    tables = {s: np.array(rows) for s, rows in places.items()}

    @F.pandas_udf("long")
    def sequence(lengths: pd.Series, ranks: pd.Series) -> pd.Series:
        out, all_ranks = np.zeros(len(lengths), dtype=np.int64), ranks.to_numpy()
        for length in lengths.unique():
            mine = (lengths == length).to_numpy()
            for first_piece, per_item, size, first_item in layout[length]:
                part = mine & (all_ranks >= first_piece)  # the next part overwrites its own
                item, table = first_item + (all_ranks[part] - first_piece) // per_item, tables[size]
                start, first, times = table[np.searchsorted(table[:, 0], item, side="right") - 1].T
                out[part] = first + (item - start) % times
        return pd.Series(out)

    before = Window.partitionBy("_size").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_size", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_size", "_slice").orderBy("doc_id", "start", "ids_crc32")
    ranked = cells.withColumn("_rank", F.row_number().over(inside) - 1).join(starts, ["_size", "_slice"])
    placed = ranked.withColumn("sequence_id", sequence("_size", F.col("_before") + F.col("_rank")))
    order = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "_slice", "_rank")
             .rowsBetween(Window.unboundedPreceding, -1))
    return (placed.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)))
            .drop("_size", "_slice", "_rank", "_before"))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, text: str = "text") -> DataFrame:
    """Packs every document; one row per piece with its place.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.  Null
    and empty texts are a single ``end_id``; repeated rows are packed each on their own;
    an empty table packs into nothing.
    """
    return pack_pieces(stored(token_pieces(docs, tokenizer_file, end_id, text), "pieces"))
