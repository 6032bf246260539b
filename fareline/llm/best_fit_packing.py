"""Packing documents into as few sequences as possible by linear grouping, then best fit.

Only documents longer than a sequence are cut.  Long pieces are ranked by length and dealt
into groups of equal number; within a group all count as long as its longest.  A linear
programme over these few lengths chooses configurations (which groups share a sequence).
Actual pieces then take the places of their groups, which frees what the rounding had added.
Sequences that stay too empty are given up again, and all pieces left over fill the free room
best-fit, longest first.
"""

from __future__ import annotations

import json
import re
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 2048
#: Pieces longer than this part of a sequence are grouped; the others fill gaps.
LARGE_PART = 8
GROUPS = 64
#: A configured sequence may leave this many tokens free before best fit; the best choice is taken.
SPARE = (8, 16, 32, 64, CAPACITY)
#: Pieces of one length are ranked in slices of about this many.
SLICE_ROWS = 250_000

_NO_ID = -(1 << 63)  # in place of null, which would turn a batch's ids into floats

# What both tokenizer libraries split alike; other texts take the slower one, which defines the ids.
_RARE = re.compile(r"[^\t\n\r -~\xa0-ɏΑ-ΡΣ-ϿЀ-ҁ‐-‧"
                   r"₠-₿ぁ-ゖァ-ヺ一-龥가-힣]")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Token ids of whole texts under a byte-level BPE tokenizer file."""

    def __init__(self, definition: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_str(definition)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as themselves
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        parts = json.loads(definition)
        self.special = [t["content"] for t in parts["added_tokens"]]
        ranks = {bytes(byte[c] for c in token): i for token, i in parts["model"]["vocab"].items()
                 if token not in self.special}
        self.fast = Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if _RARE.search(text) or any(s in text for s in self.special):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return self.fast.encode_to_numpy(text, disallowed_special=())


def document_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, text: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and ``end_id``.

    Documents longer than a sequence end in full pieces; their first piece holds the rest.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteEncoder(definition)
        for batch in batches:
            rows = []
            for doc_id, x in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(x or ""), end_id).astype("<u4").tobytes()
                tokens = len(ids) // 4
                ends = range(tokens % CAPACITY or CAPACITY, tokens + 1, CAPACITY)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
                    start = end
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col(text).alias("text"))
            .mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID))))


def _best_configuration(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size fill one sequence at the highest total value."""
    best = np.zeros(capacity + 1)
    steps = []  # for each size and repeat: where taking one more piece pays
    for size, value in zip(sizes, values):
        for _ in range(capacity // size if value > 0 else 0):
            taken = best.copy()
            taken[size:] = np.maximum(best[size:], best[:-size] + value)
            better = taken > best
            if not better.any():
                break
            steps.append((size, better))
            best = taken
    count, room = dict.fromkeys(sizes.tolist(), 0), capacity
    for size, better in reversed(steps):
        if better[room]:
            count[int(size)] += 1
            room -= size
    return np.array([count[s] for s in sizes.tolist()])


def _configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int, passes: int = 2000) -> list[tuple[np.ndarray, int]]:
    """Configurations of the linear programme's solution, each with whole repeats, rounded down.

    New configurations enter while one is worth more than a sequence at the current prices.
    """
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(passes):
        prices = np.maximum(np.linalg.solve(basis.T, np.ones(len(sizes))), 0)
        entering = _best_configuration(sizes, prices, capacity)
        if prices @ entering < 1 + 1e-6:
            break
        used, change = np.linalg.solve(basis, np.column_stack([demand, entering])).T
        steps = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(steps.argmin())] = entering
    used = np.linalg.solve(basis, demand)
    return [(basis[:, i].round().astype(int), int(n + 1e-6)) for i, n in enumerate(used) if n >= 1 - 1e-6]


class Groups:
    """Long pieces in groups of equal number, and the configurations chosen for them."""

    def __init__(self, demand: np.ndarray) -> None:
        capacity = len(demand)
        self.sizes = np.arange(capacity // LARGE_PART + 1, capacity)
        self.upto = np.cumsum(demand[self.sizes - 1])  # pieces up to each length
        total = int(self.upto[-1])
        ends = np.unique(np.ceil(np.linspace(0, total, min(GROUPS, total) + 1)[1:]).astype(int))
        tops = self.sizes[np.searchsorted(self.upto, ends)]
        last = np.r_[tops[1:] != tops[:-1], True][:len(tops)]  # groups with the same longest piece are one
        self.tops, self.ends = tops[last], ends[last]
        self.starts = np.r_[0, self.ends[:-1]][:len(self.ends)]
        self.configurations = _configurations(self.tops, self.ends - self.starts, capacity) if total else []

    def size_at(self, rank: int) -> int:
        return int(self.sizes[np.searchsorted(self.upto, rank, "right")])


class Plan:
    """Places for all pieces, found from the number of pieces of each length alone.

    A run is a range of sequences with the same contents.  ``places[size]`` rows are
    (first rank, first sequence, pieces in each sequence, offset of the first of them).
    """

    def __init__(self, demand: np.ndarray, groups: Groups, spare: int) -> None:
        self.capacity = len(demand)
        self.left = demand.astype(int)
        self.ranked = np.zeros(self.capacity, dtype=int)
        self.places: dict[int, list[tuple[int, int, int, int]]] = {}
        self.rooms: list[list[tuple[int, int]]] = [[] for _ in range(self.capacity + 1)]
        self.sequences = 0
        next_rank = dict(zip(groups.tops.tolist(), groups.starts.tolist()))
        ends = dict(zip(groups.tops.tolist(), groups.ends.tolist()))
        for configuration, times in groups.configurations:
            slots = [int(t) for t, n in zip(groups.tops, configuration) for _ in range(n)]
            times = min([times, *((ends[t] - next_rank[t]) // slots.count(t) for t in slots)])
            firsts = []
            for top in slots:
                firsts.append(next_rank[top])
                next_rank[top] += times
            self._substitute(groups, firsts, times, spare)
        for size in range(self.capacity, 0, -1):
            self._fill_best(size)

    def _put(self, size: int, first: int, times: int, each: int, offset: int) -> None:
        self.places.setdefault(size, []).append((int(self.ranked[size - 1]), first, each, offset))
        self.ranked[size - 1] += times * each
        self.left[size - 1] -= times * each

    def _substitute(self, groups: Groups, firsts: list[int], times: int, spare: int) -> None:
        """Fills ``times`` sequences with actual pieces: for each place, those from a rank on."""
        # A run ends where any place goes on to the next length.
        inner = {int(u) - f for f in firsts for u in groups.upto[np.searchsorted(groups.upto, f, "right"):
                                                                 np.searchsorted(groups.upto, f + times)]}
        bounds = sorted({0, times} | inner)
        for begin, end in zip(bounds, bounds[1:]):
            sizes = [groups.size_at(f + begin) for f in firsts]
            if (room := self.capacity - sum(sizes)) <= spare:
                offset = 0
                for size in sizes:
                    self._put(size, self.sequences, end - begin, 1, offset)
                    offset += size
                self.rooms[room].append((self.sequences, end - begin))
                self.sequences += end - begin

    def _fill_best(self, size: int) -> None:
        """Puts all pieces of one length where they leave least room, or opens sequences."""
        room = size
        while left := int(self.left[size - 1]):
            while room < self.capacity and not self.rooms[room]:
                room += 1
            if self.rooms[room]:
                first, times = self.rooms[room].pop()
            else:
                first, times = self.sequences, -(-left // (self.capacity // size))
                self.sequences += times
            each = min(room // size, left)
            full = min(times, left // each)
            self._put(size, first, full, each, self.capacity - room)
            self.rooms[room - each * size].append((first, full))
            if full < times:
                self.rooms[room].append((first + full, times - full))

    def locate(self, size: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces of one length with these ranks."""
        table = np.array(self.places[size])
        start, first, each, offset = table[np.searchsorted(table[:, 0], ranks, side="right") - 1].T
        return first + (ranks - start) // each, offset + (ranks - start) % each * size


def plan_places(demand: np.ndarray) -> Plan:
    """The plan with the fewest sequences; ``demand[i]`` pieces are i + 1 tokens long."""
    groups = Groups(demand)
    return min((Plan(demand, groups, spare) for spare in SPARE), key=lambda plan: plan.sequences)


def pack_best_fit(pieces: DataFrame) -> DataFrame:
    """Adds sequence_id and offset to stored pieces of at most CAPACITY tokens.

    Only the number of pieces of each length reaches the driver.  A length that many pieces
    share is ranked in slices, whose number grows with the table.
    """
    slices = pieces.count() // SLICE_ROWS + 1
    cells = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(slices)))
    counts = cells.groupBy("length", "_slice").agg(F.count("*").alias("_n"))
    demand = np.zeros(CAPACITY, dtype=int)
    for size, n in counts.groupBy("length").agg(F.sum("_n")).collect():
        demand[size - 1] = n
    plan = plan_places(demand)

    @F.pandas_udf("sequence_id long, offset long")
    def place(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(sizes), 2), dtype=np.int64)
        for size in sizes.unique():
            mine = (sizes == size).to_numpy()
            out[mine] = np.column_stack(plan.locate(int(size), ranks[mine].to_numpy()))
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("length", "_slice").orderBy("doc_id", "start", "ids_crc32")
    ranked = cells.withColumn("_rank", F.row_number().over(inside) - 1).join(starts, ["length", "_slice"])
    return (ranked.withColumn("_place", place("length", F.col("_before") + F.col("_rank")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def pack_whole_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 0, text: str = "text") -> DataFrame:
    """Packs every document, cutting only those longer than a sequence; one row per piece.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  Null and empty
    texts are a single ``end_id``; repeated rows, and rows that share an id or have none, are
    packed each on their own; other columns are ignored; an empty table packs into nothing.
    """
    return pack_best_fit(stored(document_pieces(docs, tokenizer_file, end_id, text), "whole-pieces"))
