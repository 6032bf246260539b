"""Exact removal of repeated substrings by sorting suffixes.

A suffix matters here only if its first LENGTH bytes occur elsewhere, so suffixes are
first dealt out by an anchor: the least hash among the byte strings of ANCHOR bytes in
those first LENGTH bytes.  Equal starts have equal anchors, and neighbouring suffixes
mostly share one, so a stretch of suffixes travels as one row with a hash of its bytes.
Stretches with equal bytes settle at once.  Where an anchor stands in different bytes,
the suffixes themselves are sorted deep-shallow: a multikey quicksort orders them to a
shallow depth, and blind tries order the groups that still share a prefix.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.storage import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH = 100
ANCHOR = 32
_STARTS = LENGTH - ANCHOR + 1  # anchors per suffix start
_POSITION_BITS = 24
_CHUNK_BYTES = 1 << 18
_RANDOM = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_STEP = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                                0xA0761D6478BD642F)]

# First bytes that the multikey sort looks at before blind tries take over.
_SHALLOW = 24
_SUFFIXES_AT_ONCE = 1 << 18

PLACE = "doc_id long, text_hash long, start int, n int"


def _stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, hash of bytes, start, number of suffixes, anchor's distance) of joined texts' stretches."""
    h = _RANDOM[data]
    for i, step in enumerate(_STEP):  # hashes of 2, 4, 8, 16 and 32 bytes
        size = 1 << i
        h = h[:-size] * step + h[size:]
    mixed = (h ^ (h >> np.uint64(29))) * _STEP[0]
    mixed ^= mixed >> np.uint64(32)
    mask = np.uint64((1 << max(_POSITION_BITS, len(data).bit_length())) - 1)
    least = (mixed & ~mask) | np.arange(len(mixed), dtype=np.uint64)
    size = 1
    while 2 * size <= _STARTS:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = _STARTS - size
    least = np.minimum(least[:len(least) - rest], least[rest:])
    valid = np.ones(len(least), dtype=bool)
    for end in ends[:-1]:
        valid[max(0, end - LENGTH + 1):end] = False
    places = np.flatnonzero(valid)
    anchors = (least[places] & mask).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    n = np.diff(np.r_[first, len(places)])
    start, size = places[first], n + LENGTH - 1
    mark = np.zeros(len(first), dtype=np.uint64)
    for offset in range(0, LENGTH + _STARTS, ANCHOR):
        mark = (mark ^ h[start + np.minimum(offset, size - ANCHOR)]) * _STEP[1]
        mark ^= mark >> np.uint64(31)
    return mixed[anchors[first]].view(np.int64), (mark + size.astype(np.uint64)).view(np.int64), start, n, anchors[first] - start


def _as_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [(d, x.encode("utf-8", "surrogatepass"), h)
                 for d, x, h in zip(batch["doc_id"], batch["text"], batch["text_hash"])]
        texts = [t for t in texts if len(t[1]) >= LENGTH]
        first = 0
        while first < len(texts):
            last, size = first, 0
            while last < len(texts) and (last == first or size < _CHUNK_BYTES):
                size += len(texts[last][1])
                last += 1
            part = texts[first:last]
            ends = np.cumsum([len(x) for _, x, _ in part])
            joined = np.frombuffer(b"".join(x for _, x, _ in part), np.uint8)
            anchor, mark, start, n, distance = _stretches(joined, ends)
            owner = np.searchsorted(ends, start, side="right")
            yield pd.DataFrame({
                "anchor": anchor, "bytes_hash": mark,
                "doc_id": pd.array([d for d, _, _ in part], dtype="Int64")[owner],
                "text_hash": np.array([h for *_, h in part], dtype=np.int64)[owner],
                "start": (start - np.r_[0, ends][owner]).astype(np.int32), "n": n.astype(np.int32),
                "distance": distance.astype(np.int32)})
            first = last


_SETTLED = ["anchor", "doc_id", "text_hash", "start", "n", "distance", "repeated"]


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches sorted by anchor, bytes and place: ``repeated`` ones, and open ones.

    A stretch is open if it is the first with its bytes but not the only one at its anchor.
    """
    held = None  # the last first-of-its-bytes, as its anchor may come again
    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        anchor, mark = batch["anchor"].to_numpy(), batch["bytes_hash"].to_numpy()
        same = np.r_[False, (anchor[1:] == anchor[:-1]) & (mark[1:] == mark[:-1])]
        firsts = np.flatnonzero(~same)
        own = np.repeat(firsts, np.diff(np.r_[firsts, len(batch)]))
        doc, start = batch["doc_id"].fillna(-1).to_numpy(np.int64), batch["start"].to_numpy()
        earlier = same & ((doc != doc[own]) | (start != start[own]))
        among = anchor[firsts]
        again = np.r_[False, among[1:] == among[:-1]]
        shared = again | np.r_[again[1:], False]
        if held is not None and held["shared"].iloc[0]:
            shared[0] = True
        is_open = np.zeros(len(batch), dtype=bool)
        is_open[firsts[:-1]] = shared[:-1]
        held = batch.iloc[firsts[-1:]].assign(shared=shared[-1])
        out = batch[earlier | is_open].assign(repeated=earlier[earlier | is_open])
        yield out[_SETTLED]
    if held is not None and held["shared"].iloc[0]:
        yield held.assign(repeated=False)[_SETTLED]


def _blind_trie(suffixes: list[bytes]) -> list[list[int]]:
    """Groups of equal byte strings, in order; all strings are equally long.

    A node knows only the depth at which its strings part and their bytes there.  A new
    string goes down without comparing what lies between, and is then compared once with
    the string it ends at.
    """
    root: list = [None, [0]]  # a leaf: [None, members]; an inner node: [depth, children by byte]
    for i, suffix in enumerate(suffixes[1:], 1):
        node, path = root, []
        while node[0] is not None:
            path.append(node)
            node = node[1].get(suffix[node[0]]) or next(iter(node[1].values()))
        other = suffixes[node[1][0]]
        if other == suffix:
            node[1].append(i)
            continue
        depth = next(k for k, (a, b) in enumerate(zip(suffix, other)) if a != b)
        above = [n for n in path if n[0] < depth]
        here = path[len(above)] if len(above) < len(path) else node
        if here[0] == depth:
            here[1][suffix[depth]] = [None, [i]]
            continue
        split = [depth, {other[depth]: here, suffix[depth]: [None, [i]]}]
        if above:
            above[-1][1][suffix[above[-1][0]]] = split
        else:
            root = split
    groups, stack = [], [root]
    while stack:
        node = stack.pop()
        if node[0] is None:
            groups.append(node[1])
        else:
            stack.extend(node[1][b] for b in sorted(node[1], reverse=True))
    return groups


def _repeats(rows: pd.DataFrame, suffix: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Which suffixes of open stretches start like one at an earlier place.

    ``suffix``: where each starts within its stretch; ``row``: the stretch it is in.
    """
    pieces = rows["bytes"].tolist()
    joined = np.frombuffer(b"".join(pieces) + bytes(8), np.uint8)
    base = np.cumsum([0, *map(len, pieces[:-1])])
    at = base[row] + suffix
    words = np.zeros(len(joined) - 7, dtype=np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | joined[i:i + len(words)]
    keys = [words[at + i] for i in range(0, _SHALLOW, 8)]
    group = rows["anchor"].to_numpy()[row]
    side = rows["distance"].to_numpy()[row] - suffix
    # Stretches come by place, and the sort is stable, so the first of equal suffixes is the earliest.
    order = np.lexsort((*keys[::-1], side, group))
    tied = np.ones(len(order) - 1, dtype=bool)
    for key in (*keys, side, group):
        tied &= key[order[1:]] == key[order[:-1]]
    edges = np.flatnonzero(np.diff(np.r_[False, tied, False].astype(np.int8)))
    repeated = np.zeros(len(row), dtype=bool)
    data, at, doc, start = joined.tobytes(), at.tolist(), rows["place"].tolist(), rows["start"].tolist()
    for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):
        run = order[low:high + 1].tolist()
        deep = [data[at[i] + _SHALLOW:at[i] + LENGTH] for i in run]
        groups = [range(len(run))] if deep.count(deep[0]) == len(deep) else _blind_trie(deep)
        for members in groups:
            first = run[members[0]]
            place = (doc[row[first]], start[row[first]] + suffix[first])
            for k in members[1:]:
                i = run[k]
                repeated[i] = (doc[row[i]], start[row[i]] + suffix[i]) != place
    return repeated


def _resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated suffixes of open stretches, which come sorted by anchor and place."""
    def repeated_in(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        rows["place"] = rows["doc_id"].fillna(np.iinfo(np.int64).min)
        n, distance = rows["n"].to_numpy(), rows["distance"].to_numpy()
        row = np.repeat(np.arange(len(rows)), n)
        suffix = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        found = np.zeros(len(row), dtype=bool)
        if len(row) <= 8 * _SUFFIXES_AT_ONCE:
            found = _repeats(rows, suffix, row)
        else:  # a crowded anchor: equal suffixes lie equally far before it
            side = distance[row] - suffix
            for one in range(_STARTS):
                mine = np.flatnonzero(side == one)
                if len(mine):
                    found[mine] = _repeats(rows, suffix[mine], row[mine])
        mine = np.flatnonzero(found)
        begin = mine[np.r_[True, (np.diff(mine) > 1) | (np.diff(row[mine]) > 0)]] if len(mine) else mine
        end = mine[np.r_[(np.diff(mine) > 1) | (np.diff(row[mine]) > 0), True]] if len(mine) else mine
        owner = rows.iloc[row[begin]]
        return pd.DataFrame({"doc_id": owner["doc_id"].to_numpy(), "text_hash": owner["text_hash"].to_numpy(),
                             "start": (owner["start"].to_numpy() + suffix[begin]).astype(np.int32),
                             "n": (end - begin + 1).astype(np.int32)}).astype({"doc_id": "Int64"})

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        batch["doc_id"] = batch["doc_id"].astype("Int64")
        while len(batch):
            sizes = batch["n"].cumsum().to_numpy() + sum(int(b["n"].sum()) for b in waiting)
            anchors = batch["anchor"].to_numpy()
            full = int(np.searchsorted(sizes, _SUFFIXES_AT_ONCE))
            changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            if waiting and waiting[-1]["anchor"].iloc[-1] != anchors[0]:
                changes = np.r_[0, changes]
            changes = changes[changes >= full]
            if full >= len(batch) or not len(changes):
                waiting.append(batch)
                break
            yield repeated_in(pd.concat([*waiting, batch.iloc[:changes[0]]]))
            waiting, batch = [], batch.iloc[changes[0]:]
    if waiting:
        yield repeated_in(pd.concat(waiting))


def _cut_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, text_hash, stretches in zip(*[batch[c] for c in ("doc_id", "text", "text_hash", "open")]):
            data = text.encode("utf-8", "surrogatepass")
            rows += [(s["anchor"], doc_id, text_hash, s["start"], s["n"], s["distance"],
                      data[s["start"]:s["start"] + s["n"] + LENGTH - 1]) for s in stretches]
        yield pd.DataFrame(rows, columns=["anchor", "doc_id", "text_hash", "start", "n", "distance", "bytes"]).astype(
            {"doc_id": "Int64"})


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept, removed = [], []
        for text, found in zip(batch["text"], batch["found"]):
            data, spans = text.encode("utf-8", "surrogatepass"), []
            for s in sorted((s["start"], s["start"] + s["n"] + LENGTH - 1) for s in (found if found is not None else ())):
                if spans and s[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], s[1])
                else:
                    spans.append(list(s))
            edges = [0, *(x for s in spans for x in s), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed.append([{"start": a, "end": b} for a, b in spans])
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "kept": kept, "removed": removed})


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, removed): each text's UTF-8 bytes without those that repeat earlier ones.

    A byte goes if a string of LENGTH bytes over it also starts earlier: in a document with
    a smaller id, or before in the same one.  ``removed`` lists the maximal runs as byte
    offsets, end exclusive.  Matches never cross documents, and are judged on the input.
    Null and empty texts keep nothing and lose nothing.  Null ids count as the smallest.
    A row repeated under the same id counts as one place, so neither copy removes the other.
    """
    whole = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    row = "anchor long, bytes_hash long, doc_id long, text_hash long, start int, n int, distance int"
    ordered = whole.mapInPandas(_as_stretches, row).repartition("anchor").sortWithinPartitions(
        "anchor", "bytes_hash", F.col("doc_id").asc_nulls_first(), "start")
    settled = stored(ordered.mapInPandas(
        _settle, "anchor long, doc_id long, text_hash long, start int, n int, distance int, repeated boolean"), "settled")

    def per_document(rows: DataFrame, name: str, *fields: str) -> DataFrame:
        return rows.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
            F.collect_list(F.struct(*fields)).alias(name))

    same = (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    unsettled = per_document(settled.filter(~F.col("repeated")), "open", "anchor", "start", "n", "distance")
    cut = whole.join(unsettled, same).select("doc_id", "text", "text_hash", "open").mapInPandas(
        _cut_open, f"anchor long, {PLACE}, distance int, bytes binary")
    resolved = cut.repartition("anchor").sortWithinPartitions(
        "anchor", F.col("doc_id").asc_nulls_first(), "start").mapInPandas(_resolve, PLACE)
    found = settled.filter("repeated").select("doc_id", "text_hash", "start", "n").unionByName(resolved)
    return whole.join(per_document(found, "found", "start", "n"), same, "left").select(
        "doc_id", "text", "found").mapInPandas(
        _remove, "doc_id long, kept binary, removed array<struct<start:int,end:int>>")
