"""Best-fit packing: plans over made-up length counts, and whole tables against the tokenizer."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareline.llm import best_fit_packing, queries
from fareline.llm.best_fit_packing import CAPACITY, ByteEncoder, pack_whole_documents, plan_places
from tests.llm.brute_force import documents, texts_of


def _fill(demand):
    """Places every piece, checks that sequences have no gap or overlap, and counts them."""
    plan = plan_places(demand)
    cells = []
    for size in np.flatnonzero(demand) + 1:
        sequences, offsets = plan.locate(int(size), np.arange(demand[size - 1]))
        cells += zip(sequences.tolist(), offsets.tolist(), [int(size)] * len(offsets))
    ends = {}
    for sequence, offset, size in sorted(cells):
        assert ends.get(sequence, 0) == offset
        ends[sequence] = offset + size
    assert max(ends.values()) <= len(demand) and len(ends) == plan.sequences
    return plan.sequences


@pytest.mark.parametrize("low, high, allowed", [(0, 2048, 1.005), (0, 400, 1.002), (299, 899, 1.01), (1, 2, 1.001)])
def test_plans_need_few_sequences(low, high, allowed):
    demand = np.bincount(np.random.default_rng(3).integers(low, high, 20_000), minlength=CAPACITY)
    least = (demand * np.arange(1, CAPACITY + 1)).sum() / CAPACITY
    assert _fill(demand) <= allowed * least + 1


def test_small_plans():
    random = np.random.default_rng(5)
    for pieces in range(1, 40):
        demand = np.bincount(random.integers(0, random.integers(1, 65), pieces), minlength=64)
        assert _fill(demand) <= 1.5 * (demand * np.arange(1, 65)).sum() / 64 + 1


def test_pairs_that_fit_exactly():
    demand = np.zeros(CAPACITY, dtype=int)
    demand[[1199, 847, 2047]] = 500
    assert _fill(demand) == 1000


def test_encoder_agrees_with_the_tokenizer():
    path = queries.tokenizer_file("byte_bpe_50k.json")
    encoder = ByteEncoder(open(path, encoding="utf-8").read())
    tokenizer = Tokenizer.from_file(path)
    for text in ["", " ", "it's  two\n\n words\t", "é ñ 日本 🙂 ﬁ́ <|endoftext|> x", "a\x1cb\x85c\u2003d", "x" * 9000, "12ab³ ½"]:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["odd", "sf0.001", "made up"])
def test_packed_tables(spark, data_dir, tmp_path, name):
    root = os.path.join(data_dir, name)
    if name == "made up":  # null, empty, repeated and long texts
        root = str(tmp_path)
        documents(spark, root, [(1, None), (2, ""), (2, ""), (None, "no id"), (7, "long text " * 9000), (8, "x y z")] * 3)
    rows = queries.whole_document_sequences(spark, root).collect()
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    wanted = []
    for doc_id, text in texts_of(spark, root):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        cuts = [0, *range(len(ids) % CAPACITY or CAPACITY, len(ids) + 1, CAPACITY)]
        wanted += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((tuple(r[:5]) for r in rows), key=str) == sorted(wanted, key=str)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert ends.get(r.sequence_id, 0) == r.offset
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= CAPACITY
    assert len(ends) <= 1.02 * sum(ends.values()) / CAPACITY + 1


def test_empty_table_and_other_columns(spark):
    docs = spark.createDataFrame([(5, "a b", 1, 2)], "doc_id int, text string, length int, _slice int")
    path = queries.tokenizer_file("byte_bpe_50k.json")
    assert pack_whole_documents(docs.limit(0), path).count() == 0
    row = pack_whole_documents(docs, path).first()
    assert (row.doc_id, row.length, row.sequence_id, row.offset) == (5, 3, 0, 0)


def test_one_length_is_ranked_in_slices(spark, monkeypatch):
    monkeypatch.setattr(best_fit_packing, "SLICE_ROWS", 100)
    pieces = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(0).alias("start"), F.lit(700).cast("long").alias("length"),
                                      F.lit(0).alias("ids_crc32"))
    placed = best_fit_packing.pack_best_fit(pieces)
    assert placed.select("sequence_id", "offset").distinct().count() == 5000
    assert placed.agg(F.max("sequence_id")).first()[0] == 2499
