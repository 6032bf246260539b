"""Short pieces fill their sequences; places never overlap."""

import random

import pytest
from pyspark.sql import functions as F

from fareline.llm import packing, queries
from tests.llm.brute_force import documents


@pytest.mark.parametrize("lengths", [[1], [21], [61], [127], range(1, 129), range(1, 1025)],
                         ids=["one", "21", "61", "127", "short", "mixed"])
def test_little_padding(spark, lengths):
    random.seed(2)
    rows = [(i, 0, random.choice(lengths), 0, 0) for i in range(40_000 if max(lengths) < 200 else 5_000)]
    pieces = spark.createDataFrame(rows, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
    packed = packing.pack_pieces(pieces)
    places = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in places) == len(rows)
    assert all(r.used == r.end <= packing.CAPACITY for r in places)
    if len(lengths) == 1:
        least = -(-len(rows) // (packing.CAPACITY // lengths[0]))
    else:
        least = -(-sum(r[2] for r in rows) // packing.CAPACITY)
    assert len(places) <= least * 1.02 + 1


def test_fingerprints_of_repeated_ids(spark, tmp_path):
    documents(spark, str(tmp_path), [(100, "a b c"), (100, "a b c"), (100, "d e f"), (7, "a b c")])
    rows = queries.document_fingerprints(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.n_near) for r in rows if r.doc_id == 100) == [(100, 1)] * 3 and len(rows) == 4
