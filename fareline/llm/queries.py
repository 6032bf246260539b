"""Runnable corpus jobs: each reads the stored documents under ``root`` and returns one table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import (best_fit_packing, fingerprints, language_id, license_scan, mixture, packing,
                          phrases, quality_rules, ranked_search, secret_scan, simhash_dedup, suffix_dedup)
from fareline.llm.storage import stored, use_small_batches


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names; the word-level one if not told otherwise."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document.

    ``base_failed`` marks texts under 50 words or with more than half their words in
    repeated three-word windows; other rules can only reject further documents.
    """
    rated = quality_rules.rate_quality(read_documents(spark, root))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    n, again = F.col("n_words"), F.col("n_repeat_words")
    return (rated.select("doc_id", *[F.col(f"quality.{c}").alias(c) for c in counts], "kept", "failed")
            .withColumn("base_failed", (n < 50) | (100 * again > 50 * n))
            .select("doc_id", *counts, "base_failed", (~F.col("base_failed") & F.col("kept")).alias("kept"),
                    "failed"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document so that each source meets its weighted target."""
    docs = read_documents(spark, root).select("doc_id", "source", mixture.word_count().alias("size"))
    return mixture.sample_mixture(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "copies", "source")


def _joined(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document, with the places of plain citations."""
    found = license_scan.scan_licenses(read_documents(spark, root).select("doc_id", "text"))
    names = [t.name for t in license_scan.CITATIONS]
    cited = F.filter("licenses", lambda m: m["template"].isin(names))
    return (found.select("doc_id", "n_words", "licenses", cited.alias("cited"))
            .select("doc_id", "n_words", F.size("cited").cast("long").alias("n_base"),
                    F.array_min("cited.word").alias("first_word"), F.array_max("cited.word").alias("last_word"),
                    _joined(F.col("cited.label")).alias("base_labels"),
                    _joined(F.col("licenses.label")).alias("labels"),
                    F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score")))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and digest of the strong kinds, and all spans."""
    found = secret_scan.scan_secrets(read_documents(spark, root).select("doc_id", "text")).drop("text")
    strong = ("assign", "access", "hex")
    base = F.filter("secrets", lambda s: s["kind"].isin(*strong))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, strong), F.sha2(_span_list(base), 256).alias("base_sha256"),
                        _span_list(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    Documents whose CRC-32 of the id leaves 2 on division by 4 are held out of training.
    """
    docs = read_documents(spark, root).withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    model = language_id.fit_language_model(docs.filter(~F.col("held_out")))
    return language_id.predict_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def _hex(fingerprint: str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of a half-edited copy, with their likeness.

    For every hundredth document, ``n_near`` counts the distinct fingerprints in the
    corpus within three bits of its own.
    """
    found = stored(fingerprints.edited_fingerprints(read_documents(spark, root)), "fingerprints")
    asked = found.filter(F.col("doc_id") % 100 == 0)
    near = fingerprints.near_fingerprints(found.select("fingerprint"), asked.select("fingerprint"), radius=3)
    counts = asked.select("doc_id", "fingerprint").distinct().join(
        near.groupBy(F.col("query").alias("fingerprint")).agg(F.count("*").alias("n_near")), "fingerprint")
    own = F.col("fingerprint")
    return found.join(counts, ["doc_id", "fingerprint"], "left").select(
        "doc_id", "n_chars", "edited_sha256", _hex("fingerprint").alias("fingerprint"),
        _hex("edited_fingerprint").alias("edited_fingerprint"),
        fingerprints.likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(own, F.col("next_fingerprint")).alias("near_next"), "n_near")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Bit fingerprint of every document and the smallest id of its group of near duplicates."""
    found = simhash_dedup.near_duplicates(read_documents(spark, root), shingle_words=4, max_bits=4)
    return found.select("doc_id", _hex("fingerprint").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return packing.pack_documents(read_documents(spark, root), tokenizer_file())


def whole_document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document in as few sequences as possible; only documents longer than one are cut."""
    return best_fit_packing.pack_whole_documents(read_documents(spark, root), tokenizer_file("byte_bpe_50k.json"))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte strings that stand earlier in the corpus."""
    found = suffix_dedup.remove_repeated_substrings(read_documents(spark, root))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", (F.length("kept") + lost).alias("n_bytes"), lost.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item, to find where its text leaked."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    return ranked_search.search_documents(read_documents(spark, root), items, k=10)


def standing_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most above chance."""
    return phrases.collocations(read_documents(spark, root), at_least=100, covered=100, top=2000)
