"""Corpus preparation from raw documents to packed training sequences.

Each stage is a function (spark, docs, sf_dir) -> DataFrame.  A stage's result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import language_id, mixture, packing, secret_scan, simhash_dedup
from fareline.llm.queries import read_documents, tokenizer_file
from fareline.llm.storage import stored, use_small_batches

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no recognisable language and labels the others with the one found."""
    use_small_batches(spark)
    found = language_id.predict_language(docs, language_id.fit_language_model(docs))
    return found.filter((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= 0.5)).withColumn(
        "lang", F.col("lang_pred")).select(COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    use_small_batches(spark)
    return simhash_dedup.keep_first_of_each(docs, shingle_words=4, max_bits=4).select(COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by a mark; every document stays."""
    use_small_batches(spark)
    clean = secret_scan.scan_secrets(docs).withColumn("text", secret_scan.redacted())
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of the words."""
    mixed = mixture.sample_mixture(docs.withColumn("size", mixture.word_count()))
    repeats = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.withColumn("copy", F.explode(repeats)).select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the mixed documents and their places in sequences."""
    use_small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("secret removal", without_secrets),
    ("source mixture", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
