"""Small document tables made up for the tests, and their plain rows."""


def documents(spark, folder, rows):
    """Writes (doc_id, text[, lang, source]) rows as a documents table under ``folder``."""
    full = [(r[0], r[1], *(r[2:] or ("en", "s")), len(r[1] or "")) for r in rows]
    df = spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    df.repartition(3).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    return df


def texts_of(spark, root):
    return [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
