"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder), works on all rows that the one before it left, and
returns documents again; the last returns packed pieces. Stages are written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import language, near_duplicates, packing, passages, quality
from loglens.llm.jobs import table, vocabulary
from loglens.llm.tables import stage


def _small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches of a few hundred, which keeps the memory of a long-lived executor low."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def identified(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that resemble a known language; texts without a letter go too."""
    _small_batches(spark)
    held_out = language.is_held_out(F.col("doc_id"))
    model = language.train(docs.where(~held_out))
    least = language.usual_score(model, docs.where(held_out))
    return docs.where(model.predict(F.col("text"), least).lang_pred != language.UNKNOWN)


def good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules keep."""
    _small_batches(spark)
    return docs.join(quality.judge(docs, table(spark, tables, "labels")).where("kept").select("doc_id"), "doc_id", "left_semi")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    _small_batches(spark)
    return docs.join(near_duplicates.near_duplicates(docs, width=5).where("kept").select("doc_id"), "doc_id", "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that earlier ones have too; a text may end up empty."""
    _small_batches(spark)
    name = max(docs.columns, key=len) + "_spans"
    spans = passages.repeated_passages(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "end_word")).alias(name))
    text = passages.without_passages(F.col("text"), F.col(name))
    cut = docs.join(spans, "doc_id", "left").withColumn("text", text)
    return cut.withColumn("n_chars", F.when(F.col(name).isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sequences of at most 1,024 tokens; one row per piece of a document."""
    _small_batches(spark)
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", identified),
    ("quality", good),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, tables, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables), name.replace(" ", "-"))
    return docs
