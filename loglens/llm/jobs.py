"""Corpus jobs `(spark, tables folder) -> DataFrame`, each over whole tables and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import centroids, html_text, language, licenses, near_duplicates, packing, passages, quality, search, sentence_pieces, token_counts, toxicity, whitening


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    judged = quality.judge(table(spark, tables, "documents"), table(spark, tables, "labels"))
    return judged.select("doc_id", *[F.col(f"signals.{name}") for name in quality.SIGNALS[:5]], "base_failed", "kept")


def token_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of the documents for every context limit."""
    return token_counts.token_length_table(table(spark, tables, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their word pairs."""
    return near_duplicates.near_duplicates(table(spark, tables, "documents"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses that each document names."""
    return licenses.scan(table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(table(spark, tables, "pages"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, a third of them held out from training."""
    return language.identify(table(spark, tables, "documents"))


def _vectors(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return search.top_k(_vectors(spark, tables), F.col("id") % 20 == 0)


def sentence_piece_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    encoded = sentence_pieces.encode_documents(table(spark, tables, "documents"), vocabulary("piece_bpe_32k.model"), with_ids=False)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return packing.pack_documents(table(spark, tables, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def repeated_document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(table(spark, tables, "documents"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and toxic passages of every document, a third of them held out from training."""
    return toxicity.score_documents(table(spark, tables, "documents"), table(spark, tables, "labels"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster of every vector after ten rounds around eight centroids."""
    return centroids.cluster_vectors(_vectors(spark, tables)).withColumnRenamed("id", "vec_id")


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector along the four leading directions of variance, scaled to variance 1."""
    return whitening.whiten(_vectors(spark, tables)).withColumnRenamed("id", "vec_id")
