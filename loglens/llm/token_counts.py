"""Exact token statistics of a corpus for every context limit, from a histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.byte_tokens import byte_encoder

#: Lengths per block of the suffix sums; each block is summed by itself, then block totals are added.
BLOCK = 1024


def encoded_lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row `n_tokens` per document (null text: empty, 0 tokens); repeated rows count each time."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(vocabulary)
        for batch in batches:
            yield pa.record_batch([pa.array(encoder.lengths(batch.column(0)), pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(measure, "n_tokens long")


def length_table(lengths: DataFrame) -> DataFrame:
    """Totals for every context limit that is some document's length.

    lengths: one row `n_tokens` per document. Returns per distinct length: n_tokens; n_docs of that
    length; n_docs_longer; total_tokens of the corpus; truncated_tokens, what remains when each
    document is cut at n_tokens; tokens_cut; share_fitting, the part of documents that fit whole,
    which makes the table a quantile function as well. For a limit between two lengths L < x < M:
    truncated(x) = truncated(L) + (x - L) * n_docs_longer(L). An empty table gives no rows.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")).withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("tokens").over(everything).alias("total_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    n_longer = F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_above")
    tokens_longer = F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer), F.lit(0)) + F.col("tokens_above")
    return (
        counts.join(blocks, "block")
        .select("n_tokens", "n_docs", n_longer.alias("n_docs_longer"), "total_tokens", (tokens_longer - n_longer * F.col("n_tokens")).alias("tokens_cut"), "all_docs")
        .select(
            "n_tokens",
            "n_docs",
            "n_docs_longer",
            "total_tokens",
            (F.col("total_tokens") - F.col("tokens_cut")).alias("truncated_tokens"),
            "tokens_cut",
            (1 - F.col("n_docs_longer") / F.col("all_docs")).alias("share_fitting"),
        )
    )


def token_length_table(docs: DataFrame, vocabulary: str) -> DataFrame:
    """:func:`length_table` of the documents' texts under a byte-level BPE vocabulary file."""
    return length_table(encoded_lengths(docs, vocabulary))
