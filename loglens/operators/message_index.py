"""Search of log messages by words, from a stored index.

The index is a folder with two tables. ``postings`` lists every word's lines and is partitioned by a hash
of the word, so a search opens only the partitions of its own words. ``lines`` holds the messages,
partitioned by where a line stands, and a search opens only the partitions that hold lines it found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.logs import parsed_lines
from loglens.session import exists, staged
from loglens.sources.delivered import LINE_KEY

WORD_PARTS = 64
LINE_PARTS = 64
_POSTINGS = "word string, source_file string, line_no int, word_part int"
_LINES = "source_file string, line_no int, host string, ts timestamp_ntz, level string, message string, line_part int"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Distinct words: runs of ASCII letters and digits and non-ASCII characters, ASCII letters in lower case."""
    split = F.split(F.translate(text, _UPPER, _LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_distinct(F.filter(split, lambda word: word != ""))


def _part(of: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*of), F.lit(parts)).cast("int")


def _read(spark: SparkSession, index: str, table: str, schema: str) -> DataFrame:
    path = f"{index}/{table}"
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def add_lines(index: str, lines: DataFrame) -> None:
    """Adds delivered lines to the index in folder ``index``, which is made if missing.

    Lines that it already holds are left out, so re-deliveries and repeated calls change nothing. Postings
    are written before lines and a search finds only lines that exist, so a call that broke off is put
    right by repeating it. One writer at a time.
    """
    spark = lines.sparkSession
    known = _read(spark, index, "lines", _LINES).select("line_part", *LINE_KEY)
    rows = parsed_lines(lines, ["host", "ts", "level", "message"]).withColumn("line_part", _part(LINE_KEY, LINE_PARTS))
    new = staged(rows.join(known, ["line_part", *LINE_KEY], "left_anti"), "new-lines")
    postings = new.select(F.explode(words(F.col("message"))).alias("word"), *LINE_KEY).withColumn("word_part", _part(["word"], WORD_PARTS))
    # a frequent word's lines are spread over several tasks
    spread = F.pmod(F.xxhash64(*LINE_KEY), F.lit(8))
    postings.repartition("word_part", spread).sortWithinPartitions("word_part", "word").write.partitionBy("word_part").mode("append").parquet(f"{index}/postings")
    new.repartition("line_part").sortWithinPartitions("line_part", *LINE_KEY).write.partitionBy("line_part").mode("append").parquet(f"{index}/lines")


def search(spark: SparkSession, index: str, searches: Sequence[str]) -> DataFrame:
    """All indexed lines whose message holds every word of a search, as whole words in any order.

    Returns ``search, source_file, line_no, host, ts, level, message``, without ranking or limit. A
    search without words finds nothing; one listed twice counts once.
    """
    asked = spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search string").withColumn("words", words(F.col("search")))
    asked = [(r.search, word, len(r.words)) for r in asked.collect() for word in r.words]
    if not asked:
        return spark.createDataFrame([], "search string, " + _LINES).drop("line_part")
    terms = spark.createDataFrame(asked, "search string, word string, n_words int")
    parts = [r[0] for r in terms.select(_part(["word"], WORD_PARTS)).distinct().collect()]
    postings = _read(spark, index, "postings", _POSTINGS).where(F.col("word_part").isin(parts) & F.col("word").isin([word for _, word, _ in asked]))
    hits = postings.join(F.broadcast(terms), "word").groupBy("search", "n_words", *LINE_KEY).agg(F.count_distinct("word").alias("n"))
    hits = hits.where("n = n_words").select("search", *LINE_KEY, _part(LINE_KEY, LINE_PARTS).alias("line_part"))
    found = hits.join(_read(spark, index, "lines", _LINES), ["line_part", *LINE_KEY])
    return found.select("search", *LINE_KEY, "host", "ts", "level", "message")
