"""Stack traces in log files: an exception line followed by frames, attached to the record before it.

Runs of frames are found inside blocks of line numbers; only runs that touch a block's border are
stitched per file, so no task orders all lines of a large file. Head and record are looked up by
their line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.logs import parsed_lines
from loglens.operators.parse import line_is_valid
from loglens.sources.delivered import distinct_file_lines

FRAME = r"^\t(at |\.\.\.)"
BLOCK_LINES = 50_000


def frame_runs(frames: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Unbroken runs of frame lines: ``source_file, start, n_frames, top_frame``."""
    block = F.floor(F.col("line_no") / block_lines)
    inside = Window.partitionBy("source_file", "_block").orderBy("line_no")
    placed = frames.withColumn("_block", block).withColumn("_run", F.col("line_no") - F.row_number().over(inside))
    pieces = placed.groupBy("source_file", "_block", "_run").agg(
        F.min("line_no").alias("start"), F.count(F.lit(1)).alias("n_frames"), F.min_by("line", "line_no").alias("top_frame")
    ).select("source_file", "start", "n_frames", "top_frame")
    after = F.col("start") + F.col("n_frames")
    at_border = (F.col("start") % block_lines == 0) | (after % block_lines == 0)
    in_file = Window.partitionBy("source_file").orderBy("start")
    opens = F.coalesce(F.col("start") != F.lag(after).over(in_file), F.lit(True))
    border = pieces.where(at_border).withColumn("_opens", opens.cast("int")).withColumn("_run", F.sum("_opens").over(in_file))
    stitched = border.groupBy("source_file", "_run").agg(
        F.min("start").alias("start"), F.sum("n_frames").alias("n_frames"), F.min_by("top_frame", "start").alias("top_frame")
    )
    return pieces.where(~at_border).unionByName(stitched.drop("_run"))


def stack_traces(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One row per trace: its exception, frames and the record just before it.

    A trace is an unparsable, non-empty line and the frames right after it; frames without such a
    line give no row. The record's fields are null when the line before is missing or unparsable.
    """
    other = distinct_file_lines(lines.where(~line_is_valid("line") & (F.col("line") != "")).select("source_file", "line_no", "line"))
    is_frame = F.col("line").rlike(FRAME)
    runs = frame_runs(other.where(is_frame), block_lines).withColumn("line_no", F.col("start") - 1)
    traces = runs.join(other.where(~is_frame), ["source_file", "line_no"])
    records = parsed_lines(lines, ["ts", "level", "message"]).select(
        "source_file", (F.col("line_no") + 1).alias("line_no"),
        F.col("ts").alias("record_ts"), F.col("level").alias("record_level"), F.col("message").alias("record_message"),
    )
    return traces.join(records, ["source_file", "line_no"], "left").select(
        "source_file", "line_no", F.substring_index("line", ":", 1).alias("exception"), F.col("n_frames").cast("int"),
        F.expr("substr(top_frame, 2)").alias("top_frame"), "record_ts", "record_level", "record_message",
    )
