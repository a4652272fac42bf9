"""Working tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loglens.session import new_run_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a table once to the shared folder and read it back.

    Later steps then start from the files, so a lost executor costs no recomputation, a value
    drawn from a task's own state stays as it was, and the planner knows the table's size.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
