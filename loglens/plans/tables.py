"""Loading the named tables a job reads from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``, scanned as its files are split."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
