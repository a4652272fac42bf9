"""Folders of committed batch outputs.

A table that grows batch by batch is a folder of version folders
``v=000001, v=000002, ...``. A batch writes everything it adds into a new
version folder and then creates ``_COMMITTED`` inside it; readers only see
committed versions. A job that dies half-way leaves an uncommitted folder
that nobody reads, and the next run writes a fresh version, so each batch
becomes visible whole or not at all.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loglens.session import exists, touch

MARKER = "_COMMITTED"
# A committed version that also carries this marker holds the whole table;
# readers start from the latest such version and skip everything older.
BASE_MARKER = "_BASE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _version_numbers(spark: SparkSession, root: str) -> list[int]:
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            out.append(int(name[2:]))
    return sorted(out)


def committed(spark: SparkSession, root: str) -> list[str]:
    """Paths of the committed versions under ``root``, oldest first."""
    paths = []
    for n in _version_numbers(spark, root):
        path = f"{root.rstrip('/')}/v={n:06d}"
        if exists(spark, f"{path}/{MARKER}"):
            paths.append(path)
    return paths


def new_version(spark: SparkSession, root: str) -> str:
    """The next version folder (not yet created)."""
    numbers = _version_numbers(spark, root)
    return f"{root.rstrip('/')}/v={(numbers[-1] + 1 if numbers else 1):06d}"


def commit(spark: SparkSession, version_dir: str) -> None:
    """Makes a written version visible."""
    touch(spark, f"{version_dir}/{MARKER}")


def read_part(spark: SparkSession, root: str, part: str, schema: StructType, latest_only: bool = False) -> DataFrame:
    """The rows of ``part`` over all committed versions (or the latest one).

    Returns an empty frame of ``schema`` before the first commit.
    """
    versions = committed(spark, root)
    bases = [i for i, v in enumerate(versions) if exists(spark, f"{v}/{BASE_MARKER}")]
    if bases:
        versions = versions[bases[-1]:]
    paths = [f"{v}/{part}" for v in versions if exists(spark, f"{v}/{part}")]
    if latest_only:
        paths = paths[-1:]
    if not paths:
        return spark.createDataFrame([], schema)
    frames = [spark.read.schema(schema).parquet(p) for p in paths]
    return reduce(DataFrame.unionByName, frames)


def part_names(spark: SparkSession, root: str) -> set[str]:
    """Names of all parts that some committed version holds."""
    found = set()
    for version in committed(spark, root):
        hpath, fs = _fs(spark, version)
        found |= {st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()}
    return found


def compact(
    spark: SparkSession, root: str, parts: dict[str, tuple[StructType, list[str]]], snapshots: Collection[str] = ()
) -> str:
    """Rewrites every committed version into one base version.

    ``parts`` maps a part name to its schema and partition columns. Reads of
    the new version give the same rows as before, but from one folder per
    part instead of one per batch, so long-running tables do not grow their
    read plans. Parts named in ``snapshots`` are written whole by every batch,
    so only their latest copy is kept. Every stored part must be listed, or
    its rows would vanish behind the new base.
    """
    missing = part_names(spark, root) - set(parts)
    if missing or set(snapshots) - set(parts):
        raise ValueError(f"parts must list every stored part; missing: {sorted(missing | (set(snapshots) - set(parts)))}")
    version = new_version(spark, root)
    for part, (schema, partition_by) in parts.items():
        rows = read_part(spark, root, part, schema, latest_only=part in snapshots)
        writer = rows.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{version}/{part}")
    touch(spark, f"{version}/{BASE_MARKER}")
    commit(spark, version)
    return version
