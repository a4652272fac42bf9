"""Session and working-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "loglens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    rocksdb_state: bool = False,
) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time; event times are zone-free (``timestamp_ntz``) so
    the session zone only matters for display. ``rocksdb_state`` keeps
    streaming state (such as the keys of every file line seen) in RocksDB
    on local disk with checkpointed changes, instead of executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if rocksdb_state:
        builder = builder.config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a local master, a fresh local folder is
    created and set; on a cluster the setting is required, because executors
    need a folder they all reach.
    """
    found = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by the cluster")
    found = tempfile.mkdtemp(prefix="loglens-")
    spark.conf.set(CHECKPOINT_DIR_CONF, found)
    spark.sparkContext.setCheckpointDir(found)
    return found


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A not-yet-existing folder for one run's output, inside :func:`work_dir`."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder (reliable, not executor-local)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and reads it back, which also gives the planner its size."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strips a ``file:`` scheme for local file-system access."""
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system (any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def touch(spark: SparkSession, path: str) -> None:
    """Creates an empty file through Hadoop's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, False).close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly inside a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())


__all__ = [
    "build_session",
    "work_dir",
    "new_run_dir",
    "cut_lineage",
    "staged",
    "exists",
    "touch",
    "list_files",
    "local_path",
]
