"""Output locations and table writers.

Jobs that write tables take an explicit target path. When none is given they
write under the cluster's shared work folder, read from the session's
``spark.checkpoint.dir`` setting, so outputs and checkpoints always live on
storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# Marker file the Hadoop output committer writes once a job's files are all in place.
SUCCESS_MARKER = "_SUCCESS"


def shared_work_dir(spark: SparkSession) -> str:
    """The shared work folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    A local-mode session without one gets a new temporary folder as its
    checkpoint folder: all its executors run on this machine. A cluster session
    without one is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-work-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared work folder: set spark.checkpoint.dir to a folder on storage all executors can reach"
    )


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for ``name`` under the shared work folder."""
    return f"{shared_work_dir(spark)}/blotter/{name}-{uuid.uuid4().hex}"


def write_parquet_new(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``target``; fail and leave it unchanged if it already exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names an existing directory on its file system."""
    fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def _snapshot_dirs(spark: SparkSession, table_root: str, pattern: str = "snapshot=*") -> list:
    """Snapshot folders under ``table_root`` matching ``pattern`` (one listing call)."""
    fs, root = _hadoop_fs(spark, table_root)
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, pattern))
    return [] if found is None else [st.getPath() for st in found if st.isDirectory()]


def _is_complete(spark: SparkSession, folder) -> bool:
    fs, _ = _hadoop_fs(spark, folder.toString())
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, SUCCESS_MARKER))


def _complete_snapshots(spark: SparkSession, table_root: str, pattern: str = "snapshot=*") -> list[str]:
    return [p.toString() for p in _snapshot_dirs(spark, table_root, pattern) if _is_complete(spark, p)]


def write_batch_snapshot(df: DataFrame, table_root: str, batch_id: int) -> str | None:
    """Write one micro-batch's result as a snapshot named after its batch id.

    A replayed batch carries the same rows, so when a complete snapshot of that
    batch already exists nothing is written; an incomplete one from a failed
    attempt is ignored by readers and left in place. Either way each batch's
    output is visible exactly once and nothing is deleted.
    """
    prefix = f"snapshot=b{batch_id:015d}-"
    spark = df.sparkSession
    if _complete_snapshots(spark, table_root, prefix + "*"):
        return None
    path = f"{table_root.rstrip('/')}/{prefix}{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process wrote earlier in the same run (never a given path)."""
    fs, jpath = _hadoop_fs(spark, path)
    fs.delete(jpath, True)


class SupersededSnapshots:
    """Removes the snapshots a running query wrote in this run once ``keep`` newer ones exist.

    Only folders written through :meth:`add` by this object are ever removed, so
    snapshots of earlier runs and anything else under the table stay in place.
    The newest ``keep`` stay, so readers that just picked one can finish.
    """

    def __init__(self, spark: SparkSession, keep: int = 3):
        self.spark = spark
        self.keep = keep
        self.written: list[str] = []

    def add(self, path: str | None) -> None:
        if path is None:
            return
        self.written.append(path)
        while len(self.written) > self.keep:
            remove_own_folder(self.spark, self.written.pop(0))


def publish_snapshot(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new snapshot folder of the table at ``table_root`` and return its path.

    A snapshot becomes visible to :func:`read_latest_snapshot` only when the
    committer's success marker exists, i.e. after all its files are in place, so
    readers switch from the previous snapshot to the new one in a single step and
    never see a half-written table. Earlier snapshots are left for retention jobs.
    """
    name = f"snapshot={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_root.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_snapshot_path(spark: SparkSession, table_root: str) -> str:
    """Path of the newest snapshot under ``table_root`` whose files are all committed.

    Snapshot names sort by time or batch id, so folders are checked newest first
    and the search stops at the first committed one.
    """
    for folder in sorted(_snapshot_dirs(spark, table_root), key=lambda p: p.getName(), reverse=True):
        if _is_complete(spark, folder):
            return folder.toString()
    raise FileNotFoundError(f"no complete snapshot under {table_root}")


def read_latest_snapshot(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest complete snapshot of the table at ``table_root``."""
    return spark.read.parquet(latest_snapshot_path(spark, table_root))
