"""Streaming readers of arriving report files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import REPORT_SOURCES, SCHEMAS, DataLocation, hhmm, table_path
from blotter.sources.writers import is_directory


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a glob matching only itself.

    Paths that hold a glob already stay as they are.
    """
    if any(c in path for c in "*?[{") or is_directory(spark, path):
        return path
    head, name = path.rsplit("/", 1)
    return f"{head}/{name[:-1]}[{name[-1]}]"


def report_stream(
    spark: SparkSession, data: DataLocation, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Both report files as one stream, ``time_occ`` as an int and ``source`` naming the file.

    Each table location is a folder new files arrive in (or a single file).
    ``max_files_per_trigger`` bounds the files each micro-batch takes.
    """
    parts = []
    for name, label in REPORT_SOURCES.items():
        reader = spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.parquet(stream_path(spark, table_path(data, name)))
        parts.append(df.withColumn("time_occ", hhmm(F.col("time_occ"))).withColumn("source", F.lit(label)))
    return parts[0].unionByName(parts[1])


# State partitions of the summary streams. Their state holds one row per group
# (months, day parts, divisions) whatever the data volume, and each micro-batch
# shuffles at most one partial row per group and task, so a few partitions fit
# at any scale; the session default (often 200) would run that many state-store
# tasks per micro-batch for a few dozen rows.
SUMMARY_STATE_PARTITIONS = 8


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start streaming queries inside this block with ``partitions`` shuffle (state) partitions.

    A streaming query copies the session settings when it starts and keeps its
    number of state partitions in its checkpoint from then on, so the session's
    own setting is restored right after the start. ``None`` keeps the session's setting.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
