"""Continuous ingest of arriving report files into one typed Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.dates import parse_report_time
from blotter.sources.tables import DataLocation
from blotter.sources.writers import fresh_output_path
from blotter.streaming.sources import report_stream


def typed_report_stream(spark: SparkSession, data: DataLocation, max_files_per_trigger: int | None = None) -> DataFrame:
    """incident_id, source, reported_at (timestamp without zone) and time_occ (int) of arriving reports."""
    return report_stream(spark, data, max_files_per_trigger).select(
        "incident_id",
        "source",
        parse_report_time(F.col("reported_at")).alias("reported_at"),
        "time_occ",
    )


def start_ingest(
    spark: SparkSession,
    data: DataLocation,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start appending arriving reports to the Parquet table at ``output``.

    The file sink commits each micro-batch in its own log under ``output``, and
    the checkpoint records which input files were taken, so a restarted job adds
    every input row exactly once.
    """
    writer = (
        typed_report_stream(spark, data, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_ingest_reports(
    spark: SparkSession, data: DataLocation, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Ingest all report files available now and return the typed report table."""
    output = output or fresh_output_path(spark, "ingested_reports")
    checkpoint = checkpoint or fresh_output_path(spark, "ingest_checkpoint")
    start_ingest(spark, data, output, checkpoint).awaitTermination()
    return spark.read.parquet(output)
