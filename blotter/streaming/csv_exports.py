"""Continuous parsing of arriving CSV export files with a quarantine for malformed lines.

Each arriving text file is one export; its header line is recognised by its
first field. Record lines with exactly 28 fields become typed rows; every other
non-header line (blank, too few or too many fields) goes to the quarantine table
with its status, so nothing is silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.text import parse_coordinate
from blotter.sources.csv_text import OK, line_status, normalized_header_name, parse_fields
from blotter.sources.writers import fresh_output_path

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("time_occ", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("file_name", T.StringType()),
    ]
)


def export_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of CSV files arriving in ``landing`` with their file path, headers removed, status attached."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(landing).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    first_field = normalized_header_name(F.substring_index(F.col("line"), ",", 1))
    return lines.where(first_field != "DR_NO").withColumn("status", line_status(F.col("line")))


def _typed(ok: DataFrame) -> DataFrame:
    f = parse_fields(F.col("line"))
    return ok.select(
        f["f0"].try_cast("bigint").alias("incident_id"),
        f["f3"].try_cast("int").alias("time_occ"),
        parse_coordinate(f["f26"]).alias("lat"),
        parse_coordinate(f["f27"]).alias("lon"),
        "file_name",
    )


def start_csv_exports(
    spark: SparkSession,
    landing: str,
    records: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start parsing arriving export files into the ``records`` and ``quarantine`` tables, one stream for each.

    Both write through Spark's file sink with progress of their own under ``checkpoint``, so that each line
    reaches its table exactly once, also after a stop. Read the tables with ``spark.read.parquet``.
    """
    lines = export_line_stream(spark, landing, max_files_per_trigger)
    outputs = {
        records: _typed(lines.where(F.col("status") == OK)),
        quarantine: lines.where(F.col("status") != OK).select("file_name", "line", "status"),
    }
    started = []
    for name, (path, rows) in zip(("records", "quarantine"), outputs.items()):
        writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        started.append(writer.start(path))
    return started


def csv_export_records(
    spark: SparkSession,
    landing: str,
    records: str | None = None,
    quarantine: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Parse all export files available in ``landing``; return (incident_id, time_occ, lat, lon)."""
    records = records or fresh_output_path(spark, "export_stream_records")
    quarantine = quarantine or fresh_output_path(spark, "export_stream_quarantine")
    checkpoint = checkpoint or fresh_output_path(spark, "export_stream_checkpoint")
    for query in start_csv_exports(spark, landing, records, quarantine, checkpoint):
        query.awaitTermination()
    return spark.read.schema(RECORD_SCHEMA).parquet(records).select("incident_id", "time_occ", "lat", "lon")
