"""Monthly report counts over a stream that drops reports arriving too late.

Reports arrive in files, but they are counted in the month the crime occurred.
Once a newer occurrence month has been seen, the watermark moves to that month
minus ``lateness``; a report for an older month arriving after that is dropped,
and that month's running count is final and leaves the state store. So state
stays bounded however long the stream runs.

Spark filters late rows with the watermark of the previous micro-batch, so a
month closes one batch after the watermark passes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.dates import parse_report_calendar
from blotter.sources.tables import DataLocation, read_table
from blotter.sources.writers import fresh_output_path, shared_work_dir
from blotter.streaming.sources import state_partitions

# Default allowed lateness of a report's month behind the newest month seen: any three months, but not four.
DEFAULT_LATENESS = "93 days"
# The state is one row for each open month, at any volume, and each task sends one row a month at most.
STATE_PARTITIONS = 1

ARRIVING = "month_start timestamp, n bigint"
COUNTS = "month_start timestamp, reports bigint"


def month_starts(reports: DataFrame) -> DataFrame:
    """``month_start`` (event time) and ``n`` (1) of each report with a readable occurrence date."""
    month = F.date_trunc("month", parse_report_calendar(F.col("occurred_at")))
    return reports.select(month.alias("month_start"), F.lit(1).cast("bigint").alias("n")).where(F.col("month_start").isNotNull())


def start_monthly_counts_with_cutoff(
    arriving: DataFrame,
    output: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
    partitions: int | None = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start adding up ``n`` per ``month_start`` of a stream, dropping rows later than ``lateness``.

    Each micro-batch appends the new counts of the months it changed to the table at ``output``. Counts
    only grow, so the largest one of a month is its current one, also when a batch is written twice
    after a failure; :func:`read_monthly_counts` reads them so.
    """
    spark = arriving.sparkSession
    spark.createDataFrame([], COUNTS).write.mode("append").parquet(output)
    counts = arriving.withWatermark("month_start", lateness).groupBy("month_start").agg(F.sum("n").alias("reports"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda changed, _: changed.coalesce(1).write.mode("append").parquet(output))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions(spark, partitions):
        return writer.start()


def read_monthly_counts(spark: SparkSession, output: str) -> DataFrame:
    """(year, month, reports) from a table kept by :func:`start_monthly_counts_with_cutoff`."""
    current = spark.read.schema(COUNTS).parquet(output).groupBy("month_start").agg(F.max("reports").alias("reports"))
    return current.select(
        F.year("month_start").cast("int").alias("year"), F.month("month_start").cast("int").alias("month"), "reports"
    )


def replay_arrivals(spark: SparkSession, data: DataLocation) -> str:
    """Let the stored ``report_arrivals`` arrive again: a new folder with one file for each report file, in their order.

    Each file holds the months of its reports and their numbers of reports, so it stays small whatever
    the size of the original.
    """
    shared_work_dir(spark)
    landing = fresh_output_path(spark, "report_arrivals")
    month = F.date_trunc("month", parse_report_calendar(F.col("occurred_at")))
    months = read_table(spark, data, "report_arrivals").groupBy("file_no", month.alias("month_start")).agg(F.count(F.lit(1)).alias("n")).dropna().checkpoint()
    spark.createDataFrame([], ARRIVING).write.parquet(landing)
    for row in months.select("file_no").distinct().orderBy("file_no").collect():
        months.where(F.col("file_no") == row["file_no"]).select("month_start", "n").coalesce(1).write.mode("append").parquet(landing)
    return landing


def stream_monthly_counts_late_cutoff(
    spark: SparkSession,
    data: DataLocation,
    lateness: str = DEFAULT_LATENESS,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """(year, month, reports): reports per month of occurrence as known when the month was closed.

    Streams the report files of ``report_arrivals`` in order of arrival, one per micro-batch. Reports
    for a month more than ``lateness`` behind the newest month seen came too late to be counted. For
    files that are still arriving, start :func:`start_monthly_counts_with_cutoff` on a stream of them.
    """
    output = output or fresh_output_path(spark, "monthly_late_cutoff")
    checkpoint = checkpoint or fresh_output_path(spark, "monthly_late_cutoff_checkpoint")
    arriving = spark.readStream.schema(ARRIVING).option("maxFilesPerTrigger", 1).parquet(replay_arrivals(spark, data))
    start_monthly_counts_with_cutoff(arriving, output, checkpoint, lateness).awaitTermination()
    return read_monthly_counts(spark, output)
