"""Always-current summaries of arriving reports kept as running aggregates.

Running counts live in Spark's checkpointed state store. After each micro-batch
the full (small) aggregate is written as a snapshot named by the batch id; a
replayed batch finds its snapshot committed and writes nothing, so nothing is
counted twice. The newest complete snapshot is the current result, and a
running query removes the snapshots it wrote itself once newer ones exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.dates import month_of, parse_report_calendar, year_of
from blotter.functions.day_part import day_part
from blotter.functions.geo import is_located, km_from_metres, whole_metres
from blotter.operators.ranking import top_n_per_group
from blotter.operators.stations import join_own_station, own_station_km
from blotter.plans.day_part import STREET_PREMISE
from blotter.plans.distance import is_firearm
from blotter.sources.tables import DataLocation, read_table
from blotter.sources.writers import (
    SupersededSnapshots,
    fresh_output_path,
    read_latest_snapshot,
    write_batch_snapshot,
)
from blotter.streaming.sources import SUMMARY_STATE_PARTITIONS, report_stream, state_partitions


def start_running_aggregate(
    rows: DataFrame,
    keys: Sequence[Column | str],
    aggregates: Sequence[Column],
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    keep_snapshots: int = 3,
    partitions: int | None = SUMMARY_STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep ``aggregates`` per ``keys`` of a stream current as snapshots under ``table_root``.

    ``table_root`` belongs to ``checkpoint``: snapshots are named by batch id, so
    a new checkpoint needs a new table folder. Snapshots this run wrote are
    removed once ``keep_snapshots`` newer ones exist. The state has ``partitions``
    partitions (fixed by the checkpoint after the first run).
    """
    running = rows.groupBy(*keys).agg(*aggregates)
    superseded = SupersededSnapshots(rows.sparkSession, keep_snapshots)

    def write(batch: DataFrame, batch_id: int) -> None:
        superseded.add(write_batch_snapshot(batch, table_root, batch_id))

    writer = (
        running.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions(rows.sparkSession, partitions):
        return writer.start()


def _run(spark, rows, keys, aggregates, name, output, checkpoint) -> DataFrame:
    output = output or fresh_output_path(spark, name)
    checkpoint = checkpoint or fresh_output_path(spark, f"{name}_checkpoint")
    start_running_aggregate(rows, keys, aggregates, output, checkpoint).awaitTermination()
    try:
        return read_latest_snapshot(spark, output)
    except FileNotFoundError:
        return spark.createDataFrame([], rows.groupBy(*keys).agg(*aggregates).schema)


def monthly_counts_stream(spark: SparkSession, data: DataLocation, max_files_per_trigger: int | None = None) -> DataFrame:
    ts = parse_report_calendar(F.col("reported_at"))
    return report_stream(spark, data, max_files_per_trigger).select(year_of(ts).alias("year"), month_of(ts).alias("month"))


def stream_busiest_months(
    spark: SparkSession, data: DataLocation, output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running report counts per (year, month) and, from them, the three busiest months of each year."""
    counts = _run(
        spark,
        monthly_counts_stream(spark, data, max_files_per_trigger),
        ["year", "month"],
        [F.count(F.lit(1)).alias("count")],
        "busiest_months_state",
        output,
        checkpoint,
    )
    ranked = top_n_per_group(counts, ["year"], [F.col("count").desc(), F.col("month").asc()], 3, "counter")
    return ranked.select(
        F.col("year").alias("CRIME_YEAR"), F.col("month").alias("CRIME_MONTH"), "count", "counter"
    ).orderBy("CRIME_YEAR", "counter")


def stream_day_part_counts(
    spark: SparkSession, data: DataLocation, output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running street-report counts per part of the day, largest first."""
    street = report_stream(spark, data, max_files_per_trigger).where(F.col("premise_code") == STREET_PREMISE)
    counts = _run(
        spark,
        street.select(day_part(F.col("time_occ")).alias("time_of_day")),
        ["time_of_day"],
        [F.count(F.lit(1)).alias("count")],
        "day_part_state",
        output,
        checkpoint,
    )
    return counts.orderBy(F.col("count").desc(), "time_of_day")


def stream_division_distance(
    spark: SparkSession, data: DataLocation, output: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running per-division firearm report counts and summed rounded distance to the own station.

    The static station table is broadcast into the stream-static join.
    """
    reports = report_stream(spark, data, max_files_per_trigger).where(
        is_firearm(F.col("weapon_code")) & is_located(F.col("lat"), F.col("lon"))
    )
    joined = join_own_station(reports, read_table(spark, data, "police_stations"))
    totals = _run(
        spark,
        joined.select("division", whole_metres(own_station_km()).alias("metres")),
        ["division"],
        [km_from_metres(F.sum("metres")).alias("total_distance_km"), F.count(F.lit(1)).alias("incidents_total")],
        "division_distance_state",
        output,
        checkpoint,
    )
    return totals.orderBy(F.col("incidents_total").desc(), "division")
