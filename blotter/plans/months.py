"""Report counts over calendar time: busiest and quietest months, daily and monthly counts.

All of these count rows of both report files (repeats count) by a date parsed
from text. Each plan is a partial (map-side) aggregate, one small shuffle of at
most one row per group and task, and for rankings a window over the tiny
aggregated result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import month_of, parse_report_calendar, year_of
from blotter.functions.descent import descent_label
from blotter.functions.text import normalize_address
from blotter.operators.ranking import top_n_per_group
from blotter.sources.tables import DataLocation, read_reports

# Name of the temporary view the SQL version of the busiest-months query reads.
REPORTS_VIEW = "crime_reports"


def _dated(reports: DataFrame, column: str = "reported_at") -> DataFrame:
    ts = parse_report_calendar(F.col(column))
    return reports.withColumns({"year": year_of(ts), "month": month_of(ts)})


def _monthly(reports: DataFrame, column: str = "reported_at", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    return _dated(reports, column).groupBy(*extra_keys, "year", "month").agg(F.count(F.lit(1)).alias("count"))


def busiest_months_of(reports: DataFrame, n: int = 3) -> DataFrame:
    """Per report year, the ``n`` months with most reports; ties go to the earlier month."""
    ranked = top_n_per_group(
        _monthly(reports), ["year"], [F.col("count").desc(), F.col("month").asc()], n, "counter"
    )
    return ranked.select(
        F.col("year").alias("CRIME_YEAR"), F.col("month").alias("CRIME_MONTH"), "count", "counter"
    ).orderBy("CRIME_YEAR", "counter")


def busiest_months(spark: SparkSession, data: DataLocation) -> DataFrame:
    """For each year of report date, the three months with the most reports.

    Columns CRIME_YEAR, CRIME_MONTH, count, counter (rank 1-3), ordered by year
    and rank. Unparseable report dates form one NULL year and month group.
    """
    return busiest_months_of(read_reports(spark, data))


# The busiest-months query as one SQL statement over the reports view, which holds
# the parsed report time in ``reported_ts``.
BUSIEST_MONTHS_SQL = f"""
SELECT year, month, crime_total, ranking
FROM (
    SELECT year(reported_ts) AS year,
           month(reported_ts) AS month,
           COUNT(*) AS crime_total,
           ROW_NUMBER() OVER (
               PARTITION BY year(reported_ts)
               ORDER BY COUNT(*) DESC, month(reported_ts) ASC
           ) AS ranking
    FROM {REPORTS_VIEW}
    GROUP BY year(reported_ts), month(reported_ts)
) ranked
WHERE ranking <= 3
ORDER BY year ASC, crime_total DESC, ranking ASC
"""


def busiest_months_sql(spark: SparkSession, data: DataLocation) -> DataFrame:
    """The busiest-months result from one SQL statement over a named view of the reports.

    Columns year, month, crime_total, ranking; ordered by year, then crime_total
    descending. Catalyst plans it exactly like :func:`busiest_months`.
    """
    reports = read_reports(spark, data).withColumn("reported_ts", parse_report_calendar(F.col("reported_at")))
    reports.createOrReplaceTempView(REPORTS_VIEW)
    return spark.sql(BUSIEST_MONTHS_SQL)


def busiest_months_by_occurrence(spark: SparkSession, data: DataLocation) -> DataFrame:
    """For each year of occurrence date, the three months with most reports.

    Late reports count in the month the crime happened. Columns year, month, count, rank.
    """
    counts = _monthly(read_reports(spark, data), "occurred_at")
    return top_n_per_group(counts, ["year"], [F.col("count").desc(), F.col("month").asc()], 3).select(
        "year", "month", "count", "rank"
    )


def quietest_months(spark: SparkSession, data: DataLocation) -> DataFrame:
    """For each year of report date, the three months with the fewest reports (months with reports only)."""
    counts = _monthly(read_reports(spark, data))
    return top_n_per_group(counts, ["year"], [F.col("count").asc(), F.col("month").asc()], 3).select(
        "year", "month", "count", "rank"
    )


def busiest_months_per_area(spark: SparkSession, data: DataLocation) -> DataFrame:
    """For each area and report year, the three months with most reports; undated reports dropped."""
    dated = _dated(read_reports(spark, data)).where(F.col("year").isNotNull())
    counts = dated.groupBy("area", "year", "month").agg(F.count(F.lit(1)).alias("count"))
    return top_n_per_group(counts, ["area", "year"], [F.col("count").desc(), F.col("month").asc()], 3).select(
        "area", "year", "month", "count", "rank"
    )


def monthly_report_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Reports per (year, month) of report date; undated reports form one NULL row."""
    return _monthly(read_reports(spark, data)).select("year", "month", F.col("count").alias("reports"))


def yearly_area_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Reports per (year of report date, area number); NULL year and NULL area are groups."""
    return (
        _dated(read_reports(spark, data))
        .groupBy("year", "area")
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def daily_report_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Reports per calendar day of report date with a running total within each year.

    The running total is a window over the aggregated days (at most 366 rows per
    year partition), never over raw reports.
    """
    day = F.to_date(parse_report_calendar(F.col("reported_at")))
    daily = (
        read_reports(spark, data)
        .select(day.alias("report_day"))
        .where(F.col("report_day").isNotNull())
        .groupBy("report_day")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    w = (
        Window.partitionBy(F.year("report_day"))
        .orderBy("report_day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("year_to_date", F.sum("reports").over(w))


def premise_share_by_year(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Per report year, each premise's reports and share of the year (4 decimals); undated dropped."""
    dated = _dated(read_reports(spark, data)).where(F.col("year").isNotNull())
    counts = dated.groupBy("year", "premise_code").agg(F.count(F.lit(1)).alias("reports"))
    year_total = F.sum("reports").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.round(F.col("reports") / year_total, 4))


def descent_by_year(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Victims per descent label and year of report date; all unlisted codes share 'Missing Descent'."""
    dated = _dated(read_reports(spark, data))
    return (
        dated.select("year", descent_label(F.col("descent")).alias("descent_label"))
        .groupBy("year", "descent_label")
        .agg(F.count(F.lit(1)).alias("victims"))
    )


def top_crimes_per_area(spark: SparkSession, data: DataLocation, n: int = 5) -> DataFrame:
    """The ``n`` most frequent crime codes of each area; ties to the smaller code."""
    counts = read_reports(spark, data).groupBy("area", "crime_code").agg(F.count(F.lit(1)).alias("count"))
    return top_n_per_group(
        counts, ["area"], [F.col("count").desc(), F.col("crime_code").asc()], n
    ).select("area", "crime_code", "count", "rank")


def top_locations(spark: SparkSession, data: DataLocation, n: int = 100) -> DataFrame:
    """The ``n`` street addresses with most reports, blanks normalized; ties by address byte order.

    Addresses are counted with a partial aggregate, then a global top-n keeps at
    most ``n`` rows per task before the final merge.
    """
    counts = (
        read_reports(spark, data)
        .select(normalize_address(F.col("location")).alias("location"))
        .where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    top = counts.orderBy(F.col("reports").desc(), F.col("location").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("reports").desc(), F.col("location").asc()))
    return top.withColumn("rank", rank)


def report_delay_stats(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Per report year: reports, same-day reports, mean and max days from occurrence to report."""
    reported = parse_report_calendar(F.col("reported_at"))
    occurred = parse_report_calendar(F.col("occurred_at"))
    delays = (
        read_reports(spark, data)
        .select(reported.alias("reported"), occurred.alias("occurred"))
        .where(F.col("reported").isNotNull() & F.col("occurred").isNotNull())
        .select(
            year_of(F.col("reported")).alias("report_year"),
            F.datediff(F.to_date("reported"), F.to_date("occurred")).alias("delay"),
        )
    )
    return delays.groupBy("report_year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("delay") == 0).alias("same_day"),
        F.round(F.avg("delay"), 2).alias("mean_delay_days"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def area_year_over_year(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Per area and report year: reports, those of the year before, and the change.

    ``previous_reports`` and ``change`` are NULL where the area has no reports in the year before. The
    window runs per area over its yearly counts (one row per year), never over
    raw reports. Undated reports are left out; NULL area is a group.
    """
    yearly = (
        _dated(read_reports(spark, data))
        .where(F.col("year").isNotNull())
        .groupBy("area", "year")
        .agg(F.count(F.lit(1)).alias("reports"))
    )
    by_year = Window.partitionBy("area").orderBy("year")
    previous = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("reports").over(by_year))
    return yearly.withColumn("previous_reports", previous).withColumn(
        "change", F.col("reports") - F.col("previous_reports")
    )
