"""Looking ahead: next month's reports per area, and reports of past months still to come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import parse_report_calendar
from blotter.sources.tables import DataLocation, read_reports
from blotter.sources.writers import shared_work_dir

# Numbers of past months whose mean may serve as forecast; the first one is used until errors are known.
MEANS_OVER = (12, 3, 6, 24)


def month_number(date: Column) -> Column:
    """Months since year 0, so that neighbouring months differ by 1."""
    return F.year(date) * 12 + F.month(date) - 1


def _calendar(month: str) -> list[Column]:
    return [F.floor(F.col(month) / 12).cast("int").alias("year"), (F.col(month) % 12 + 1).cast("int").alias("month")]


def forecast_counts(counts: DataFrame) -> DataFrame:
    """(area, at, reports, expected) from the 13th month to the one after the newest.

    ``counts`` has one row per area and month number ``at`` with reports. Several simple forecasts
    compete: the area's mean over the last 3 to 24 months, and its mean of a year scaled by how the
    same month compared with its year for all areas together. Each month uses the one whose squared
    errors in earlier months add up to the least, so every forecast rests on earlier months only.
    """
    span = counts.agg(F.struct(F.min("at").alias("first"), F.max("at").alias("last"))).scalar()
    every = counts.select("area").distinct().withColumn("span", span)
    months = every.select("area", "span", F.explode(F.expr("sequence(span.first, span.last + 1)")).alias("at"))
    known = F.when(F.col("at") <= F.col("span.last"), F.coalesce("reports", F.lit(0)))
    history = months.join(counts, ["area", "at"], "left").withColumn("reports", known)
    history = history.withColumn("total", F.sum("reports").over(Window.partitionBy("at")))

    past = Window.partitionBy("area").orderBy("at")
    mean = lambda column, n: F.avg(column).over(past.rowsBetween(-n, -1))
    season = F.lag("total", 12).over(past) / F.nullif(mean("total", 12), F.lit(0.0))
    guesses = [mean("reports", n) for n in MEANS_OVER] + [mean("reports", 12) * F.coalesce(season, F.lit(1.0))]
    tried = history.withColumn("guesses", F.array(*guesses)).where("at >= span.first + 12")

    errors = tried.select("at", "reports", F.posexplode("guesses").alias("method", "guess"))
    errors = errors.groupBy("method", "at").agg(F.sum(F.pow(F.col("guess") - F.col("reports"), 2)).alias("error"))
    so_far = F.sum("error").over(Window.partitionBy("method").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    best = errors.withColumn("so_far", F.coalesce(so_far, F.lit(0.0))).groupBy("at").agg(F.min(F.struct("so_far", "method")).alias("best"))
    return tried.join(best, "at").select("area", "at", "reports", F.expr("guesses[best.method]").alias("expected"))


def forecast_area_reports(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Reports expected per area next month, and what would have been expected for every past month.

    Months are those of the report date, without gaps and from the 13th on; ``reports`` is the number
    that came, NULL for next month. Reports without an area or a readable date are left out.
    """
    shared_work_dir(spark)
    at = month_number(parse_report_calendar(F.col("reported_at")))
    dated = read_reports(spark, data).select("area", at.alias("at")).dropna()
    counts = dated.groupBy("area", "at").agg(F.count(F.lit(1)).alias("reports")).checkpoint()
    return forecast_counts(counts).select("area", *_calendar("at"), "reports", "expected")


def project_counts(counts: DataFrame) -> DataFrame:
    """(at, reports, expected): reports per month of occurrence, and how many there will be in the end.

    ``counts`` has one row per month of occurrence ``at`` and month of report ``reported``, with their
    number ``n``. Growth from lag l - 1 to l compares the reports of all months old enough to show it.
    Those months hold every report of a shorter lag but the ones of younger months. So two running
    totals give all rates: over lags, and over the months' ages.
    """
    span = counts.agg(F.struct(F.min("reported").alias("first"), F.max("reported").alias("last"))).scalar()
    kept = counts.withColumn("span", span).where("at >= span.first").withColumn("age", F.expr("span.last - at"))
    parts = F.array(
        F.struct((F.col("reported") - F.col("at")).alias("months"), F.col("n").alias("lagged"), F.lit(0).cast("bigint").alias("aged")),
        F.struct(F.col("age").alias("months"), F.lit(0).cast("bigint").alias("lagged"), F.col("n").alias("aged")),
    )
    steps = kept.select(F.inline(parts)).groupBy("months").agg(F.sum("lagged").alias("lagged"), F.sum("aged").alias("aged"))
    # One row per month of the period, so one task holds them all.
    order = Window.orderBy("months")
    before = F.sum(F.col("lagged") - F.col("aged")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    growth = F.when((F.col("months") > 0) & (before > 0), (before + F.col("lagged")) / before).otherwise(1.0)
    later = F.product("growth").over(order.rowsBetween(1, Window.unboundedFollowing))
    to_come = steps.withColumn("growth", growth).select(F.col("months").alias("age"), F.coalesce(later, F.lit(1.0)).alias("factor"))
    months = kept.groupBy("at", "age").agg(F.sum("n").alias("reports"))
    return months.join(to_come, "age").select("at", "reports", (F.col("reports") * F.col("factor")).alias("expected"))


def project_late_reports(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Crimes per month of occurrence: reported so far, and expected once late reports are in.

    Recent months look quiet because their reports are still coming in. They grow here as earlier
    months grew with age (the chain-ladder method of insurers). Reports without both dates, or dated
    before the crime, are left out, as are crimes from before the first month of reports.
    """
    shared_work_dir(spark)
    month = lambda c: month_number(parse_report_calendar(F.col(c)))
    dated = read_reports(spark, data).select(month("occurred_at").alias("at"), month("reported_at").alias("reported"))
    counts = dated.where("reported >= at").groupBy("at", "reported").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    return project_counts(counts).select(*_calendar("at"), "reports", "expected")
