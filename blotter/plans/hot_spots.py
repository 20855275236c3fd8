"""Where and when reports cluster: near repeats of a crime, and hot and cold grid cells."""

from __future__ import annotations

from math import sin, sqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.dates import parse_report_calendar
from blotter.functions.geo import EARTH_RADIUS_KM, haversine_km, is_located, on_globe
from blotter.sources.tables import DataLocation, read_reports
from blotter.sources.writers import shared_work_dir

# A crime is a near repeat of one that happened at most this long before and this far away.
NEAR_DAYS = 14
NEAR_KM = 0.2


def _chord(km: float) -> float:
    """Straight-line distance, in Earth radii, between places ``km`` apart on the ground."""
    return 2 * sin(km / (2 * EARTH_RADIUS_KM))


def _cubes(width: float, reach: float = 0.0):
    """Cubes of ``width`` that hold a place, or all those within ``reach`` of it."""
    axes = [F.sequence(F.floor((v - reach) / width), F.floor((v + reach) / width)) for v in on_globe("lat", "lon")]
    cubes = F.transform(axes[0], lambda x: F.transform(axes[1], lambda y: F.transform(axes[2], lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z")))))
    return F.flatten(F.flatten(cubes))


def flag_near_repeats(crimes: DataFrame, days: int = NEAR_DAYS, km: float = NEAR_KM) -> DataFrame:
    """``crimes`` plus ``repeat``: whether the same crime happened close by, 1 to ``days`` days earlier.

    ``crimes`` has crime_code, day (a whole number), lat and lon, and no row twice. No pairs are
    listed. First, space is cut into cubes so small that everything inside one is close enough: there
    the latest earlier day of the same crime decides, so a busy place costs one sort. Only crimes that
    follow a quiet spell in their cube are then looked up around it, in a semi join that stops at the
    first match. A NULL crime code matches nothing.
    """
    shared_work_dir(crimes.sparkSession)
    inside = _chord(km) / sqrt(3) * (1 - 1e-9)
    earlier = Window.partitionBy("crime_code", "cube").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    followed = F.col("crime_code").isNotNull() & (F.max("day").over(earlier) >= F.col("day") - days)
    here = crimes.withColumn("cube", _cubes(inside)[0]).withColumn("repeat", F.coalesce(followed, F.lit(False))).drop("cube").checkpoint()

    # Distances count rounded to whole metres, so those up to half a metre more are close enough.
    reach = _chord(km + 0.001)
    # Cubes and periods of twice what is searched: most crimes look into few of them, and few have much to compare.
    width, span = 4 * reach, 2 * days
    period = lambda day: F.floor(day / span)
    asking = (
        here.where(~F.col("repeat"))
        .select("crime_code", "day", "lat", "lon", F.explode(_cubes(width, reach)).alias("cube"))
        .withColumn("period", F.explode(F.sequence(period(F.col("day") - days), period(F.col("day") - 1))))
        .alias("l")
    )
    known = here.select("crime_code", "day", "lat", "lon", _cubes(width)[0].alias("cube"), period(F.col("day")).alias("period")).alias("e")
    gap = F.col("l.day") - F.col("e.day")
    apart = F.round(haversine_km(F.col("e.lat"), F.col("e.lon"), F.col("l.lat"), F.col("l.lon")), 3)
    same = [F.col(f"l.{c}") == F.col(f"e.{c}") for c in ("crime_code", "cube", "period")]
    found = asking.join(known, [*same, gap.between(1, days), apart <= km], "left_semi").select("crime_code", "day", "lat", "lon").distinct()
    return here.join(found.withColumn("found", F.lit(True)), ["crime_code", "day", "lat", "lon"], "left").select(
        *crimes.columns, (F.col("repeat") | F.col("found").isNotNull()).alias("repeat")
    )


def near_repeat_crimes(spark: SparkSession, data: DataLocation, days: int = NEAR_DAYS, km: float = NEAR_KM) -> DataFrame:
    """Per crime code: located, dated reports, and those that follow the same crime close by within ``days`` days.

    Burglars come back: such near repeats show where a patrol soon after a crime pays. A report is
    one if the same crime occurred 1 to ``days`` calendar days earlier at most ``km`` away (rounded to
    metres); crimes of one day, and copies of a report, are never repeats of each other.
    """
    day = F.unix_date(parse_report_calendar(F.col("occurred_at")).cast("date"))
    crimes = (
        read_reports(spark, data)
        .where(is_located(F.col("lat"), F.col("lon")))
        .select("crime_code", "lat", "lon", day.alias("day"))
        .where(F.col("day").isNotNull())
        .groupBy("crime_code", "day", "lat", "lon")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    flagged = flag_near_repeats(crimes, days, km)
    return flagged.groupBy("crime_code").agg(
        F.sum("n").alias("reports"), F.sum(F.when(F.col("repeat"), F.col("n")).otherwise(0)).alias("near_repeats")
    )


def score_cells(cells: DataFrame) -> DataFrame:
    """``cells`` (cell_lat, cell_lon, reports) plus ``z_score``, the Getis-Ord statistic of each cell and its neighbours.

    Every cell hands its reports to the nine cells around it, so that neighbourhood sums are one grouped
    count. The moments over all cells are one row, from exact integer sums. The score is NULL where all
    cells hold the same number of reports, or all are neighbours.
    """
    steps = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    around = (
        cells.withColumn("to_lat", F.explode(F.transform(steps, lambda s: F.col("cell_lat") + s)))
        .withColumn("to_lon", F.explode(F.transform(steps, lambda s: F.col("cell_lon") + s)))
        .withColumn("own", (F.col("to_lat") == F.col("cell_lat")) & (F.col("to_lon") == F.col("cell_lon")))
        .groupBy("to_lat", "to_lon")
        .agg(F.count(F.lit(1)).alias("w"), F.sum("reports").alias("t"), F.max(F.when(F.col("own"), F.col("reports"))).alias("reports"))
        .where(F.col("reports").isNotNull())
    )
    exact = F.col("reports").cast("decimal(19,0)")
    moments = cells.agg(F.struct(F.count(F.lit(1)).alias("n"), F.sum("reports").alias("sum"), F.sum(exact * exact).alias("squares"))).scalar()
    n, total, w = F.col("all.n"), F.col("all.sum"), F.col("w")
    spread = n * F.col("all.squares") - total.cast("decimal(19,0)") * total
    deviation = F.sqrt(spread.cast("double")) / n
    divisor = deviation * F.sqrt((n * w - w * w) / (n - 1))
    known = (n > 1) & (spread > 0) & (w < n)
    score = F.when(known, (F.col("t") - total / n * w) / divisor)
    return around.withColumn("all", moments).select(
        F.col("to_lat").alias("cell_lat"), F.col("to_lon").alias("cell_lon"), "reports", score.alias("z_score")
    )


def crime_hot_cells(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Every grid cell (0.01 degrees) with located reports: their number and how far it and its neighbours exceed chance.

    A high ``z_score`` marks a hot spot, a low one a cold spot. Cells are cut at the written decimals,
    so that 34.29 lies in cell 3429.
    """
    cell = lambda degrees: F.floor(F.col(degrees).cast("decimal(20,15)") * 100).cast("int")
    places = read_reports(spark, data).where(is_located(F.col("lat"), F.col("lon"))).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    cells = places.groupBy(cell("lat").alias("cell_lat"), cell("lon").alias("cell_lon")).agg(F.sum("n").alias("reports"))
    return score_cells(cells)
