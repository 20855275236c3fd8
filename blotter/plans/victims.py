"""Victim demographics and methods of operation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.descent import descent_label
from blotter.operators.ranking import top_n_per_group
from blotter.sources.tables import DataLocation, read_reports

# Width in years of a victim age band; age 0 means no person and negative ages are invalid.
AGE_BAND_YEARS = 10


def victim_age_bands(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Victims (age above 0) per descent label and ten-year age band, such as '20-29'."""
    victims = read_reports(spark, data).where(F.col("victim_age") > 0)
    start = F.floor(F.col("victim_age") / AGE_BAND_YEARS) * AGE_BAND_YEARS
    band = F.concat(start.cast("string"), F.lit("-"), (start + AGE_BAND_YEARS - 1).cast("string"))
    return victims.groupBy(
        descent_label(F.col("descent")).alias("descent_label"), band.alias("age_band")
    ).agg(F.count(F.lit(1)).alias("victims"))


def mo_codes_per_crime(spark: SparkSession, data: DataLocation, n: int = 5) -> DataFrame:
    """Per crime code, its ``n`` most frequent method-of-operation codes (ties to the smaller code).

    ``mo_codes`` holds space-separated codes; each report counts once per code it
    lists. Codes are exploded and counted per (crime code, method code) with a
    map-side partial aggregate before the shuffle; the ranking runs on the counts.
    """
    codes = (
        read_reports(spark, data)
        .select("crime_code", F.explode(F.array_distinct(F.split(F.trim(F.col("mo_codes")), " +"))).alias("mo_code"))
        .where(F.col("mo_code") != "")
    )
    counts = codes.groupBy("crime_code", "mo_code").agg(F.count(F.lit(1)).alias("reports"))
    return top_n_per_group(counts, ["crime_code"], [F.col("reports").desc(), F.col("mo_code").asc()], n).select(
        "crime_code", "mo_code", "reports", "rank"
    )
