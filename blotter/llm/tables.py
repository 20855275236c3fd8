"""Reading the corpus tables and cutting lineage on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.writers import shared_work_dir

#: A word: a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Setting that makes Spark delete the shuffle files of a query when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``data``."""
    return spark.read.parquet(f"{data}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that lost executors cost no recomputation.

    Nothing reads the step's shuffle files again, so Spark deletes them at once: a job of many steps needs
    the disk of its largest one, not of all together.
    """
    shared_work_dir(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # the setting counts for tables defined under it
    finally:
        conf.set(FREE_SHUFFLES, before)


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that working columns cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def text_or_empty(column: str = "text") -> Column:
    """The text, with NULL read as an empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def seeded_id(seed: int) -> Column:
    """``seed:doc_id`` as text, to draw random numbers from; a NULL doc_id counts as empty."""
    return F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
