"""Connected components of a link table, computed with windows alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.tables import settle


def _smallest_neighbour() -> Column:
    """The least ``b`` of each ``a``. A node with very many links is one sorted run, which Spark keeps on disk if it must."""
    return F.min("b").over(Window.partitionBy("a"))


def _large_star(links: DataFrame) -> DataFrame:
    """Links the greater neighbours of each node to its smallest neighbour or itself; ``moved`` where that is new."""
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    around = links.select(F.explode(both).alias("link")).select("link.*")
    least = F.least(_smallest_neighbour(), F.col("a"))
    return around.withColumn("least", least).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"), (F.col("least") < F.col("a")).alias("moved"))


def _small_star(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    # Rows dealt by node serve both the removal of repeated links and the window.
    links = links.repartition("a").groupBy("a", "b").agg(F.max("moved").alias("moved"))
    others = F.col("b") > F.col("least")
    return links.withColumn("least", _smallest_neighbour()).select(
        F.when(others, F.col("b")).otherwise(F.col("a")).alias("a"), F.col("least").alias("b"), (F.col("moved") | others).alias("moved")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of the link table (a, b); ``component`` is the smallest id reachable.

    Alternates large and small stars until the links are stars around the smallest ids, which takes a
    number of rounds that grows with the logarithm of the number of nodes, and one if they are stars already.
    """
    links, moved = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b"), True
    while moved:
        links = settle(_small_star(_large_star(links)))
        moved = links.agg(F.max("moved")).first()[0]
    ends = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("component")), F.struct(F.col("b").alias("id"), F.col("b").alias("component")))
    return links.select(F.explode(ends).alias("end")).select("end.*").distinct()
