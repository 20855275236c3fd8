"""Per-group top-n with a deterministic order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Number each group's rows by ``order`` and keep ranks 1 to ``n``.

    ``order`` should end with a unique tie-break so the ranks are deterministic.
    The ``rank <= n`` filter over ``row_number`` lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so each task sends at most ``n`` rows
    per group. Call it on aggregated data: the window sorts each group in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
