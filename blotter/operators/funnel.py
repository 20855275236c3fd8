"""Row-count funnels: counts of a job's inputs and of each filter and join step."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def steps_to_rows(wide: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of step counts into (step, row_count) rows in step order."""
    return wide.select(
        F.inline(
            F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).cast("bigint").alias("row_count")) for s in steps])
        )
    )


def funnel(parts: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Union of several one-row step-count frames as (step, row_count) rows."""
    out = None
    for wide, steps in parts:
        rows = steps_to_rows(wide, steps)
        out = rows if out is None else out.unionByName(rows)
    return out


def log_counts(logger: logging.Logger, title: str, counts: DataFrame) -> None:
    """Compute a funnel's (step, row_count) rows and log one line for each step."""
    for row in counts.collect():
        logger.info("%s step %s: %d rows", title, row["step"], row["row_count"])
