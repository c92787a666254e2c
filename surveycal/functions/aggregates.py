"""Aggregate helpers with survey-statistics null rules, and a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that may be broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def strict_sum(c: Column) -> Column:
    """Sum that is null when any input is null (a null weight poisons its group)."""
    return F.when(F.count_if(c.isNull()) > 0, F.lit(None).cast("double")).otherwise(F.sum(c).cast("double"))


def sum_or_zero(c: Column) -> Column:
    """Null-skipping sum that gives 0, not null, when every input is null."""
    return F.coalesce(F.sum(c).cast("double"), F.lit(0.0))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``limit`` rows.

    ``known_rows`` is an upper bound on the row count that the caller has
    already established (for example a per-area aggregate has at most one row
    per frame area plus one for a null area); with it no job is run.  Without
    it the rows are counted, which re-runs the plan of ``df``, so callers pass a
    bound whenever ``df`` is derived from large inputs.  Above the limit the
    plain frame is returned and the planner shuffles instead (and adaptive
    execution may still broadcast it at run time once its real size is known).
    """
    n = known_rows if known_rows is not None else df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def row_bound(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> int:
    """Rows of a small dimension table, counted up to ``limit + 1``; cheap for frame-sized inputs."""
    return df.limit(limit + 1).count()
