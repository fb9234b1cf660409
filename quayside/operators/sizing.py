"""Size checks that guard broadcast joins."""

from pyspark.sql import DataFrame, functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Counting stops at ``max_rows + 1`` rows, so the check is cheap even when
    the side turns out to be large; larger sides are left to the planner's
    shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
