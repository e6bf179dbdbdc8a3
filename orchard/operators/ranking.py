"""Top-k per group under a total order.

``row_number`` over a window followed by a filter on the rank lets Catalyst insert a
per-partition group limit before the shuffle (WindowGroupLimit), so each task forwards at
most k rows per key instead of the whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str] | str | None, order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group (or overall when ``group`` is None).

    ``order`` must be a total order (end it with a unique key) so results are deterministic.
    """
    if group is None:
        # The limited frame has at most k rows, so a global window over it is bounded.
        limited = df.orderBy(*order).limit(k)
        return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    cols = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)

