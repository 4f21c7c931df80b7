"""Size-checked broadcast joins.

A dimension is broadcast only after its row count has been checked against a
bound; beyond the bound the join is left to the planner (sort-merge, or an
adaptive broadcast when runtime statistics allow it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows we broadcast on purpose.  Zone and calendar
# dimensions (hundreds of rows) and per-file delivery lists (one row per
# landed file) sit far below it.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check runs one count over ``df``; callers pass only small relations
    (dimensions, per-file or per-fleet summaries), so the count is cheap.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
