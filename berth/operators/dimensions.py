"""Broadcasting small dimension tables only after checking their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a dimension is shipped whole to every task.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows.  Beyond the bound the join
    falls back to whatever Spark plans (a shuffled join), so a catalog that
    grew large would still join correctly.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
