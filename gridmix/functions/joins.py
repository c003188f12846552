"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Derived tables whose size the planner cannot bound in advance (one row per
# landed file, say) are broadcast only when proven to hold at most this many
# rows; beyond it the planner's own choice (normally a shuffled join) stands.
# Raw dimension tables such as grid_areas are left to the planner, which
# broadcasts them by their on-disk size.
BROADCAST_ROW_LIMIT = 200_000


def small_dimension(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``df`` with a broadcast hint when it holds at most ``max_rows`` rows.

    The check stops after ``max_rows + 1`` rows; when the table is larger the
    unhinted DataFrame is returned and Spark plans the join by its own estimate.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
