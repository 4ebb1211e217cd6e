"""Small-side handling for joins whose build side has no size bound known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.session import materialize

# Most rows and bytes a dimension may have to be broadcast; beyond them the join shuffles both sides.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES
) -> tuple[DataFrame, bool]:
    """Materialize a dimension and mark it for broadcast only when its measured size is bounded.

    Rows are counted and their text is measured over the materialized table; a larger dimension is
    returned unmarked and joins by shuffle instead.
    """
    table = materialize(df)
    width = F.octet_length(F.to_json(F.struct("*")))
    rows, size = table.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    small = rows <= max_rows and size <= max_bytes
    return (F.broadcast(table) if small else table), small
