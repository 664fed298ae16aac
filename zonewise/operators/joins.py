"""Join helpers: size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text size up to which a dimension is shipped whole to every task.
BROADCAST_MAX_BYTES = 64 << 20


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark `df` for broadcast when its rows take at most `max_bytes` as text, else leave it to a shuffle join.

    Adaptive execution splits the skewed partitions of such a shuffle join.
    The measuring is a job over the (small) dimension; the caller should pass
    a frame that is cheap to recompute or already materialized.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
