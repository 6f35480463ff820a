"""Join helpers.

A broadcast hint is only given to a side whose size has been checked: its row count times the width
of a row in its schema. Beyond the limit the join is left to the optimizer (sort-merge or shuffle-hash, with adaptive skew
handling), so a dimension that unexpectedly grows never takes down the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StructType, TimestampType

# Largest side, in bytes, that is ever broadcast on purpose.
BROADCAST_BYTES = 64 << 20
# Bytes assumed for a text or nested value, and for any other.
LONG_VALUE, SHORT_VALUE = 64, 8


def rows_within(schema: StructType, size: int = BROADCAST_BYTES) -> int:
    """How many rows of ``schema`` fit into ``size`` bytes."""
    plain = (NumericType, BooleanType, DateType, TimestampType)
    width = sum(SHORT_VALUE if isinstance(f.dataType, plain) else LONG_VALUE for f in schema.fields)
    return size // max(1, width)


def sized_broadcast(df: DataFrame) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``BROADCAST_BYTES``, else ``df`` unchanged.

    The count runs as its own small job; for Parquet dimensions it is answered from file
    metadata.
    """
    limit = rows_within(df.schema)
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def materialized_broadcast(df: DataFrame) -> DataFrame:
    """Like ``sized_broadcast`` for a small table derived from large inputs.

    The table is checkpointed first (to the session's checkpoint directory), so counting it and
    broadcasting it read the stored result instead of recomputing its lineage twice.
    """
    from riskpath.sources.workspace import checkpoint_root

    checkpoint_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    limit = rows_within(df.schema)
    n = stored.limit(limit + 1).count()
    return F.broadcast(stored) if n <= limit else stored
