"""Fact-to-dimension joins whose strategy follows the dimension's measured size.

Spark's static size estimate of a joined dimension (ads joined to groups joined to campaigns)
multiplies the inputs' sizes, so without help it plans a sort-merge join and shuffles the whole
fact table by the dimension key; adaptive execution only switches to a broadcast after that
shuffle has run. ``small_dimension`` measures the dimension first - rows and the bytes of its
values, in one aggregate over the dimension tables only - and marks it for broadcast when it is
under a byte bound. Above the bound the join stays a shuffle join, and adaptive execution splits
skewed keys (an always-on ad holding a large share of the lines) over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimensions whose values take up to this many bytes are broadcast.
BROADCAST_MAX_BYTES = 128 * 1024 * 1024
# Per-row bookkeeping added to the value bytes (row header and hash-table entry).
ROW_OVERHEAD_BYTES = 32

_FIXED_WIDTH = {
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.IntegerType: 4,
    T.FloatType: 4,
    T.DateType: 4,
    T.ShortType: 2,
    T.ByteType: 1,
    T.BooleanType: 1,
}


def _value_bytes(field: T.StructField) -> Column:
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
    return F.lit(_FIXED_WIDTH.get(type(field.dataType), 16))


def measured_bytes(dim: DataFrame) -> int:
    """Rows times per-row overhead plus the bytes of every value, measured in one pass."""
    row_bytes = sum((_value_bytes(f) for f in dim.schema.fields), F.lit(ROW_OVERHEAD_BYTES))
    total = dim.agg(F.sum(row_bytes.cast("bigint"))).first()[0]
    return int(total or 0)


def small_dimension(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``dim`` with a broadcast hint when its measured size is at most ``max_bytes``."""
    return F.broadcast(dim) if measured_bytes(dim) <= max_bytes else dim


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``left`` joined to ``right`` on ``keys`` where NULL equals NULL; the keys stay once."""
    renamed = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    on = [F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in keys]
    return left.join(renamed, on, how).drop(*[f"_right_{key}" for key in keys])
