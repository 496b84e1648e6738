"""Rolling aggregates over ordered rows of a segment, without putting a segment in one task.

A row-based frame ("this row and the two before it") is normally written as a window
partitioned by the segment. That sends every row of a segment to one task, so a segment holding
a third of the data becomes a third of the job in a single task. ``rolling_rows`` instead cuts
the total order into fixed-size blocks:

1. range-partition and sort by (segment, order) - Spark samples the keys, so a hot segment is
   spread over many partitions;
2. number the rows consecutively in that order (partition sizes are a table with one row per
   partition, summed into offsets and broadcast back);
3. window per (block, segment), where a block is ``block_rows`` consecutive positions, after
   copying the last ``preceding`` rows of each block into the next one as read-only context.

Every window partition then holds at most ``block_rows + preceding`` rows whatever the skew,
and the result equals the plain window exactly. The numbered rows are checkpointed (reliable
checkpoint in the shared checkpoint folder) so that every later stage sees the same numbering.

``rolling_range`` covers calendar frames (``rangeBetween`` on a month index): it aggregates
per (segment, month) first, which bounds the window input by segments x months, and joins the
frame totals back to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1_000_000
_RECORD_BITS = 33  # monotonically_increasing_id keeps the record number in the lower 33 bits


def _ordered(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def number_rows(df: DataFrame, order: Sequence[str], position: str = "_pos") -> DataFrame:
    """Add consecutive positions 0..n-1 following ``order`` (which must be unique per row).

    The input is range-partitioned (sampled bounds, so no key lands wholly in one task),
    sorted inside partitions and checkpointed; positions are the partition's offset plus the
    row's index inside its partition. The offsets table has one row per partition.
    """
    tagged = (
        df.repartitionByRange(*_ordered(order))
        .sortWithinPartitions(*_ordered(order))
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    local_index = F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), _RECORD_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(position, F.col("_offset") + local_index)
        .drop("_part", "_mid", "_offset")
    )


def rolling_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Callable[[WindowSpec], Column]],
    preceding: int,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add one column per ``aggregates`` entry, computed over the row and up to ``preceding``
    rows before it in its partition (``rowsBetween(-preceding, 0)``).

    ``aggregates`` maps an output name to a function ``Window -> Column`` such as
    ``lambda w: F.avg("CTR").over(w)``. ``partition_by + order_by`` must identify rows uniquely;
    NULLs sort first.
    """
    if block_rows <= preceding:
        raise ValueError("block_rows must exceed preceding")
    keys = [*partition_by, *order_by]
    numbered = number_rows(df, keys, "_pos").withColumn("_block", F.floor(F.col("_pos") / block_rows))
    context = (
        numbered.where(F.pmod(F.col("_pos"), F.lit(block_rows)) >= block_rows - preceding)
        .withColumn("_block", F.col("_block") + 1)
        .withColumn("_context", F.lit(True))
    )
    framed = numbered.withColumn("_context", F.lit(False)).unionByName(context)
    w = Window.partitionBy("_block", *partition_by).orderBy("_pos").rowsBetween(-preceding, 0)
    return (
        framed.select("*", *[fn(w).alias(name) for name, fn in aggregates.items()])
        .where(~F.col("_context"))
        .drop("_pos", "_block", "_context")
    )


def rolling_range(
    df: DataFrame,
    partition_by: Sequence[str],
    index: Column,
    sums: dict[str, Column],
    lower: int,
) -> DataFrame:
    """Frame totals over every row of the partition whose ``index`` lies in [i + lower, i].

    ``sums`` maps a name to a column to be summed (NULLs skipped); the result adds
    ``<name>`` = sum over the frame (NULL when every value in the frame is NULL). Rows are
    pre-aggregated per (partition, index), so the window sees one row per segment and index.
    The input is checkpointed first, so the frame totals and the rows they are joined back to
    come from one computation of it.
    """
    df = df.checkpoint(eager=True)
    per_index = df.withColumn("_idx", index).groupBy(*partition_by, "_idx").agg(
        *[F.sum(col).alias(name) for name, col in sums.items()]
    )
    w = Window.partitionBy(*partition_by).orderBy("_idx").rangeBetween(lower, 0)
    frames = per_index.select(
        *partition_by, "_idx", *[F.sum(name).over(w).alias(name) for name in sums]
    )
    left = df.withColumn("_idx", index)
    right = frames.select(*[F.col(c).alias(f"_r_{c}") for c in partition_by], F.col("_idx").alias("_r_idx"), *sums)
    on = [left[c].eqNullSafe(right[f"_r_{c}"]) for c in partition_by] + [left["_idx"] == right["_r_idx"]]
    return left.join(right, on, "left").drop(*[f"_r_{c}" for c in partition_by], "_r_idx", "_idx")

