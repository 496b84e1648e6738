"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Each source's target is met by whole passes over its documents first. What remains is drawn without
replacement: every document gets an exponential key scaled by its quality weight, and the smallest
keys are taken until their words reach the rest of the target; the last of them gives only the words
still missing, from its start. Running totals are built per block of
sorted rows, so no source has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.llm.text import WORD, plain

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
MOST_PASSES = 3


def letter_share(text: str = "text") -> Column:
    """Quality weight of a document: the share of its characters that are no digits or symbols, at least 0.01."""
    marks = "0123456789#*$%&|<>{}[]=_/\\@+~^"
    return F.greatest(F.lit(0.01), F.try_divide(F.length(F.translate(plain(text), marks, "")), F.length(plain(text))))


def mix(documents: DataFrame, weight: Column | None = None, seed: int = 7) -> DataFrame:
    """(doc_id, size, source_size, target, taken, source) for each row of `documents`.

    `size` counts words, `taken` the words the mix takes from the document, with repeats. NULL is
    a source, ordered last. Documents without words are never taken. Equal rows share their key and
    are taken next to each other. A rerun takes the same documents. Other columns are ignored.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    sized = documents.select("doc_id", "source", F.regexp_count(plain(), F.lit(WORD)).cast("long").alias("size"), (-F.log(chance) / (letter_share() if weight is None else weight)).alias("key"))
    # Words are counted once: the range partition reads its rows twice, to sample keys and to move them.
    sized = sized.checkpoint().repartitionByRange("source", "key", "doc_id").withColumn("block", F.spark_partition_id()).checkpoint()
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("block_size"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("block_size").over(earlier), F.lit(0)))
    blocks = _null_safe(blocks, targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size"))), "source")
    running = Window.partitionBy("source", "block").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = _null_safe(sized.withColumn("upto", F.sum("size").over(running)), blocks, "source", "block")
    passes = F.floor(F.try_divide("target", "source_size"))
    left = F.col("target") - passes * F.col("source_size") - (F.col("before") + F.col("upto") - F.col("size"))
    drawn = F.greatest(F.lit(0), F.least(F.col("size"), F.round(left)))
    taken = F.when(F.col("size") > 0, F.col("size") * passes + drawn).otherwise(0).cast("long")
    return placed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def take(documents: DataFrame) -> DataFrame:
    """The documents of the mix, with the words taken from each (repeats counted) in `taken`, in place of a column of that name.

    Other columns stay, whatever their names.
    """
    chosen = mix(documents).where("taken > 0").groupBy("doc_id").agg(F.max("taken").alias("taken")).alias("chosen")
    kept = documents.alias("row").join(chosen, F.col("row.doc_id").eqNullSafe(F.col("chosen.doc_id")))
    return kept.select(*(F.col(f"row.`{name}`") for name in documents.columns if name != "taken"), "chosen.taken")


def targets(sources: DataFrame) -> DataFrame:
    """Adds `target` to (source, source_size): shares of all words by weight, none above three times its source.

    What a full source can't take is shared among the others. With sources in the order in which they
    fill up, the level that the rest reaches follows from running sums.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")))
    weighted = weighted.withColumn("most", MOST_PASSES * F.col("source_size")).withColumn("fills_at", F.col("most") / F.col("weight"))
    by_level = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(Window.partitionBy()) - full) / rest
    everyone = Window.partitionBy()
    weighted = weighted.withColumn("level", level)
    reached = F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", F.col("source").isNull(), "source", "level"))).over(everyone)["level"]
    return weighted.withColumn("reached", reached).select("source", "source_size", F.least(F.col("most").cast("double"), F.col("reached") * F.col("weight")).alias("target"))


def _null_safe(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on keys where NULL equals NULL; keeps the left keys."""
    right = right.withColumnsRenamed({key: f"{key}_" for key in keys})
    on = [F.col(key).eqNullSafe(F.col(f"{key}_")) for key in keys]
    return left.join(right, on).drop(*(f"{key}_" for key in keys))
