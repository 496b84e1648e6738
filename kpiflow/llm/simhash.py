"""SimHash near-duplicates, found through a hierarchical index in Gray-code order.

Fingerprints that differ in at most `max_bits` bits agree on one of `max_bits + 1` bit blocks. Each
fingerprint is routed once per block, with that block turned to the front, and sorted by its rank in
Gray-code order, which keeps equal fronts together and similar patterns close. A task builds an
index over its sorted run: every eight neighbours share a node that holds the bits they agree on. Two
nodes whose shared bits already differ too much are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.llm.components import connected
from kpiflow.llm.text import map_rows, utf8, without

BITS = 64
FAN = 8
#: Pairs of nodes compared at once.
SLICE = 1 << 18
#: Fingerprints indexed at once, at least; a run ends where a block value ends.
RUN = 50_000
#: Block values with more distinct fingerprints than this are linked through shared neighbours instead.
CROWDED = 16_384


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of `documents`.

    `component_id` is the smallest doc_id reachable over links of at most `max_bits` (even) bits. Empty
    and NULL texts have fingerprint 0 and link like any other. Rows that repeat a doc_id each get
    a row. Other columns are ignored.
    """
    prints = fingerprints(documents, shingle_words).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected(links(first.select("fingerprint"), max_bits, crowded)).withColumnRenamed("node", "fingerprint")
    known = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = known.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(known, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without those that are near-duplicates of one with a smaller doc_id."""
    later = near_duplicates(documents, shingle_words, max_bits).where("component_id != doc_id")
    return without(documents, later)


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) with the fingerprint's 64 bits as a signed long."""
    return map_rows(documents.select("doc_id", utf8()), lambda doc, text: [(doc, fingerprint(text, shingle_words))], "doc_id bigint, fingerprint bigint")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority of each bit over the XXH64 hashes of the text's word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    digests = map(partial(xxhash.xxh64_digest, seed=42), map(b" ".join, zip(*(islice(words, i, None) for i in range(size)))))
    counts, total = np.zeros(BITS, np.int64), len(words) - size + 1
    while part := b"".join(islice(digests, 20_000)):
        counts += np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def links(prints: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """(a, b) pairs that join all fingerprints linked by at most `max_bits` bits, though not every pair of them."""
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    starts = [block * BITS // (max_bits + 1) for block in range(max_bits + 2)]
    routed = prints.select(
        "fingerprint",
        F.explode(F.array(*(
            F.struct(F.lit(start).alias("turn"), F.lit(BITS - (end - start)).alias("rest"), _gray_rank(_turned("fingerprint", start)).alias("rank"))
            for start, end in zip(starts, starts[1:])
        ))).alias("r"),
    ).select("fingerprint", "r.*").withColumn("front", F.expr("shiftrightunsigned(rank, rest)"))
    full = routed.groupBy("turn", "front").count().where(F.col("count") > crowded).select("turn", "front").checkpoint()
    sparse = routed.join(full, ["turn", "front"], "left_anti").repartition("turn", "front").sortWithinPartitions("turn", "rank")
    found = sparse.select("turn", "front", "fingerprint").mapInArrow(partial(_index_runs, max_bits), "a bigint, b bigint")
    return found.union(_through_neighbours(routed.join(full, ["turn", "front"], "left_semi"), max_bits))


def _turned(column: str, bits: int) -> Column:
    return F.expr(f"shiftleft({column}, {bits}) | shiftrightunsigned({column}, {BITS - bits})") if bits else F.col(column)


def _gray_rank(value: Column) -> Column:
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def _through_neighbours(routed: DataFrame, max_bits: int) -> DataFrame:
    """Links within crowded block values: two fingerprints are near if some pattern is within half the distance of both.

    A pattern has few neighbours at that distance, so no group grows with the data.
    """
    near = [0]
    for _ in range(max_bits // 2):
        near = sorted({pattern ^ flip for pattern in near for flip in (0, *(1 << bit for bit in range(BITS)))})
    signed = [pattern - (1 << BITS) if pattern >> (BITS - 1) else pattern for pattern in near]
    centred = routed.select("fingerprint").distinct().select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("flips"))
    centred = centred.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flips")).alias("centre"))
    lowest = centred.withColumn("b", F.min("fingerprint").over(Window.partitionBy("centre")))
    return lowest.where("fingerprint != b").select(F.col("fingerprint").alias("a"), "b").distinct()


def _index_runs(max_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each sorted run; a run holds whole block values."""
    kept = None
    for batch in batches:
        rows = np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])
        kept = rows if kept is None else np.concatenate([kept, rows], axis=1)
        changes = np.flatnonzero((kept[:2, 1:] != kept[:2, :-1]).any(axis=0)) + 1
        if kept.shape[1] >= RUN and len(changes):
            yield _linked(kept[:, : changes[-1]], max_bits)
            kept = kept[:, changes[-1] :]
    if kept is not None and kept.shape[1]:
        yield _linked(kept, max_bits)


def _linked(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    groups = np.concatenate([[0], np.cumsum((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))])
    parents = np.arange(rows.shape[1])
    for a, b in near_pairs(rows[2].astype(np.uint64), groups, max_bits):
        _unite(parents, a, b)
    moved = np.flatnonzero(parents != np.arange(len(parents)))
    return pa.RecordBatch.from_arrays([pa.array(rows[2][moved]), pa.array(rows[2][parents[moved]])], ["a", "b"])


def near_pairs(prints: np.ndarray, groups: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions a < b of the same group whose fingerprints differ in at most `max_bits` bits, in slices."""
    levels = [(np.full(len(prints), ~np.uint64(0)), prints, groups, groups)]
    while len(levels[-1][0]) > 1:
        fixed, value, first, last = levels[-1]
        at = np.arange(0, len(fixed), FAN)
        common = np.bitwise_and.reduceat(value, at)
        fixed = np.bitwise_and.reduceat(fixed, at) & ~(np.bitwise_or.reduceat(value, at) ^ common)
        levels.append((fixed, common & fixed, first[at], np.maximum.reduceat(last, at)))
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    children = np.arange(FAN)
    while stack:
        level, a, b = stack.pop()
        fixed, value, first, last = levels[level]
        near = (first[b] <= last[a]) & (np.bitwise_count((value[a] ^ value[b]) & fixed[a] & fixed[b]) <= max_bits)
        a, b = a[near], b[near]
        if not level:
            yield a[a < b], b[a < b]
            continue
        for start in range(0, len(a), SLICE // FAN**2):
            left, right = np.broadcast_arrays(
                a[start : start + SLICE // FAN**2, None, None] * FAN + children[:, None],
                b[start : start + SLICE // FAN**2, None, None] * FAN + children,
            )
            real = (left <= right) & (right < len(levels[level - 1][0]))
            stack.append((level - 1, left[real], right[real]))


def _unite(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the trees of a and b, all of them kept one step deep."""
    while len(a):
        a, b = parents[a], parents[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parents[parents], parents):
            parents[:] = up
