"""Removes every byte that lies in a string of 50 bytes which an earlier document holds too.

Sorting every suffix of the corpus would move each byte fifty times. Of the 31 leading strings of 20
bytes inside a 50-byte window, the one with the lowest hash is the same wherever the window occurs.
So only one suffix per run of windows with the same lowest leading string is kept, about one in
sixteen. These suffixes are range-partitioned by sampled splitters over (leading string, run,
document), which also cuts a frequent passage into several buckets. Each bucket is sorted by multikey
quicksort: first by leading string, then only ties by the whole run, then by document. Equal
neighbours show which runs an earlier document holds.

Runs that are only partly equal, as at the ends of a shared passage, send their text once more, again
range-partitioned by leading string, and are compared window by window. Where a leading string
reaches a bucket's edge, the first holder there of each window is compared across all buckets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm.text import map_rows, utf8

LENGTH = 50
LEAD = 20
#: Windows in one run at most.
RUN = 48
#: Bytes of text whose suffixes fill one bucket of the sort.
BUCKET_BYTES = 16_000_000
#: Partly equal runs compared at once.
SLICE = 20_000
#: A suffix travels as two numbers: 44 bits of its leading string's hash and 20 of its run's, then its place and 24 more bits of the run's.
RUN_HIGH, RUN_LOW = 20, 24

_RANDOM = np.random.default_rng(0)
_BYTE_HASHES = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def remove_repeats(documents: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) with the remaining bytes of each document.

    Repeats are judged on the input and between documents only: rows that share a doc_id don't affect each
    other. NULL texts count as empty; texts under 50 bytes lose nothing. Other columns are ignored.
    """
    texts = documents.select("doc_id", utf8().alias("bytes"))
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(total // bucket_bytes + 1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    marks = _compare(texts, buckets).checkpoint()
    packed = map_rows(texts, lambda doc, text: [(doc, zlib.compress(text, 1))], "doc_id bigint, packed binary")
    joined = packed.join(marks, "doc_id", "left")  # both uses below share the exchange of the texts
    pieces = map_rows(joined.select("doc_id", "packed", "open"), _pieces, "lead bigint, doc_id bigint, start bigint, piece binary")
    compared = pieces.repartitionByRange(buckets, "lead", "doc_id").mapInArrow(_compare_pieces, "doc_id bigint, place bigint, window binary")
    windows = compared.where("window IS NOT NULL")
    holders = windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    across = windows.join(holders, "window").where("first_id < doc_id").select("doc_id", "place")
    found = compared.where("window IS NULL").select("doc_id", "place").union(across).groupBy("doc_id").agg(F.collect_list("place").alias("found"))
    rows = joined.join(found, "doc_id", "left").select("doc_id", "packed", "covered", "found")
    return map_rows(rows, _without_repeats, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def digests(repeats: DataFrame) -> DataFrame:
    """`remove_repeats` with the remaining bytes as their SHA-256."""
    return repeats.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _compare(texts: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, covered, open): runs held by an earlier document and runs to compare window by window."""
    suffixes = texts.where(F.length("bytes") >= LENGTH).mapInArrow(_suffixes, "lead bigint, place bigint, doc_id bigint")
    marks = suffixes.repartitionByRange(buckets, "lead", "doc_id").mapInArrow(_compare_bucket, "doc_id bigint, place bigint, covered boolean")
    return marks.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("covered"), F.col("place"))).alias("covered"),
        F.collect_list(F.when(~F.col("covered"), F.col("place"))).alias("open"),
    )


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(31))) * _FACTOR + right
    return mixed ^ (mixed >> np.uint64(29))


def rolling(data: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """Hashes of all strings of each size (ascending), by joining the hashes of two halves."""
    hashes, width, found = _BYTE_HASHES[data], 1, []
    for size in sizes:
        while 2 * width <= size:
            hashes, width = _join(hashes[:-width], hashes[width:]), 2 * width
        found.append(_join(hashes[: len(data) - size + 1], hashes[size - width :]))
    return found


def runs(text: bytes) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same lowest leading string: its hash, the run's, start and windows."""
    leads, windows = rolling(np.frombuffer(text, np.uint8), LEAD, LENGTH)
    lowest, width, wanted = leads, 1, LENGTH - LEAD + 1
    while 2 * width <= wanted:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[: len(windows)], lowest[wanted - width :])
    starts = np.concatenate([[0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1, [len(lowest)]])
    if (np.diff(starts) > RUN).any():
        starts = np.unique(np.concatenate([starts, *(np.arange(a, b, RUN) for a, b in zip(starts, starts[1:]) if b - a > RUN)]))
    sizes, starts = np.diff(starts), starts[:-1]
    return lowest[starts], _join(_join(windows[starts], windows[starts + sizes - 1]), sizes.astype(np.uint64)), starts, sizes


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lead", "place", "doc_id"]
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            parts = []
            for doc, text in zip(*(column.to_pylist() for column in batch.slice(start, 500).columns)):
                leads, whole, starts, sizes = runs(text)
                if doc is not None:
                    leads = leads >> np.uint64(RUN_HIGH) << np.uint64(RUN_HIGH) | whole >> np.uint64(64 - RUN_HIGH)
                    places = starts * 64 + sizes << RUN_LOW | (whole & np.uint64((1 << RUN_LOW) - 1)).view(np.int64)
                    parts.append((leads.view(np.int64), places, np.full(len(starts), doc)))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column)) for column in zip(*parts)], names)


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """The order of rows by several keys: each next key sorts only rows that are still tied."""
    order = np.argsort(keys[0], kind="quicksort")
    same = keys[0][order][1:] == keys[0][order][:-1]
    for key in keys[1:]:
        if not same.any():
            break
        tied = np.flatnonzero(np.concatenate([[False], same]) | np.concatenate([same, [False]]))
        group = np.concatenate([[0], np.cumsum(~same)])
        order[tied] = order[tied][np.lexsort((key[order[tied]], group[tied]))]
        same &= key[order][1:] == key[order][:-1]
    return order


def _compare_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [[column.to_numpy() for column in batch.columns] for batch in batches]
    if not parts:
        return
    columns = [np.concatenate(column) for column in zip(*parts)]
    del parts
    lead, place, doc = columns
    order = multikey_order([lead, place & (1 << RUN_LOW) - 1, doc])
    lead, place, doc = lead[order], place[order], doc[order]
    new_run = _changes(lead) | _changes(place & (1 << RUN_LOW) - 1)
    new_lead, place = _changes(lead >> RUN_HIGH), place >> RUN_LOW
    first_of_run = doc[np.flatnonzero(new_run)][np.cumsum(new_run) - 1]
    starts, group = np.flatnonzero(new_lead), np.cumsum(new_lead) - 1
    compare = (np.add.reduceat(new_run, starts) > 1) & (np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts))
    compare[[0, -1]] = True  # the leading string may go on in the next bucket
    covered = doc > first_of_run
    told = np.flatnonzero(covered | compare[group])
    for start in range(0, len(told), 100_000):
        part = told[start : start + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(doc[part]), pa.array(place[part]), pa.array(covered[part])], ["doc_id", "place", "covered"])


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    return np.concatenate([[True], values[1:] != values[:-1]])


def _pieces(doc: int, packed: bytes, places: list[int] | None) -> Iterable[tuple]:
    """The text under each run to compare, with the hash of its leading string."""
    if not places or len(text := zlib.decompress(packed)) < LENGTH:
        return
    starts, sizes = np.divmod(np.array(places), 64)
    ends = np.minimum(starts + sizes, len(text) - LENGTH + 1)
    starts, ends = starts[starts < ends], ends[starts < ends]
    (leads,) = rolling(np.frombuffer(text, np.uint8), LEAD)
    lowest = leads[starts[:, None] + np.arange(LENGTH - LEAD + 1)].min(axis=1).view(np.int64)
    for lead, start, end in zip(lowest.tolist(), starts.tolist(), ends.tolist()):
        yield lead, doc, start, text[start : end - 1 + LENGTH]


def _compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, place, NULL) for windows that an earlier document holds; (doc_id, place, window) for those to compare across buckets."""
    if batches := list(batches):
        pieces = pa.Table.from_batches(batches).sort_by([("lead", "ascending"), ("doc_id", "ascending")])
        for start in range(0, len(pieces), SLICE):
            yield from _repeated_windows(pieces.slice(start, SLICE))


def _repeated_windows(pieces: pa.Table) -> Iterator[pa.RecordBatch]:
    lead, doc, start = (pieces[name].to_numpy() for name in ("lead", "doc_id", "start"))
    texts = pieces["piece"].to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    sizes = lengths - LENGTH + 1
    piece = np.repeat(np.arange(len(texts)), sizes)
    nth = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    (hashes,) = rolling(np.frombuffer(b"".join(texts), np.uint8), LENGTH)
    _, group = np.unique(hashes[(np.cumsum(lengths) - lengths)[piece] + nth], return_inverse=True)
    first = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, group, doc[piece])
    held = doc[piece] > first[group]
    opens = np.flatnonzero(held & (_changes(piece) | ~np.concatenate([[False], held[:-1]])))
    closes = np.flatnonzero(held & np.concatenate([_changes(piece)[1:] | ~held[1:], [True]]))
    found = piece[opens]
    yield _told(doc[found], (start[found] + nth[opens]) * 64 + closes - opens + 1, [None] * len(found))
    # The first and the last leading string may have more pieces elsewhere.
    across = np.flatnonzero(~held & ((lead == lead[0]) | (lead == lead[-1]))[piece])
    for begin in range(0, len(across), 10_000):
        at = across[begin : begin + 10_000]
        windows = [texts[i][j : j + LENGTH] for i, j in zip(piece[at].tolist(), nth[at].tolist())]
        yield _told(doc[piece[at]], (start[piece[at]] + nth[at]) * 64 + 1, windows)


def _told(doc: np.ndarray, place: np.ndarray, window: list[bytes | None]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(place), pa.array(window, pa.binary())], ["doc_id", "place", "window"])


def _without_repeats(doc: int, packed: bytes, covered: list[int] | None, found: list[int] | None) -> Iterable[tuple]:
    """Cuts the union of all repeated windows."""
    spans = sorted((place // 64, place // 64 + place % 64 - 1 + LENGTH) for place in (*(covered or ()), *(found or ())))
    text = zlib.decompress(packed)
    kept, end, removed, count = [], 0, 0, 0
    for start, stop in spans:
        stop = min(stop, len(text))
        if start > end or not count:
            kept.append(text[end:start])
            count += 1
            end = start
        if stop > end:
            removed += stop - end
            end = stop
    kept.append(text[end:])
    yield doc, len(text), removed, count, b"".join(kept)
