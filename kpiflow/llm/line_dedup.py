"""Removes blocks of lines that a document shares with an earlier one.

Lines are looked up in windows: the shortest runs of lines with enough words that begin or end at a
line. Every shared block with that many words consists of such windows, so none is missed where single
lines of it are common elsewhere. A window is keyed by its hash and by how often it has occurred in the
document before, which makes every key unique there. The earliest document holding a key is its
origin, so each later document gets one candidate per window of its own, however many copies exist.
Per pair of documents the shared windows are aligned by patience diff: of all unique matches the
longest run in common order stays. Aligned neighbours form blocks, and blocks are deleted from the
later document.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiflow.llm.text import map_rows, utf8
from kpiflow.session import fresh_work_path

BLANKS = " \t\v\f\r"


def remove_shared_blocks(documents: DataFrame, rare: int | None = None, block_lines: int = 3, block_words: int = 8) -> DataFrame:
    """`documents` with shared blocks cut from `text`, plus `lines_removed` (in place of a column of that name).

    A block is deleted if it has `block_words` words, however many documents hold it. Given `rare`, blocks
    under `block_lines` lines stay if more than `rare` documents hold each of their lines.
    NULL texts stay NULL, other texts without a shared block stay as they are. Rows that repeat a doc_id are
    never compared with each other. Other columns stay, whatever their names.
    """
    cut = _cut(documents, rare, block_lines, block_words)
    kept = [F.col("text") if name == "text" else _column("row", name) for name in documents.columns if name != "lines_removed"]
    return cut.select(*kept, F.col("removed").alias("lines_removed"))


def deduplicate(documents: DataFrame) -> DataFrame:
    """`documents` without shared blocks; those left without a word go, `n_chars` follows the text if there is one.

    Columns stay as they are, whatever their names.
    """
    cut = _cut(documents).where((F.col("removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("removed") > 0, F.length("text")).otherwise(_column("row", "n_chars"))}
    return cut.select(*(new[name].alias(name) if name in new else _column("row", name) for name in documents.columns))


def _cut(documents: DataFrame, rare: int | None = None, block_lines: int = 3, block_words: int = 8) -> DataFrame:
    """(row, text, removed): each document as it was, its text without shared blocks, and the lines removed."""
    drop = shared_lines(documents, rare, block_lines, block_words).alias("drop")
    joined = documents.alias("row").join(drop, F.col("row.doc_id") == F.col("drop.doc_id"), "left")
    row = F.struct(*(_column("row", name) for name in documents.columns)).alias("row")
    text = F.udf(without_lines, "string", useArrow=True)("row.text", "drop.lines").alias("text")
    return joined.select(row, text, F.coalesce(F.size("drop.lines"), F.lit(0)).alias("removed"))


def _column(row: str, name: str) -> Column:
    return F.col(f"{row}.`{name}`")


def shared_lines(documents: DataFrame, rare: int | None, block_lines: int, block_words: int) -> DataFrame:
    """(doc_id, lines): places of the lines to delete among those with a word, for documents that have any."""
    found = map_rows(documents.select("doc_id", utf8()), partial(_windows, block_words), "doc_id bigint, window bigint, nth int, start int, size int")
    origins = found.groupBy("window", "nth").agg(F.min(F.struct("doc_id", "start")).alias("origin"), F.count("*").alias("documents")).where("documents > 1")
    # As a table of its own it is either small enough to go to every task, or Spark splits the rows of common windows.
    path = fresh_work_path(documents.sparkSession, "shared-windows")
    origins.write.parquet(path)
    origins = documents.sparkSession.read.parquet(path)
    found = found.join(origins, ["window", "nth"]).where("origin.doc_id < doc_id")
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct(F.col("origin.doc_id").alias("other"), "start", F.col("origin.start").alias("there"), "size", (F.lit(True) if rare is None else F.col("documents") <= rare).alias("rare"))).alias("found"))
    # One array per field: Arrow hands them over without building a dictionary for each window.
    fields = [F.col(f"found.{name}") for name in ("other", "start", "there", "size", "rare")]

    def drop(doc: int, *columns: list) -> Iterator[tuple]:
        if places := aligned_blocks(zip(*columns), block_lines):
            yield doc, places

    return map_rows(found.select("doc_id", *fields), drop, "doc_id bigint, lines array<int>")


def _windows(least_words: int, doc: int, text: bytes) -> Iterator[tuple]:
    """Each window: its hash, occurrence, first line (counting lines with a word) and number of lines."""
    sums, digests = [0], []
    for line in text.split(b"\n"):
        if words := len(line.split()):
            sums.append(sums[-1] + words)
            digests.append(xxhash.xxh64_digest(line.strip()))
    lines = len(digests)
    spans = {(start, bisect_left(sums, sums[start] + least_words)) for start in range(lines)}
    spans |= {(bisect_right(sums, sums[end] - least_words) - 1, end) for end in range(1, lines + 1)}
    seen: Counter = Counter()
    for start, end in sorted(span for span in spans if span[0] >= 0 and span[1] <= lines):
        key = xxhash.xxh64_intdigest(b"".join(digests[start:end])) - (1 << 63)
        yield doc, key, seen[key], start, end - start
        seen[key] += 1


def aligned_blocks(found: Iterator[tuple], block_lines: int) -> list[int]:
    """Places of the lines in blocks that align with an earlier document."""
    pairs = defaultdict(list)
    for other, start, there, size, rare in found:
        # Begin and end summed up rise from window to window, also where windows overlap.
        pairs[other].append((2 * start + size, 2 * there + size, start, start + size, rare))
    places: set[int] = set()
    for windows in pairs.values():
        blocks: list[list] = []
        for at, there, start, end, rare in longest_common_order(sorted(windows)):
            if blocks and blocks[-1][0] == at - there and start <= blocks[-1][2]:
                blocks[-1][2:] = end, blocks[-1][3] or rare
            else:
                blocks.append([at - there, start, end, rare])
        for _, start, end, rare in blocks:
            if rare or end - start >= block_lines:
                places.update(range(start, end))
    return sorted(places)


def longest_common_order(lines: list[list]) -> list[list]:
    """Of lines sorted by place, the longest run whose places in the other document rise too."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, line in enumerate(lines):
        pile = bisect_left(tops, line[1])
        tops[pile : pile + 1] = [line[1]]
        ends[pile : pile + 1] = [i]
        before.append(ends[pile - 1] if pile else -1)
    run, i = [], ends[-1] if ends else -1
    while i >= 0:
        run.append(lines[i])
        i = before[i]
    return run[::-1]


def without_lines(text: str | None, places: list[int] | None) -> str | None:
    """The text without the lines at these places among those with a word."""
    if text is None or places is None or not len(places):
        return text
    gone, place, kept = {*places}, count(), []
    for line in text.split("\n"):
        if not line.strip(BLANKS) or next(place) not in gone:
            kept.append(line)
    return "\n".join(kept)
