"""Runs of words that repeat with a fixed period, such as a sentence pasted over and over.

Suffix trees of a text and of its reversal, built by Ukkonen's algorithm, answer how far two places agree
to the right and to the left: an Euler tour keeps the depth at which neighbouring leaves part, and the
least depth between two leaves is that of their lowest common ancestor. The smallest rotation of a
period is a Lyndon word, and it's the longest one that begins at its place under one of both orders of words.
So two candidates per place, extended in both directions, give every run.

A word inside a run comes at least as often as the period repeats. Texts are first cut at rarer words,
which leaves nothing of most texts, and trees are built for the rest only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm.text import map_rows, utf8

#: Times that a text is cut at rare words, at most; trees find the same runs in uncut text.
CUTS = 8


def collapse(documents: DataFrame, repeats: int = 4, least_words: int = 6) -> DataFrame:
    """(doc_id, runs, text): every periodic run of words, and the words without the repeats, joined by spaces.

    A run (start, length, period) has at least `least_words` words and `repeats` (two at least) times its
    smallest period, and can't be extended. Runs are sorted by start and period; of each, only the first
    period stays in `text`. NULL and empty texts have no words. Rows that repeat a doc_id each get
    a row. Other columns are ignored.
    """

    def one(doc: int, text: bytes) -> Iterator[tuple]:
        words = text.split()
        found = runs(words, repeats, least_words)
        for start, length, period in found:
            words[start + period : start + length] = [b""] * (length - period)
        yield doc, [dict(zip(("start", "length", "period"), run)) for run in found], b" ".join(filter(None, words)).decode()

    return map_rows(documents.select("doc_id", utf8()), one, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string")


def digests(found: DataFrame) -> DataFrame:
    """`collapse` with the number of runs, the longest one (the first of equals), and digests of all runs and of the text."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), -run["start"], -run["period"], run.alias("run"))))["run"]
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def runs(words: list, repeats: int = 4, least_words: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of `words`, sorted by start and period."""
    found = []
    for start, end in stretches(words, repeats, least_words):
        found += ((start + first, length, period) for first, length, period in _runs(words[start:end], repeats, least_words))
    return sorted(found, key=lambda run: (run[0], run[2]))


def stretches(words: list, repeats: int, least_words: int) -> Iterator[tuple[int, int]]:
    """Start and end of the parts between words that are too rare there to lie in a run."""
    parts = [(0, len(words), CUTS)]
    long_enough = re.compile(rb"\x01{%d,}" % least_words)
    while parts:
        start, end, cuts = parts.pop()
        counts = Counter(words[start:end])
        often = {word for word, times in counts.items() if times >= repeats}
        if len(often) == len(counts) or not cuts:
            if end - start >= least_words:
                yield start, end
        elif often:
            marks = bytes(map(often.__contains__, words[start:end]))
            parts += ((start + part.start(), start + part.end(), cuts - 1) for part in long_enough.finditer(marks))


def _runs(words: list, repeats: int, least_words: int) -> list[tuple[int, ...]]:
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words), 1)}
    codes, size = [numbers[word] for word in words], len(words)
    right, left = Extension(codes), Extension(codes[::-1])
    found = []
    for ranks in (right.rank, -right.rank):
        place = np.arange(size)
        period = next_smaller(ranks.tolist())[:size] - place
        # Without a smaller suffix the Lyndon word takes in the end of the text, so nothing repeats it.
        inside = (place + period <= size) & (period * repeats <= size)
        place, period = place[inside], period[inside]
        before = left.common(size - place, size - place - period)
        length = before + period + right.common(place, place + period)
        real = length >= np.maximum(least_words, repeats * period)
        found.append(np.stack([place - before, length, period], axis=1)[real])
    return list(map(tuple, np.unique(np.concatenate(found), axis=0).tolist()))


def next_smaller(values: list[int]) -> np.ndarray:
    """For each place, the next one with a smaller value, or one past the end."""
    found, waiting = np.full(len(values), len(values)), []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = i
        waiting.append(i)
    return found


class Extension:
    """How many codes from two places on are equal, in constant time, by a suffix tree."""

    def __init__(self, codes: list[int]) -> None:
        order, shared = leaves(*suffix_tree([*codes, 0]), len(codes) + 1)
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.lowest = [np.array(shared)]
        while 2 * (width := 1 << len(self.lowest) - 1) <= len(order):
            self.lowest.append(np.minimum(self.lowest[-1][:-width], self.lowest[-1][width:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal codes from places a and b (never the same) on; one past the end is a place too."""
        first, last = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.log2(last - first).astype(np.int64)
        found = np.empty(len(first), np.int64)
        for i in np.unique(level).tolist():
            at = level == i
            found[at] = np.minimum(self.lowest[i][first[at]], self.lowest[i][last[at] - (1 << i)])
        return found


def suffix_tree(codes: list[int]) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's tree of codes from 0 up, the last of which occurs once.

    Returns the child by `node * len(codes) + code`, and where the edge into each node begins and ends.
    """
    size = len(codes)
    child, begin, end, link = {}, [0], [0], [0]
    node = edge = depth = waiting = 0  # the place in the tree from which the next suffix grows
    for i, code in enumerate(codes):
        waiting += 1
        unlinked = 0
        while waiting:
            if not depth:
                edge = i
            key = node * size + codes[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(begin)
                grown = node
            else:
                first = begin[below]
                if depth >= end[below] - first:
                    edge += end[below] - first
                    depth -= end[below] - first
                    node = below
                    continue
                if codes[first + depth] == code:
                    depth += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                grown = child[key] = len(begin)
                begin.append(first)
                end.append(first + depth)
                link.append(0)
                begin[below] = first + depth
                child[grown * size + codes[first + depth]] = below
                child[grown * size + code] = len(begin)
            begin.append(i)
            end.append(size)
            link.append(0)
            if unlinked:
                link[unlinked] = grown
            unlinked = grown
            waiting -= 1
            if node:
                node = link[node]
            elif depth:
                depth -= 1
                edge = i - waiting + 1
    return child, begin, end


def leaves(child: dict[int, int], begin: list[int], end: list[int], size: int) -> tuple[list[int], list[int]]:
    """Suffixes in order of their codes, and the depth at which each parts from the one before, by an Euler tour."""
    children: list[list[int]] = [[] for _ in begin]
    for key in sorted(child, reverse=True):
        children[key // size].append(child[key])
    order, shared, parted = [], [], 0
    tour = [(0, 0, 0)]
    while tour:
        node, depth, parted_at = tour.pop()
        if parted_at >= 0:
            parted = parted_at
        below = depth + end[node] - begin[node]
        if inner := children[node]:
            tour += [(next_node, below, below) for next_node in inner]
            tour[-1] = (inner[-1], below, -1)  # the first child goes on from the leaf that came before its parent
        else:
            order.append(size - below)
            shared.append(parted)
    return order, shared
