"""Toxicity scores from a factorization machine over hashed terms.

Terms are lower-case words and the beginnings of longer ones, present or not. Beside a weight per
term the model learns a few factors per term, whose products weigh pairs of terms, such as an insult
with the mention of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm.text import map_parts, map_rows, utf8

#: Labelled rows used for training, about; documented bound of what the driver holds.
TRAINING_ROWS = 5000
#: Labelled rows that hold a term, at least.
LEAST_SEEN = 3
#: Terms that tell only in pairs are looked for among those in this share of the labelled rows, and not in
#: nearly all. Of each pair, this many rows must hold both terms, either one, and none.
PAIR_SHARE = 0.02
LEAST_IN_CELL = 30
FACTORS = 4
START = 5

_CLEAN = bytes(x + 32 if 65 <= x <= 90 else x if x > 127 or chr(x).isalnum() else 32 for x in range(256))


@dataclass
class Machine:
    """Known terms (sorted hashes), bias, weight and factors per term."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, present: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of 0/1 term presences."""
        sums = present @ self.factors
        pairs = (sums**2 - present @ self.factors**2).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + present @ self.weights + pairs, -30, 30)))


def score(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of `documents`.

    The model learns from `labels` (doc_id, toxic) of documents that are not held out: those whose
    crc32(doc_id) is no multiple of five, thinned by a hash of doc_id to about `training_rows`. NULL labels
    are skipped; with no label or only one kind every document scores the share of label 1 (0 without
    labels). NULL and empty texts are scored without terms. Other columns are ignored.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    machine = train(documents.where(~held_out), labels, training_rows)
    rows = documents.select("doc_id", held_out.alias("held_out"), utf8())
    return map_parts(rows, _scorer(machine), "doc_id bigint, held_out boolean, score double, predicted int")


def train(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Machine:
    """A machine fitted to a bounded sample of the labelled documents."""
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    thin = max(1, known.count() // training_rows)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(thin)) == 0)
    joined = documents.select("doc_id", utf8().alias("text")).join(known, "doc_id").select("doc_id", "toxic", "text")
    found = map_rows(joined, lambda doc, toxic, text: [(doc, toxic, terms(text).tobytes())], "doc_id bigint, toxic int, terms binary").toPandas().sort_values("doc_id")
    return fit([np.frombuffer(x, np.uint32) for x in found["terms"]], found["toxic"].to_numpy(np.float64))


def terms(text: bytes) -> np.ndarray:
    """Hashes of the distinct words and of the first five bytes of longer words."""
    words = {*text.translate(_CLEAN).split()}
    words |= {word[:START] + b"-" for word in words if len(word) > START}
    return np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)))


def fit(documents: list[np.ndarray], toxic: np.ndarray, steps: int = 150, rate: float = 0.02, decay: float = 1e-4, factor_decay: float = 1e-2) -> Machine:
    """Minimises the logistic loss, in which both labels weigh the same, with weight decay by adaptive, ever smaller steps."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    chosen = telling_terms(documents, toxic) if 0 < share < 1 else np.zeros(0, np.uint32)
    bias = 0.0 if len(chosen) else float(np.log((share + 1e-9) / (1 - share + 1e-9)))
    machine = Machine(chosen, bias, np.zeros(len(chosen), np.float32), np.random.default_rng(0).normal(0, 0.01, (len(chosen), FACTORS)).astype(np.float32))
    if not len(chosen):
        return machine
    # Single precision throughout: mixed types would copy the whole matrix at each step.
    present = presence(documents, chosen)
    balance = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)) / len(toxic)
    squares = [1e-4, np.full(len(chosen), 1e-4), np.full((len(chosen), FACTORS), 1e-4)]
    for step in range(steps):
        wrong = ((machine.score(present) - toxic) * balance).astype(np.float32)
        sums = present @ machine.factors
        slopes = [wrong.sum(), present.T @ wrong + decay * machine.weights, present.T @ (wrong[:, None] * sums) - (present.T @ wrong)[:, None] * machine.factors + factor_decay * machine.factors]
        squares = [0.9 * square + 0.1 * slope**2 for square, slope in zip(squares, slopes)]
        bias_step, weight_step, factor_step = (rate * (1 - step / steps) * slope / (np.sqrt(square) + 1e-6) for square, slope in zip(squares, slopes))
        machine.bias -= float(bias_step)
        machine.weights -= weight_step
        machine.factors -= factor_step
    return machine


def telling_terms(documents: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Every term whose presence tells about the label, alone or together with another one.

    Of terms that tell nothing, about one would pass the first test by chance.
    """
    names, where, seen = np.unique(np.concatenate(documents), return_inverse=True, return_counts=True)
    hits = np.bincount(where, weights=np.repeat(toxic, [len(found) for found in documents]), minlength=len(names))
    share, known = toxic.mean(), seen >= LEAST_SEEN
    expected = seen * share
    told = (hits - expected) ** 2 / expected / (1 - share) / (1 - np.minimum(seen / len(toxic), 1 - 1e-9))
    alone = names[known & (told > 2 * np.log(max(known.sum(), 2)))]
    often = np.minimum(seen, len(toxic) - seen) >= max(2 * LEAST_IN_CELL, PAIR_SHARE * len(toxic))
    return np.union1d(alone, _telling_in_pairs(documents, toxic.astype(np.float32), names[often]))


def _telling_in_pairs(documents: list[np.ndarray], toxic: np.ndarray, names: np.ndarray, block: int = 500) -> np.ndarray:
    """Terms with a partner whose presence changes what they say about the label.

    Documents with both terms, one or none are four cells. If the terms only add up, the shares of
    label 1 there do too. Small cells don't count, as a few copies of one document could fill them.
    """
    held = presence(documents, names)
    rows, seen, hits = np.float32(len(toxic)), held.sum(axis=0), toxic @ held
    share = toxic.mean()
    least = np.sqrt(2 * np.log(max(len(names) ** 2 / 2, 2)) * share * (1 - share))
    found = np.zeros(len(names), bool)
    for start in range(0, len(names), block):
        part = slice(start, start + block)
        both, both_hits = held[:, part].T @ held, (held[:, part] * toxic[:, None]).T @ held
        one, one_hits = seen[part, None] - both, hits[part, None] - both_hits
        other, other_hits = seen - both, hits - both_hits
        cells = [(both, both_hits), (one, one_hits), (other, other_hits), (rows - both - one - other, toxic.sum() - both_hits - one_hits - other_hits)]
        shares = [(positive + 0.5) / (size + 1) for size, positive in cells]
        change = np.abs(shares[0] - shares[1] - shares[2] + shares[3])
        enough = np.minimum.reduce([size for size, _ in cells]) >= LEAST_IN_CELL
        found |= (enough & (change > least * np.sqrt(sum(1 / (size + 1) for size, _ in cells)))).any(axis=0)
    return names[found]


def presence(documents: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """A row per document with 1 for each chosen term that it holds."""
    rows = np.zeros((len(documents), len(chosen)), np.float32)
    for row, found in zip(rows, documents):
        if len(chosen):
            at = np.minimum(np.searchsorted(chosen, found), len(chosen) - 1)
            row[at[chosen[at] == found]] = 1
    return rows


def _scorer(machine: Machine) -> Callable[[list[tuple]], Iterator[tuple]]:
    def many(rows: list[tuple]) -> Iterator[tuple]:
        scores = machine.score(presence([terms(text) for _, _, text in rows], machine.terms)).tolist()
        return ((doc, held_out, score, int(score >= 0.5)) for (doc, held_out, _), score in zip(rows, scores))

    return many
