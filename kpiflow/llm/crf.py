"""A linear-chain conditional random field over named token features, in numpy.

Tokens carry the same number of features each. Chains of equal length are handled together, in
training by forward-backward passes and in decoding by Viterbi.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Tokens decoded at once.
SLICE = 1 << 16


@dataclass
class Field:
    """Weights per feature and tag, and per pair of neighbouring tags."""

    tags: list[str]
    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def decode(self, chains: list[list[tuple[str, ...]]]) -> list[list[str]]:
        """The most probable tags of each chain; unknown features count nothing.

        Most tokens have a tag that wins whatever their neighbours take. It is set first, and only the
        stretches between such tokens are searched, which gives the same tags as a search of whole chains.
        """
        kinds: dict[tuple[str, ...], int] = {}
        which = np.array([kinds.setdefault(token, len(kinds)) for chain in chains for token in chain], np.int64)
        if not kinds:
            return [[] for _ in chains]
        ids = np.array([[self.features.get(name, 0) for name in token] for token in kinds])
        scores = sum(self.weights[column] for column in ids.T)
        best = scores.argmax(axis=1)
        settled = (scores.max(axis=1)[:, None] - scores > self.sway()[best]).all(axis=1)
        ends = np.cumsum([len(chain) for chain in chains])
        tags = best[which]
        for places, before, after in _stretches(np.flatnonzero(~settled[which]), ends):
            part = scores[which[places]]
            part[before, 0] += self.moves[tags[places[before, 0] - 1]]
            part[after, -1] += self.moves[:, tags[places[after, -1] + 1]].T
            tags[places] = viterbi(part, self.moves)
        names = np.array(self.tags, object)[tags].tolist()
        return [names[end - len(chain) : end] for chain, end in zip(chains, ends.tolist())]

    def sway(self) -> np.ndarray:
        """For each tag and each other one, the most that neighbours can add to the other's lead; below zero for the tag itself."""
        before = (self.moves[:, None, :] - self.moves[:, :, None]).max(axis=0)
        after = (self.moves[None, :, :] - self.moves[:, None, :]).max(axis=2)
        return np.maximum(before, 0) + np.maximum(after, 0) - np.eye(len(self.tags))


def fit(chains: list[list[tuple[str, ...]]], tagged: list[list[str]], steps: int = 150, rate: float = 0.3, decay: float = 0.01) -> Field:
    """Maximises the likelihood of the tags with weight decay, by adaptive gradient steps."""
    tags = sorted({tag for chain in tagged for tag in chain})
    features = {name: i + 1 for i, name in enumerate(sorted({name for chain in chains for token in chain for name in token}))}
    groups = [(ids, np.array([[tags.index(tag) for tag in tagged[chain]] for chain in members])) for members, ids in _by_length(chains, features)]
    weights, moves = np.zeros((len(features) + 1, len(tags))), np.zeros((len(tags), len(tags)))
    squares = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    for _ in range(steps):
        steps_up = [-decay * weights, -decay * moves]
        for ids, wanted in groups:
            tokens, pairs = marginals(weights[ids].sum(axis=2), moves)
            difference = np.eye(len(tags))[wanted] - tokens
            np.add.at(steps_up[0], ids, difference[:, :, None, :])
            np.add.at(steps_up[1], (wanted[:, :-1], wanted[:, 1:]), 1)
            steps_up[1] -= pairs
        for value, step, square in zip((weights, moves), steps_up, squares):
            square += step**2
            value += rate * step / np.sqrt(square)
        weights[0] = 0
    return Field(tags, features, weights, moves)


def marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag at each token, and expected count of each pair of tags over all chains."""
    chains, length, tags = scores.shape
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0]
    for i in range(1, length):
        forward[:, i] = scores[:, i] + np.logaddexp.reduce(forward[:, i - 1, :, None] + moves, axis=1)
    for i in range(length - 2, -1, -1):
        backward[:, i] = np.logaddexp.reduce(moves + (scores[:, i + 1] + backward[:, i + 1])[:, None, :], axis=2)
    total = np.logaddexp.reduce(forward[:, -1], axis=1)
    pairs = np.zeros((tags, tags))
    for i in range(length - 1):
        pairs += np.exp(forward[:, i, :, None] + moves + (scores[:, i + 1] + backward[:, i + 1])[:, None, :] - total[:, None, None]).sum(axis=0)
    return np.exp(forward + backward - total[:, None, None]), pairs


def viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Best tag path of each chain."""
    chains, length, tags = scores.shape
    best, back = scores[:, 0], np.zeros((chains, length, tags), np.int16)
    for i in range(1, length):
        reached = best[:, :, None] + moves
        back[:, i] = reached.argmax(axis=1)
        best = reached.max(axis=1) + scores[:, i]
    paths = np.empty((chains, length), np.int64)
    paths[:, -1] = best.argmax(axis=1)
    for i in range(length - 1, 0, -1):
        paths[:, i - 1] = back[np.arange(chains), i, paths[:, i]]
    return paths


def _by_length(chains: list[list[tuple[str, ...]]], features: dict[str, int]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Members and feature ids of chains of one length, a bounded number of tokens at a time (one chain at least)."""
    groups = defaultdict(list)
    for i, chain in enumerate(chains):
        groups[len(chain)].append(i)
    for length, members in groups.items():
        step = max(1, SLICE // max(1, length))
        for start in range(0, len(members) if length else 0, step):
            part = members[start : start + step]
            yield part, np.array([[[features.get(name, 0) for name in token] for token in chains[chain]] for chain in part])


def _stretches(places: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Neighbouring places within a chain, as one row per stretch of a length, and which rows have a token before and after them."""
    chain = np.searchsorted(ends, places, side="right")
    cuts = np.flatnonzero(np.diff(places, prepend=-2) + np.diff(chain, prepend=0) != 1)
    sizes = np.diff(cuts, append=len(places))
    for size in np.unique(sizes):
        members = cuts[sizes == size]
        step = max(1, SLICE // size)
        for start in range(0, len(members), step):
            rows = members[start : start + step]
            found, own = places[rows][:, None] + np.arange(size), chain[rows]
            yield found, found[:, 0] > np.where(own > 0, ends[own - 1], 0), found[:, -1] + 1 < ends[own]
