"""Finds benchmark questions in documents, also those asked again with other numbers, names or units.

Texts become templates: numbers in digits or words, units, and names of one or more words turn into
typed placeholders. Windows of template tokens are looked up by hash; where documents and questions
meet, each value behind a placeholder must be replaced by the same one along the passage. Windows made
mostly of placeholders would match anything, so they are looked up by their own words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.llm.text import map_rows, plain, without

TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[.!?:\n]")
BREAKS = frozenset(".!?:\n")
#: Words that turn into a placeholder for a number; several in a row are one number.
NUMBER_WORDS = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion"
).split()
#: Units that turn into a placeholder after a number.
UNITS = "mm cm m km kg g mg l ml s ms min h hours minutes seconds days weeks years miles feet inches pounds dollars euros percent meters kilometers grams kilograms liters".split()
#: Token ids of the placeholders for numbers, units and names; words have higher ones.
NUMBER, UNIT, NAME = 1, 2, 3
#: The first ids after them belong to number words, the next ones to units.
LAST_NUMBER_WORD = NAME + len(NUMBER_WORDS)
LAST_UNIT = LAST_NUMBER_WORD + len(UNITS)
#: Characters of benchmark text looked up in one pass over the documents.
BLOCK_CHARS = 16_000_000


def leaked(documents: DataFrame, benchmark: DataFrame, window: int = 8, least_share: float = 0.5, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, item_id, share, changed) for each document and benchmark item it contains.

    `share` is the part of the item's words and numbers found, `changed` the number of values replaced.
    Items under `window` tokens match only as a whole run. Empty and NULL texts match nothing. Rows
    that repeat an id each count. A benchmark larger than `block_chars` takes one pass per block.
    """
    items = benchmark.where("length(text) > 0").select("item_id", "text")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars) or 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows = map_rows(documents.select("doc_id", plain()), _matcher([tuple(row) for row in part], window, least_share), "doc_id bigint, item_id bigint, share double, changed int")
        found = rows if found is None else found.union(rows)
    return found


def remove_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that contain a benchmark item."""
    return without(documents, leaked(documents, benchmark))


class Template(NamedTuple):
    """A text as template tokens, each of which stands for one or more words."""

    #: Ids of the template tokens.
    ids: np.ndarray
    #: Ids of the words themselves.
    exact: np.ndarray
    #: The first word of each template token, and the number of words.
    bounds: np.ndarray
    words: list[str]

    def value(self, at: int) -> str:
        """What the template token at this place stands for."""
        return " ".join(self.words[self.bounds[at] : self.bounds[at + 1]]).lower()


def word_ids(texts: list[str]) -> dict[str, int]:
    """Ids of all lower-case words in the texts, and of number words and units."""
    words = {token.lower() for text in texts for token in TOKEN.findall(text)} - BREAKS
    return {word: i for i, word in enumerate([*NUMBER_WORDS, *UNITS, *sorted(words.difference(NUMBER_WORDS, UNITS))], NAME + 1)}


def template(text: str, literals: dict[str, int]) -> Template:
    """The template of a text.

    `literals` gives the ids of lower-case words; unknown words are 0. Most tokens are lower-case words
    and take one lookup; only the others are looked at one by one.
    """
    tokens = TOKEN.findall(text)
    exact = np.fromiter(map(literals.get, tokens, repeat(0)), np.int64, len(tokens))
    ends = np.fromiter(map(BREAKS.__contains__, tokens), bool, len(tokens))
    lower = np.fromiter(map(str.islower, tokens), bool, len(tokens))
    digits, names = np.zeros(len(tokens), bool), np.zeros(len(tokens), bool)
    for i in np.flatnonzero(~(lower | ends)).tolist():
        token = tokens[i]
        if token[0].isdigit():
            digits[i] = True
            continue
        exact[i] = literals.get(token.lower(), 0)
        names[i] = i and not ends[i - 1] and token[0] != token[0].lower() and token[1:] == token[1:].lower()
    ids = exact.copy()
    ids[names] = NAME
    spelt = (exact > NAME) & (exact <= LAST_NUMBER_WORD)
    ids[spelt | digits] = NUMBER
    units = 1 + np.flatnonzero(ids[:-1] == NUMBER)
    ids[units[(exact[units] > LAST_NUMBER_WORD) & (exact[units] <= LAST_UNIT)]] = UNIT
    # A name or a spelt number goes on where the word before is one too.
    begins = ~ends
    begins[1:] &= (ids[1:] != ids[:-1]) | ((ids[1:] != NAME) & ~(spelt[1:] & spelt[:-1]))
    bounds = np.append((np.cumsum(~ends) - 1)[begins], len(tokens) - np.count_nonzero(ends))
    return Template(ids[begins], exact[~ends], bounds, [token for token in tokens if token not in BREAKS] if ends.any() else tokens)


def _windows(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` token ids; 0 where a run holds an unknown token or mostly placeholders."""
    if len(ids) < size:
        return np.zeros(0, np.uint64)
    hashes, known, words = np.zeros(len(ids) - size + 1, np.uint64), True, 0
    for i in range(size):
        part = ids[i : i + len(hashes)]
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + part.view(np.uint64)
        known, words = known & (part > 0), words + (part > NAME)
    return np.where(known & (2 * words >= size), hashes | np.uint64(1), np.uint64(0))


def _conflicting(slots: set[tuple[str, str]]) -> set[tuple[str, str]]:
    """Replaced values that no single question explains.

    These are replacements of a value that has others too, and all of them if they leave less than half
    as many values as there were. Two values may well become the same one.
    """
    new = defaultdict(set)
    for old, now in slots:
        new[old].add(now)
    changed = {(old, now) for old, now in slots if old != now}
    if 2 * len({now for _, now in changed}) < len({old for old, _ in changed}):
        return changed
    return {(old, now) for old, now in changed if len(new[old]) > 1}


def _matcher(items: list[tuple[int, str]], window: int, least_share: float) -> Callable[[int, str], Iterator[tuple]]:
    """Looks a document up in the items' windows."""
    literals = word_ids([text for _, text in items])
    made = [template(text, literals) for _, text in items]
    places: dict[tuple[int, bool], dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
    for at, item in enumerate(made):
        if not len(item.ids):
            continue
        size, length = min(window, len(item.ids)), min(window, len(item.exact))
        keys = _windows(item.ids, size)
        for start in np.flatnonzero(keys).tolist():
            places[size, False][int(keys[start])].append((at, start))
        # Words where no template window starts are looked up as they are, and so are short items, whose
        # first word may look like a name where it follows other words.
        alone = np.repeat(np.append(keys == 0, np.full(size - 1, keys[-1] == 0)), np.diff(item.bounds)) | (length == len(item.exact))
        own = _windows(item.exact, length)
        for start in np.flatnonzero(alone[: len(own)]).tolist():
            places[length, True][int(own[start])].append((at, start))
    places = {kind: dict(found) for kind, found in places.items()}
    keys = {kind: np.array(sorted(found), np.uint64) for kind, found in places.items()}

    def match(doc: int, text: str) -> Iterator[tuple]:
        read = template(text, literals)
        runs: dict[tuple[int, int, bool, int], set[int]] = defaultdict(set)
        for (size, literal), wanted in keys.items():
            hashes = _windows(read.exact if literal else read.ids, size)
            for start in np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes).tolist():
                for at, begin in places[size, literal][int(hashes[start])]:
                    runs[at, size, literal, start - begin].add(begin)
        covered: dict[int, set[int]] = defaultdict(set)
        changed: dict[int, int] = defaultdict(int)
        for (at, size, literal, shift), begins in runs.items():
            item = made[at]
            positions = {i for begin in begins for i in range(begin, begin + size)}
            if literal:
                covered[at] |= positions
                continue
            slots = {i: (item.value(i), read.value(i + shift)) for i in positions if item.ids[i] <= NAME}
            if wrong := _conflicting({*slots.values()}):
                positions = {i for begin in begins if not any(slots.get(i) in wrong for i in range(begin, begin + size)) for i in range(begin, begin + size)}
            covered[at].update(word for i in positions for word in range(item.bounds[i], item.bounds[i + 1]))
            changed[at] = max(changed[at], len({slots[i] for i in positions if i in slots and slots[i][0] != slots[i][1]}))
        for at, words in covered.items():
            if words and len(words) >= least_share * len(made[at].exact):
                yield doc, items[at][0], len(words) / len(made[at].exact), changed[at]

    return match
