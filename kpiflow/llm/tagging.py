"""Spans in texts: exact patterns first, then those that a conditional random field adds."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain as chained

from pyspark.sql import DataFrame

from kpiflow.llm import crf
from kpiflow.llm.text import map_parts, plain

Span = tuple[str, int, int]
#: Marks around a word that don't belong to a span.
OPENING, CLOSING = "\"'`<[{(,;:", "\"'`>]}),;:.!?"
#: The words that get a tag: all of them.
WORDS = re.compile(r"\S+")


def scan(documents: DataFrame, patterns: Callable[[str], list[Span]], words: re.Pattern, features: Callable, field: crf.Field, counted: tuple[str, ...], more_kinds: tuple[str, ...] = (), valid: Callable[[str, str], bool] = lambda kind, found: True) -> DataFrame:
    """(doc_id, one count per kind in `counted`, base_sha256, spans) of every whole text.

    The field tags each word that `words` finds. Added spans never overlap those of the patterns, and
    `valid` decides on each by its kind and text.
    """

    def place(span: Span) -> tuple[int, int]:
        return span[1], (counted + more_kinds).index(span[0])

    def many(rows: list[tuple]) -> Iterator[tuple]:
        chains = [(i, chain) for i, (_, text) in enumerate(rows) for chain in word_chains(text, words)]
        tags = field.decode([features(rows[i][1], chain) for i, chain in chains])
        added: list[list[Span]] = [[] for _ in rows]
        for (i, chain), path in zip(chains, tags):
            added[i] += (span for span in tagged_spans(rows[i][1], chain, path) if valid(span[0], rows[i][1][span[1] : span[2]]))
        for (doc, text), more in zip(rows, added):
            base = sorted(patterns(text), key=place)
            counts = (sum(kind == span[0] for span in base) for kind in counted)
            yield doc, *counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(sorted(base + apart(more, base), key=place))

    counts = ", ".join(f"n_{kind} bigint" for kind in counted)
    return map_parts(documents.select("doc_id", plain()), many, f"doc_id bigint, {counts}, base_sha256 string, spans string")


def joined(spans: Iterable[Span]) -> str:
    """kind:start:end of each span, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def word_chains(text: str, words: re.Pattern) -> list[list[tuple[int, int]]]:
    """Start and end of all words of the text, as one chain; none for a text without words."""
    chain = [match.span() for match in words.finditer(text)]
    return [chain] if chain else []


def tagged_spans(text: str, chain: list[tuple[int, int]], path: list[str]) -> Iterator[Span]:
    """Spans of tags like B-kind, I-kind and O, without the marks around them."""
    open_span = None
    for (start, end), tag in chained(zip(chain, path), [((0, 0), "O")]):
        if tag == "O" and not open_span:
            continue
        if open_span and tag != f"I-{open_span[0]}":
            kind, first, last = open_span
            inside = text[first:last]
            first += len(inside) - len(inside.lstrip(OPENING.replace("(", "") if ")" in inside[1:] else OPENING))
            last -= len(inside) - len(inside.rstrip(CLOSING))
            if first < last:
                yield kind, first, last
            open_span = None
        if tag != "O":
            open_span = (tag[2:], open_span[1] if open_span else start, end)


def apart(spans: list[Span], base: list[Span]) -> list[Span]:
    """The spans that overlap none of `base`."""
    edges = sorted((start, end) for _, start, end in base)
    kept, i = [], 0
    for span in sorted(spans, key=lambda span: span[1]):
        while i < len(edges) and edges[i][1] <= span[1]:
            i += 1
        if not any(start < span[2] and end > span[1] for start, end in edges[i : i + 4]):
            kept.append(span)
    return kept


def learn(examples: Iterable[tuple[str, list[Span]]], words: re.Pattern, features: Callable) -> crf.Field:
    """A field trained on texts with their spans."""
    chains, tagged = [], []
    for text, spans in examples:
        for chain in word_chains(text, words):
            tags = []
            for start, end in chain:
                kind, first = next(((kind, first) for kind, first, last in spans if first < end and last > start), (None, 0))
                tags.append(f"{'B' if first >= start else 'I'}-{kind}" if kind else "O")
            chains.append(features(text, chain))
            tagged.append(tags)
    return crf.fit(chains, tagged)


def marked(text: str) -> tuple[str, list[Span]]:
    """Text and spans of an example written like `call <phone:555 0100> now`."""
    plain_text, spans = "", []
    for i, part in enumerate(re.split(r"<(\w+:[^<>]+)>", text)):
        if i % 2:
            kind, _, part = part.partition(":")
            spans.append((kind, len(plain_text), len(plain_text) + len(part)))
        plain_text += part
    return plain_text, spans


def shape(word: str) -> str:
    """The word with letters as one `a` or `A` per run and each digit as 9 (at most six in a run)."""
    word = re.sub(r"[^\W\d_A-Z]+", "a", word)
    return re.sub(r"9{6,}", "9" * 6, re.sub(r"\d", "9", re.sub(r"[A-Z]+", "A", word)))[:24]
