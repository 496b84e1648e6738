"""Token counts of whole texts as a tokenizer gives them, without encoding every word.

Many words are a single token. Which ones is proved once: each string of the vocabulary is encoded alone,
and those that come back as one token form a set no larger than the vocabulary. Pieces of text found in
the set count as one; only the others are merged. Equal words of a text are looked at once.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpiflow.llm.text import map_parts, utf8

#: Words whose counts a task remembers; beyond that it starts anew.
REMEMBERED = 500_000
#: Longer words are counted each time.
LONGEST = 64


def count(documents: DataFrame, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of `documents`.

    `tokenizer` is a JSON file of the tokenizers library, by default word_bpe_49k.json in the folder that
    TOKENIZER_DIR names. Begin and end tokens aren't added; special strings inside a text count as the
    library takes them. NULL and empty texts have no tokens. Rows that repeat a doc_id each get
    a row. Other columns are ignored.
    """
    settings = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")
    counted = map_parts(documents.select("doc_id", utf8()), _counter(settings, whole_tokens(Tokenizer.from_str(settings))), "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The strings of the vocabulary that encode alone as one token, as the pieces of a text are spelled."""
    # Word ends are marked in the vocabulary, but not in the pieces.
    mark = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    strings = (name.removesuffix(mark) for name in tokenizer.get_vocab(with_added_tokens=False) if name.endswith(mark))
    return frozenset(name for name in strings if name and len(tokenizer.model.tokenize(name)) == 1)


def pieces(tokenizer: Tokenizer, text: str) -> list[str]:
    """The pieces that the tokenizer cuts a text into before it merges within each."""
    if tokenizer.normalizer:
        text = tokenizer.normalizer.normalize_str(text)
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]


def _counter(settings: str, whole: frozenset[str]) -> Callable[[list[tuple]], Iterator[tuple]]:
    loaded: list[Tokenizer] = []
    known: dict[bytes, int] = {}

    def tokens(tokenizer: Tokenizer, special: list[str], text: str) -> int:
        if any(name in text for name in special):
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(1 if piece in whole else len(tokenizer.model.tokenize(piece)) for piece in pieces(tokenizer, text))

    def many(rows: list[tuple]) -> Iterator[tuple]:
        if not loaded:
            loaded.append(Tokenizer.from_str(settings))
            loaded[0].no_truncation()
            loaded[0].no_padding()
        tokenizer = loaded[0]
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        # Where white space only separates pieces, each word can be counted on its own.
        apart = pieces(tokenizer, "a \n b") == [*pieces(tokenizer, "a"), *pieces(tokenizer, "b")] and not any(set(name) & set(" \t\n\v\f\r") for name in special)
        for doc, text in rows:
            total = 0
            for word, times in Counter(text.split() if apart else [text]).items():
                if (size := known.get(word)) is None:
                    size = tokens(tokenizer, special, word.decode())
                    if len(word) <= LONGEST:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[word] = size
                total += size * times
            yield doc, len(text), total

    return many
