"""Quality rules whose thresholds adapt to each language and source.

Every document is measured over its whole text. Mergeable quantile sketches per language and source
give the usual range of each measure there, and a document far beyond it is rejected. Sources with
few documents take the merged sketches of their language.
"""

from __future__ import annotations

from itertools import islice
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiflow.llm.text import map_rows, utf8, without

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
CAPITALS = bytes(range(65, 91))
CONTINUATION = bytes(range(0x80, 0xC0))
WINDOW = 8

#: Measures held against adaptive limits, with the least width of their usual range.
MEASURES = {
    "word_length": ("word_chars / n_words", 0.5),
    "symbols_per_word": ("n_symbols / n_words", 0.05),
    "capital_share": ("n_capitals / word_chars", 0.02),
    "repeated_share": ("n_repeat_words / n_words", 0.09),
    "echoed_share": ("n_echoed / n_words", 0.02),
}
COUNTS = "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_capitals bigint"


def judge(documents: DataFrame, width: float = 3.0, least_rows: int = 100, sketch_k: int = 400) -> DataFrame:
    """(doc_id, counts, base_failed, kept) for each row of `documents`.

    A document fails outright with under 20 words, or with over 30% of its words in repeated
    eight-word windows. Others are rejected when a measure exceeds the upper quartile of its language
    and source by more than `width` times the distance from median to upper quartile (or that
    measure's least width). NULL and empty texts have no words and fail. NULL is a language and
    a source like any other. Other columns are ignored.
    """
    keyed = measure(documents).checkpoint()  # a few numbers per document, read for the limits and for the verdicts
    for name, (value, _) in MEASURES.items():
        keyed = keyed.withColumn(name, F.when(F.col("n_words") > 0, F.expr(value)))
    limits = _limits(keyed, width, least_rows, sketch_k)
    joined = keyed.alias("d").join(limits.alias("l"), F.col("d.lang").eqNullSafe(F.col("l.lang")) & F.col("d.source").eqNullSafe(F.col("l.source")), "left")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    usual = F.lit(True)
    for name in MEASURES:
        usual &= F.coalesce(F.col(name) <= F.col(f"{name}_limit"), F.lit(True))
    counts = [field.split()[0] for field in COUNTS.split(", ")]
    return joined.select(*counts, failed.alias("base_failed"), (~failed & usual).alias("kept"))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass; rows that repeat a doc_id go if any of them is rejected."""
    return without(documents, judge(documents).where("not kept"))


def measure(documents: DataFrame) -> DataFrame:
    """(lang, source, counts) of every whole text."""
    rows = documents.select("doc_id", "lang", "source", utf8())
    return map_rows(rows, lambda doc, lang, source, text: [(doc, *counts(text), lang, source)], f"{COUNTS}, n_echoed bigint, lang string, source string")


def counts(text: bytes) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, words in repeated windows, capitals, words equal to the one before."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, BLANKS + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(text) - len(text.translate(None, CAPITALS)),
        sum(map(eq, words, islice(words, 1, None))),
    )


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in an eight-word window found at least twice."""
    if len(words) <= WINDOW:
        return 0
    windows = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for step, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        windows = windows[:-step] * np.uint64(factor) + windows[step:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice).astype(np.int64)
    edges = np.concatenate([starts, np.zeros(WINDOW, np.int64)])
    edges[WINDOW:] -= starts
    return int((np.cumsum(edges) > 0).sum())


def _limits(keyed: DataFrame, width: float, least_rows: int, sketch_k: int) -> DataFrame:
    """(lang, source, one limit per measure)."""
    own = keyed.groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(name, sketch_k).alias(name) for name in MEASURES))
    merged = own.groupBy("lang").agg(*(F.kll_merge_agg_double(name, sketch_k).alias(f"{name}_lang") for name in MEASURES)).withColumnRenamed("lang", "of_lang")

    def limit(name: str) -> Column:
        sketch = F.when(F.kll_sketch_get_n_double(name) >= least_rows, F.col(name)).otherwise(F.col(f"{name}_lang"))
        sketch = F.when(F.kll_sketch_get_n_double(sketch) > 0, sketch)
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.5, 0.75))
        return (upper + width * F.greatest(upper - middle, F.lit(MEASURES[name][1]))).alias(f"{name}_limit")

    return own.join(merged, F.col("lang").eqNullSafe(F.col("of_lang"))).select("lang", "source", *map(limit, MEASURES))
