"""How the vocabulary of each source differs from the other sources and from its whole language.

Words are not cut out of the texts. Each slice of an Arrow text buffer gets an array of pointers to the
starts of its words, sorted by the eight bytes they point to, then ties by the next eight, and so on.
Equal neighbours are one term: the run tells how often each source uses it and in how many documents.
Spark adds the slices up.

Words of rare use differ in every source, so each count is compared as a share with one added to every
count. A source that lacks a term has the same share for it as for all other terms it lacks. So sources
are compared term by term only where both hold the term; the rest follows from how often each count occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiflow.llm.text import plain, utf8
from kpiflow.operators.joins import small_dimension

#: Bytes of text whose pointers are sorted together (one document at least).
SLICE_BYTES = 8_000_000
#: Shares are counted in parts of this whole.
WHOLE = 1_000_000_000
#: Letters in lower case, 0 for every byte that belongs to no term.
_LETTERS = np.array([x + 32 if 65 <= x <= 90 else x if x > 127 or 97 <= x <= 122 else 0 for x in range(256)], np.uint8)


def audit(documents: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): where each source of a language stands out.

    Rows of part `pair` compare a source with every other source (item) of its language, rows of part
    `term` name the terms it uses more than its language does, the `top_terms` most telling ones. Terms are
    those of `least_documents` documents of the language. `value` is the squared difference of shares in
    billionths over the expected share, rounded down for each term. NULL text, lang and source count as ''. Every
    row is a document. Other columns are ignored.
    """
    terms = kept_terms(documents, least_documents).checkpoint()
    used = terms.groupBy("lang", "source").agg(F.sum("uses").alias("total"), F.count("*").alias("held"))
    whole = terms.groupBy("lang").agg(F.sum("uses").alias("lang_total"), F.count_if("first").alias("kept"))
    groups = documents.select(plain("lang").alias("lang"), plain("source").alias("source")).distinct().join(used, ["lang", "source"], "left").join(whole, "lang", "left")
    groups = groups.na.fill(0).withColumn("id", F.monotonically_increasing_id()).withColumn("absent", _share(F.lit(0), "total")).checkpoint()
    shares = terms.join(small_dimension(groups), ["lang", "source"]).withColumn("share", _share(F.col("uses"), "total"))
    return _telling(shares, top_terms).union(_pairs(shares, groups))


def kept_terms(documents: DataFrame, least_documents: int) -> DataFrame:
    """(lang, source, term, uses, lang_uses, first) of terms in enough documents; `first` marks one row per term."""
    found = documents.select(plain("lang"), plain("source"), utf8()).mapInArrow(_count_slices, "lang string, source string, term string, uses bigint, documents bigint")
    found = found.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    found = found.withColumns({"spread": F.sum("documents").over(term), "lang_uses": F.sum("uses").over(term), "first": F.min("source").over(term) == F.col("source")})
    return found.where(F.col("spread") >= least_documents).drop("documents", "spread")


def _share(uses: Column, total: str) -> Column:
    """The smoothed share, at least 1; exact also where a product exceeds a long."""
    whole = F.greatest(F.col(total) + F.col("kept"), F.lit(1)).cast("decimal(19,0)")
    return 1 + F.call_function("div", F.lit(WHOLE).cast("decimal(10,0)") * (uses + 1).cast("decimal(19,0)"), whole)


def _gap(share: Column, expected: Column) -> Column:
    return F.call_function("div", (share - expected) * (share - expected), expected)


def _telling(shares: DataFrame, top_terms: int) -> DataFrame:
    """The terms with the largest value per source."""
    usual = shares.withColumn("usual", _share(F.col("lang_uses"), "lang_total")).where("share > usual")
    valued = usual.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("share"), F.col("usual")).alias("value"))
    return _ranked(valued).where(F.col("rank") <= top_terms)


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Every source against each other one of its language."""
    by_term = shares.select("lang", "term", "id", "share", "absent").repartition("lang", "term").sortWithinPartitions("lang", "term")
    both = by_term.mapInArrow(_compare_holders, "id bigint, other_id bigint, value bigint")
    others = groups.select("lang", F.col("source").alias("item"), *(F.col(name).alias(f"other_{name}") for name in ("id", "absent", "held")))
    # A term that only one of two sources holds meets the other's share of absent terms.
    counted = shares.groupBy("lang", "id", "share").agg(F.count("*").alias("terms")).join(others, "lang").where("id != other_id")
    single = counted.groupBy("id", "other_id").agg(
        F.sum(F.col("terms") * _gap(F.col("share"), F.col("other_absent"))).alias("own"),
        F.sum(F.col("terms") * _gap(F.col("other_absent"), F.col("share"))).alias("missed"))
    values = both.union(single.select("id", "other_id", "own")).union(single.select("other_id", "id", "missed"))
    values = values.groupBy("id", "other_id").agg(F.sum("value").alias("value"))
    neither = (F.col("kept") - F.col("held") - F.col("other_held")) * _gap(F.col("absent"), F.col("other_absent"))
    pairs = groups.join(others, "lang").where("id != other_id").join(values, ["id", "other_id"], "left")
    return _ranked(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", (neither + F.coalesce("value", F.lit(0))).alias("value")))


def _ranked(valued: DataFrame) -> DataFrame:
    return valued.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def _count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses and documents of each term, per slice, language and source."""
    for batch in batches:
        edges, start = _edges(batch.column(2)), 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(edges, edges[start] + SLICE_BYTES, "right")) - 1)
            yield _count_terms(batch.slice(start, end - start))
            start = end


def _edges(texts: pa.Array) -> np.ndarray:
    """Where each text begins in the buffer, and the end of the last."""
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1].astype(np.int64)


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    edges = _edges(batch.column(2))
    letters = _LETTERS[np.frombuffer(batch.column(2).buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]]
    pointers, lengths = words(letters, edges - edges[0])
    letters = np.concatenate([letters, np.zeros(8, np.uint8)])
    order, new = sorted_words(letters, pointers, lengths)

    # Documents are numbered by language and source, so that equal words lie together for each of these.
    names = [column.dictionary_encode() for column in batch.columns[:2]]
    groups = names[0].indices.to_numpy().astype(np.int64) * len(names[1].dictionary) + names[1].indices.to_numpy()
    by_group = np.argsort(groups, kind="stable")
    number = np.argsort(by_group)
    document = number[np.searchsorted(edges - edges[0], pointers[order], "right") - 1]
    held, uses = np.unique((np.cumsum(new) - 1) * batch.num_rows + document, return_counts=True)
    word, row = held // batch.num_rows, by_group[held % batch.num_rows]
    first = np.flatnonzero(_changes(word) | _changes(groups[row]))
    at = order[np.flatnonzero(new)[word[first]]]
    columns = [*(column.take(pa.array(row[first])) for column in batch.columns[:2]), _strings(letters, pointers[at], lengths[at])]
    counts = [np.add.reduceat(uses, first) if len(first) else uses, np.diff(np.append(first, len(held)))]
    return pa.RecordBatch.from_arrays([*columns, *map(pa.array, counts)], ["lang", "source", "term", "uses", "documents"])


def words(letters: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each word; words end at zeros and where a document does."""
    inside = np.concatenate([[False], letters > 0, [False]])
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = edges[inside[edges] & inside[edges + 1]]
    starts[cuts], ends[cuts] = True, True
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) - starts


def sorted_words(letters: np.ndarray, pointers: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of words by their letters, and where in it a new word begins.

    A multikey sort: eight letters order all words, the next eight only those that are still tied.
    `letters` ends with eight zeros.
    """
    eights = np.ndarray(len(letters) - 7, ">u8", letters, strides=(1,))

    def key(rows: np.ndarray, depth: int) -> np.ndarray:
        past = 8 * (8 - np.minimum(lengths[rows] - depth, 8)).clip(0, 7).astype(np.uint64)
        letters_there = eights[np.minimum(pointers[rows] + depth, len(eights) - 1)].astype(np.uint64)
        return np.where(lengths[rows] > depth, letters_there >> past << past, np.uint64(0))

    first = key(np.arange(len(pointers)), 0)
    order = np.argsort(first)
    new, depth = _changes(first[order]), 8
    while len(longer := np.flatnonzero(lengths[order] > depth)):
        group = np.cumsum(new) - 1
        tied = np.zeros(len(order), bool)
        tied[group[longer]] = True
        tied = np.flatnonzero(tied[group])
        rows, group = order[tied], group[tied]
        letters_there = key(rows, depth)
        place = np.lexsort((letters_there, group))
        order[tied] = rows[place]
        new[tied] |= _changes(letters_there[place])
        depth += 8
    return order, new


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def _strings(letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(lengths)])
    data = letters[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
    return pa.StringArray.from_buffers(len(lengths), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def _compare_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Value of each two sources that hold a term, less what either's absence would count, summed up over sorted rows."""
    rest = None
    for batch in batches:
        rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        new = np.flatnonzero(_new_terms(rest))
        if len(new) > 1:
            yield _compare_terms(rest.slice(0, new[-1]))
            rest = rest.slice(new[-1])
    if rest is not None and len(rest):
        yield _compare_terms(rest)


def _new_terms(rows: pa.Table) -> np.ndarray:
    lang, term = (pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy() for name in ("lang", "term"))
    return np.concatenate([[True], lang | term])


def _compare_terms(rows: pa.Table) -> pa.RecordBatch:
    """Each row meets the next one of its term, then the one after it, and so on."""
    term = np.cumsum(_new_terms(rows))
    sources, source = np.unique(rows["id"].to_numpy(), return_inverse=True)
    share, absent = rows["share"].to_numpy(), rows["absent"].to_numpy()
    pairs, values, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    while len(a := np.flatnonzero(term[step:] == term[:-step])):
        for one, other in ((a, a + step), (a + step, a)):
            value = _gaps(share[one], share[other]) - _gaps(share[one], absent[other]) - _gaps(absent[one], share[other]) + _gaps(absent[one], absent[other])
            pairs, where = np.unique(np.concatenate([pairs, source[one] * len(sources) + source[other]]), return_inverse=True)
            value = np.concatenate([values, value])
            values = np.zeros(len(pairs), np.int64)
            np.add.at(values, where, value)
        step += 1
    return pa.RecordBatch.from_arrays([pa.array(sources[pairs // len(sources)]), pa.array(sources[pairs % len(sources)]), pa.array(values)], ["id", "other_id", "value"])


def _gaps(share: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return (share - expected) ** 2 // expected
