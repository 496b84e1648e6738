"""Removal of repeated bytes, near-duplicates and shared lines against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from kpiflow.llm import components, line_dedup, simhash, suffix_dedup


def left_after_removal(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Bytes, removed bytes, removed spans and remaining bytes per document, window by window."""
    first: dict[bytes, int] = {}
    expected = {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, window in enumerate(windows):
            if window in first:
                gone[i : i + 50] = True
        for window in windows:
            first.setdefault(window, doc)
        expected[doc] = len(data), int(gone.sum()), len(re.findall("1+", "".join(map(str, gone.astype(int))))), bytes(np.frombuffer(data, np.uint8)[~gone])
    return expected


def test_repeated_bytes_equal_brute_force(odd_documents, texts):
    expected = left_after_removal(texts)
    for bucket_bytes in (16_000_000, 20_000):
        rows = suffix_dedup.remove_repeats(odd_documents, bucket_bytes).collect()
        assert len(rows) == len(texts) + 1
        assert {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in rows} == expected


def test_a_passage_with_other_neighbours_each_time_is_cut_over_many_buckets(spark):
    rng = random.Random(4)
    passage = "".join(rng.choice("abcdefgh ") for _ in range(130))
    texts = {doc: "".join(rng.choice("xyz") for _ in range(60)) + passage[doc % 7 :] + "".join(rng.choice("uvw") for _ in range(60)) for doc in range(300)}
    rows = suffix_dedup.remove_repeats(spark.createDataFrame([*texts.items()], "doc_id bigint, text string"), 2_000).collect()
    assert {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) for row in rows} == left_after_removal(texts)


def test_near_duplicates_equal_brute_force(odd_documents, texts):
    def fingerprint(text: str) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(x.encode(), seed=42) for x in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))

    prints = {doc: fingerprint(text or "") for doc, text in texts.items()}
    groups = {doc: doc for doc in prints}
    for _ in prints:
        groups = {a: min(groups[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2) for a in prints}
    rows = simhash.near_duplicates(odd_documents).collect()
    assert len(rows) == len(texts) + 1
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in rows} == {doc: (f"{prints[doc]:016x}", groups[doc]) for doc in prints}
    kept = simhash.keep_first(odd_documents)
    assert kept.columns == odd_documents.columns and {row.doc_id for row in kept.collect()} == {*groups.values()}


def test_links_of_sparse_and_crowded_blocks_equal_brute_force(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(30)]
    prints = sorted({centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for centre in centres for _ in range(40)})
    groups = {x: x for x in prints}
    near = {a: [b for b in prints if (a ^ b).bit_count() <= 2] for a in prints}
    while (found := {a: min(groups[b] for b in near[a]) for a in prints}) != groups:
        groups = found
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in prints]
    expected = sorted(sum(root == x for root in groups.values()) for x in {*groups.values()})
    for crowded in (16_384, 10):
        roots = components.connected(simhash.links(spark.createDataFrame(signed, "fingerprint bigint"), 2, crowded))
        sizes = [row["count"] + 1 for row in roots.groupBy("root").count().collect()]
        assert sorted(sizes + [1] * (len(prints) - sum(sizes))) == expected


def test_index_prunes_to_exactly_the_near_pairs():
    rng = np.random.default_rng(3)
    prints = np.sort(rng.integers(0, 1 << 12, 700).astype(np.uint64))
    groups = (prints >> np.uint64(9)).astype(np.int64)
    found = {pair for a, b in simhash.near_pairs(prints, groups, 2) for pair in zip(a.tolist(), b.tolist())}
    assert found == {(a, b) for a in range(700) for b in range(a + 1, 700) if groups[a] == groups[b] and int(prints[a] ^ prints[b]).bit_count() <= 2}


def test_components_join_a_long_chain(spark):
    chain = spark.range(0, 60).selectExpr("id AS a", "id + 1 AS b")
    assert {row.root for row in components.connected(chain).collect()} == {0}


def test_later_document_loses_the_aligned_block(spark):
    block = "\n".join(f"line {i} of the block that both documents hold" for i in range(5))
    rows = [(1, f"first text\n{block}\nits end"), (2, f"another one\n{block}\n\nother end"), (3, "first text"), (4, None), (5, "")]
    found = {row.doc_id: (row.text, row.lines_removed) for row in line_dedup.remove_shared_blocks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("another one\n\nother end", 5), 3: ("first text", 0), 4: (None, 0), 5: ("", 0)}


def test_lone_lines_that_many_documents_share_stay(spark):
    rows = [(i, f"document number {i}\nAll rights reserved by the owner of this very text") for i in range(9)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert line_dedup.remove_shared_blocks(documents, rare=5).where("lines_removed > 0").count() == 0
    assert line_dedup.remove_shared_blocks(documents, rare=9).where("lines_removed > 0").count() == 8


def test_passages_go_however_many_documents_hold_them(spark):
    passage = " ".join(f"word{i}" for i in range(200))
    rows = [(i, f"document number {i}\n{passage}" if i % 2 else passage) for i in range(120)]
    found = line_dedup.remove_shared_blocks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {row.doc_id for row in found if row.lines_removed == 1} == {*range(1, 120)}


def test_a_common_line_does_not_split_a_block(spark):
    block = ["three words here", "a common line", "another three words"]
    rows = [(0, "a common line\nfirst"), (1, "\n".join(["second", *block])), (2, "\n".join([*block, "third"]))]
    found = {row.doc_id: row.text for row in line_dedup.remove_shared_blocks(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {0: rows[0][1], 1: rows[1][1], 2: "third"}


def test_alignment_keeps_the_longest_common_order():
    lines = [[i, j, i, 5, True] for i, j in enumerate([7, 0, 1, 5, 2, 3])]
    assert [line[1] for line in line_dedup.longest_common_order(lines)] == [0, 1, 2, 3]


def test_line_dedup_takes_odd_documents(odd_documents, texts):
    found = line_dedup.deduplicate(odd_documents)
    assert found.columns == odd_documents.columns
    assert {(row.lines, row.of_doc, row.lines_removed, row["a.b"]) for row in found.collect()} == {("l", 4, 5, 11)}
    cut = line_dedup.remove_shared_blocks(odd_documents.drop("n_chars"))
    assert {*cut.columns} == {*odd_documents.columns} - {"n_chars"} and cut.where("doc_id = 2 AND lines_removed > 5").count() == 1
    assert line_dedup.deduplicate(odd_documents.drop("n_chars")).count() == found.count()
    kept = {row.doc_id: row.text for row in found.collect()}
    assert 2 not in kept and kept[1] == texts[1] and kept[5] is None and kept[6] == ""


def test_empty_tables_give_empty_results(no_documents):
    assert suffix_dedup.remove_repeats(no_documents).count() == 0
    assert simhash.near_duplicates(no_documents).count() == 0
    assert line_dedup.deduplicate(no_documents).count() == 0
