"""Quality rules, decontamination, toxicity and mixing."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from kpiflow.llm import decontamination, mixing, quality, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_counts_equal_brute_force(odd_documents, texts):
    for row in quality.judge(odd_documents).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len({*lines}), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (row.base_failed and row.kept)


def test_limits_follow_each_source(spark):
    rng = random.Random(4)

    def text(marks: int) -> str:
        return " ".join("word" + str(rng.random())[2:6] + "|" * (rng.random() * 100 < marks) for _ in range(100))

    rows = [(i, text(2), "en", "prose") for i in range(150)] + [(200 + i, text(60), "en", "tables") for i in range(150)] + [(999, text(60), "en", "prose")]
    kept = {row.doc_id for row in quality.keep_good(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert 999 not in kept and len(kept) == 300


def test_words_repeated_in_place_and_unusual_repetition_are_rejected(spark):
    rng = random.Random(8)

    def text(count: int) -> list[str]:
        return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(count)]

    # Made-up junk: every word three times in a row, and 28 of 100 words in a passage that comes twice.
    echoed, passage = [word for word in text(40) for _ in range(3)], text(14)
    rows = [(i, " ".join(text(100)), "en", "prose") for i in range(150)]
    rows += [(900, " ".join(echoed), "en", "prose"), (901, " ".join([*passage, *text(40), *passage, *text(32)]), "en", "prose")]
    found = quality.judge(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()
    assert {row.doc_id for row in found if not row.kept} == {900, 901} and not any(row.base_failed for row in found)


def test_benchmark_items_are_found_also_with_other_values(spark):
    item = "A train leaves the station at 9 and travels 120 km to reach Oslo before another train that left at 7 arrives there"
    changed = item.replace("9", "10").replace("120", "300").replace("Oslo", "Rome").replace(" 7", " 8")
    mixed = item.replace("at 9", "at 5").replace("120", "5").replace("at 7", "at 5")
    rows = [(1, f"some words first. {item}. and then more"), (2, f"Before. {changed}"), (3, mixed), (4, "a train leaves the station and nobody knows where it goes to"), (5, None), (6, "")]
    documents, benchmark = spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id bigint, text string")
    assert {(row.doc_id, row.item_id, row.changed) for row in decontamination.leaked(documents, benchmark).collect()} == {(1, 7, 0), (2, 7, 4)}
    assert {row.doc_id for row in decontamination.remove_leaked(documents, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.leaked(documents, benchmark.where("item_id > 8")).count() == 0


def test_exact_copies_of_numeric_items_are_found(spark):
    items = [(1, "What is 12 + 7 + 9 + 3?"), (2, "Add 4 km, 18 km, 25 km, 7 km, 31 km and 90 km")]
    rows = [(1, "Asked was What is 12 + 7 + 9 + 3? It is 31"), (2, f"first. {items[1][1]}. then"), (3, "What is 13 + 8 + 2 + 1?")]
    found = decontamination.leaked(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(row.doc_id, row.item_id, row.share) for row in found.collect()} == {(1, 1, 1.0), (2, 2, 1.0)}


def test_values_may_coincide_and_a_conflict_costs_only_its_windows(spark):
    items = [(1, "Anna has 3 apples and 4 pears in a basket, how many pieces of fruit does she have"),
             (2, "On his way to Oslo the baker counts every red house that he can see from the train and then writes home from Oslo that evening")]
    rows = [(1, items[0][1].replace("3", "5").replace("4", "5")), (2, items[1][1].replace("from Oslo", "from Rome"))]
    found = decontamination.leaked(spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    found = {(row.doc_id, row.item_id): (row.share, row.changed) for row in found.collect()}
    assert found.keys() == {(1, 1), (2, 2)} and found[1, 1] == (1.0, 2) and 0.5 < found[2, 2][0] < 1 and found[2, 2][1] == 0


def test_spelt_numbers_and_names_of_several_words_are_replaced_as_one():
    items = [(1, "A farmer sells three apples in the morning and four more after lunch, how many apples did he sell"),
             (2, "Every day the old baker Jean Claude Martin brings fresh bread to the school and walks home along the river"),
             (3, "Where does Alice live")]
    match = decontamination._matcher(items, 8, 0.5)
    asked = items[0][1].replace("three", "seven").replace("four", "nine")
    assert [*match(1, asked)] == [(1, 1, 1.0, 2)]
    assert [*match(2, asked.replace("seven", "twenty-one").replace("nine", "12"))] == [(2, 1, 1.0, 2)]
    assert [*match(3, items[1][1].replace("Jean Claude Martin", "Olga"))] == [(3, 2, 1.0, 1)]
    assert [*match(4, "The next Question Where does Alice live")] == [(4, 3, 1.0, 0)]
    assert [*match(5, "three four"), *match(6, "One"), *match(7, ". ! ?"), *match(8, "")] == []


def test_benchmark_blocks_give_the_same_result(odd_documents, texts, spark):
    benchmark = spark.createDataFrame([(i, texts[i][:200]) for i in range(10, 30)], "item_id bigint, text string")
    whole = {(row.doc_id, row.item_id) for row in decontamination.leaked(odd_documents, benchmark).collect()}
    assert whole == {(row.doc_id, row.item_id) for row in decontamination.leaked(odd_documents, benchmark, block_chars=900).collect()} and {(i, i) for i in range(10, 30)} <= whole


def test_pairs_of_terms_are_learned_and_held_out_documents_scored(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(1500):  # made-up texts: toxic only where both marker words meet
        both = rng.choice([(), ("zork",), ("plim",), ("zork", "plim")])
        filler = [rng.choice("red blue green house tree river cloud stone".split()) for _ in range(12)]
        rows.append((i, " ".join(rng.sample([*filler, *both], len(filler) + len(both)))))
        labels.append((i, int(len(both) == 2)))
    found = toxicity.score(spark.createDataFrame([*rows, (5000, None), (5001, "")], "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
    held_out = [row for row in found if row.held_out and row.doc_id < 1500]
    assert len(found) == 1502 and len(held_out) > 200
    assert sum(row.predicted == labels[row.doc_id][1] for row in held_out) > 0.97 * len(held_out)


def test_terms_that_tell_only_together_are_learned_among_thousands_of_others():
    rng = random.Random(1)
    others, texts, labels = [f"word{i}" for i in range(4000)], [], []
    for _ in range(3000):  # made-up texts: toxic with both markers or none, so that neither tells anything alone
        one, two = rng.random() < 0.5, rng.random() < 0.5
        texts.append(toxicity.terms(" ".join(rng.sample(others, 60) + ["zork"] * one + ["plim"] * two).encode()))
        labels.append(float(one == two))
    machine = toxicity.fit(texts[:2400], np.array(labels[:2400]))
    scores = machine.score(toxicity.presence(texts[2400:], machine.terms))
    assert np.mean((scores >= 0.5) == np.array(labels[2400:])) > 0.97


def test_score_sums_all_pairs_of_terms():
    rng = np.random.default_rng(4)
    machine = toxicity.Machine(np.arange(6, dtype=np.uint32), 0.3, rng.normal(size=6), rng.normal(size=(6, 4)))
    present = rng.integers(0, 2, (20, 6)).astype(float)
    for row, score in zip(present, machine.score(present)):
        held = np.flatnonzero(row)
        total = 0.3 + machine.weights[held].sum() + sum(machine.factors[i] @ machine.factors[j] for i in held for j in held if i < j)
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_scores_without_usable_labels(odd_documents, no_documents, spark):
    labels = spark.createDataFrame([(1, None), (77, 1)], "doc_id bigint, toxic int")
    assert {row.predicted for row in toxicity.score(odd_documents, labels).collect()} == {0}
    assert toxicity.score(no_documents, labels).count() == 0


def test_mix_reaches_targets_and_repeats_itself(odd_documents, texts):
    rows = mixing.mix(odd_documents).collect()
    assert sorted(rows, key=str) == sorted(mixing.mix(odd_documents).collect(), key=str)
    sources = {row.source: (row.source_size, row.target) for row in rows}
    sizes = {row.source: sum(x.size for x in rows if x.source == row.source) for row in rows}
    total, weights = sum(sizes.values()), {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes, key=lambda x: (x is None, x)))}
    capped: set = set()
    while True:  # what full sources can't take is shared by weight until none is above
        rest = (total - sum(3 * sizes[x] for x in capped)) / (sum(weights[x] for x in weights if x not in capped) or 1)
        full = {x for x in sizes if x not in capped and rest * weights[x] > 3 * sizes[x]}
        if not full:
            break
        capped |= full
    for source, (size, target) in sources.items():
        assert size == sizes[source] and target == pytest.approx(3 * size if source in capped else rest * weights[source])
        assert abs(sum(row.taken for row in rows if row.source == source) - target) <= 1
    assert all(0 <= row.taken <= 3 * row.size and row.size == len(WORD.findall(texts[row.doc_id] or "")) for row in rows)


def test_documents_of_the_mix_keep_all_columns(odd_documents):
    found = mixing.take(odd_documents)
    assert {*found.columns} == {*odd_documents.columns}
    taken = {row.doc_id: row.taken for row in mixing.mix(odd_documents).collect() if row.taken}
    rows = found.collect()
    assert {row.doc_id: row.taken for row in rows} == taken and {(row.taken_words, row.chosen_id, row["a.b"]) for row in rows} == {(6, 7, 11)}


def test_empty_tables_give_empty_results(no_documents, spark):
    assert quality.judge(no_documents).count() == 0 and mixing.take(no_documents).count() == 0
    assert decontamination.leaked(no_documents, spark.createDataFrame([(1, "x")], "item_id bigint, text string")).count() == 0
