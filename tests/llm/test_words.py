"""Source divergence, token counts and periodic runs against plain versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from kpiflow.llm import divergence, periodic, token_counts

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
BILLION = 10**9


def plain_audit(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """All shares of all terms, source by source."""
    spread, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for row in rows:
        text, lang, source = (value or "" for value in row)
        found = [re.sub("[A-Z]", lambda x: x[0].lower(), term) for term in TERM.findall(text)]
        spread[lang].update({*found})
        uses[lang, source].update(found)
        sources[lang].add(source)
    expected = set()
    for lang, names in sources.items():
        kept = [term for term, documents in spread[lang].items() if documents >= least]

        def shares(counts: Counter) -> dict[str, int]:
            total = sum(counts[term] for term in kept) + len(kept)
            return {term: 1 + BILLION * (counts[term] + 1) // total for term in kept}

        usual, own = shares(sum((uses[lang, name] for name in names), Counter())), {name: shares(uses[lang, name]) for name in names}
        for name in names:
            pairs = [(sum((own[name][term] - own[other][term]) ** 2 // own[other][term] for term in kept), other) for other in names - {name}]
            terms = [((own[name][term] - usual[term]) ** 2 // usual[term], term) for term in kept if uses[lang, name][term] and own[name][term] > usual[term]]
            for part, values, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                values.sort(key=lambda value: (-value[0], value[1].encode()))
                expected |= {(lang, name, part, item, value, rank) for rank, (value, item) in enumerate(values[:most], 1)}
    return expected


@pytest.mark.parametrize("slice_bytes", [8_000_000, 300])
def test_divergence_equals_brute_force(spark, slice_bytes, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghXYZéß東") for _ in range(rng.choice([1, 2, 5, 8, 9, 16, 17, 30]))) for _ in range(80)]
    rows = [(None, "fr", "a"), ("", "fr", "b"), ("1 2", "xx", "z"), ("x" * 50_000, "en", "a")]
    for _ in range(300):
        text = rng.choice([" ", "-1", ", ", "\n"]).join(rng.choice(words[: rng.randint(5, 80)]) for _ in range(rng.randint(0, 60)))
        rows.append((text, rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", "é", None])))
    monkeypatch.setattr(divergence, "SLICE_BYTES", slice_bytes)
    documents = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, source string, term string, id int")
    found = divergence.audit(documents, top_terms=10).collect()
    assert {tuple(row) for row in found} == plain_audit(rows, 3, 10) and len(found) == len({*found})


def test_words_are_sorted_by_all_their_letters():
    import numpy as np

    text = b"abcdefghij abcdefgh abcdefghia b abcdefgh abcdefghijabcdefghijz abcdefghijabcdefghij b"
    letters = np.frombuffer(text.replace(b" ", b"\0") + bytes(8), np.uint8)
    starts, lengths = divergence.words(letters[:-8], np.array([0, len(text)]))
    order, new = divergence.sorted_words(letters, starts, lengths)
    found = [text[starts[i] : starts[i] + lengths[i]] for i in order]
    assert found == sorted(text.split()) and new.tolist() == [i == 0 or found[i] != found[i - 1] for i in range(len(found))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(spark, texts, name):
    # Special strings, upper case, ligatures, combining marks and rare white space, made up for the test.
    odd = ["<|endoftext|>", "a<|startoftext|>b <|ENDOFTEXT|>", "It's I'M we'll 12 + 345", "Ünïcode ﬁ é İstanbul ΑΣ ς", "a\x1fb c d\x85e", "́ x", "🙂🙂 नमस्ते", "'s", "tabs\t\n\nand  spaces "]
    rows = [*texts.items(), *enumerate(odd, 1000)]
    path = Path(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(str(path))
    found = {row.doc_id: row for row in token_counts.count(spark.createDataFrame(rows, "doc_id bigint, text string"), str(path)).collect()}
    assert len(found) == len(rows)
    for doc, text in rows:
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[doc].n_bytes, found[doc].n_tokens, found[doc].over_limit) == (len((text or "").encode()), tokens, tokens > 2048), text


def test_strings_proved_whole_are_single_tokens():
    library = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    whole = token_counts.whole_tokens(library)
    assert {"the", "house"} <= whole and len(whole) > 30_000
    ascii_words = sorted(word for word in whole if word.isascii() and word.isalpha() and word.islower())[::50]
    assert {len(found.ids) for found in library.encode_batch(ascii_words, add_special_tokens=False)} == {1}


def plain_runs(words: list[str], repeats: int, least: int) -> list[tuple]:
    """Every period tried at every place."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            if len(run) >= max(least, repeats * period) and not any(run[shift:] == run[:-shift] for shift in range(1, period)):
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 50))]
        pasted = words[: rng.randint(1, 5)] * rng.randint(1, 7)
        words = words[: rng.randint(0, 50)] + pasted + words[rng.randint(0, 50) :]
        for repeats, least in ((4, 6), (2, 2), (3, 5)):
            assert periodic.runs(words, repeats, least) == plain_runs(words, repeats, least)


def test_repeats_collapse_to_their_first_period(spark, odd_documents, no_documents, texts):
    rows = [(1, "so it says: buy now buy now\nbuy now buy  now and go"), (2, "no no no no no"), (3, "ha ha ha ha ha ha"), (4, None), (5, " ")]
    found = {row.doc_id: row for row in periodic.digests(periodic.collapse(spark.createDataFrame(rows, "doc_id bigint, text string"))).collect()}
    assert tuple(found[1])[1:6] == (1, 3, 8, 2, 4000) and tuple(found[2])[1:6] == (0, None, None, None, None)
    texts_left = {1: "so it says: buy now and go", 2: "no no no no no", 3: "ha", 4: "", 5: ""}
    assert {doc: row.collapsed_sha256 for doc, row in found.items()} == {doc: sha256(text.encode()).hexdigest() for doc, text in texts_left.items()}
    assert found[1].runs_sha256 == sha256(b"3,8,2\n").hexdigest() and found[4].runs_sha256 == sha256(b"").hexdigest()
    odd = periodic.collapse(odd_documents).collect()
    assert len(odd) == len(texts) + 1 and {row.doc_id: len(row.runs) for row in odd}[32] == 1 and periodic.collapse(no_documents).count() == 0


def test_empty_tables_give_empty_results(no_documents):
    assert divergence.audit(no_documents).count() == 0 and token_counts.count(no_documents).count() == 0
