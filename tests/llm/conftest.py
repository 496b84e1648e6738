"""Small document tables with the odd cases every operator must take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, line string, fingerprint int, start int, key int, digest string, kept string, lines string, of_doc int, lines_removed int, taken_words int, chosen_id int, taken int, removed int, row int, `a.b` int"


def words(rng: random.Random, count: int) -> str:
    """Made-up words, a line break now and then."""
    made = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 8))) for _ in range(count)]
    return "".join(word + ("\n" if i % 9 == 8 else " ") for i, word in enumerate(made)).strip()


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Copies, near copies, shared passages, NULL, empty, blank, non-ASCII, one-word and very long texts."""
    rng = random.Random(1)
    base, passage = words(rng, 300), words(rng, 40)
    found = {i: words(rng, 60) for i in range(10, 30)}
    found |= {1: base, 2: base, 3: base.replace(" ", " x ", 1), 4: base + " end", 5: None, 6: "", 7: " \n\t ", 8: "Ünïcode ßtraße 東京 \x1f words here", 9: "one"}
    found |= {i: f"{found[i]}\n{passage}\n{words(rng, 20)}" for i in (12, 15, 19)}
    found |= {31: words(rng, 30_000), 32: "ab " * 5000, 33: "a" * 3000, 34: "ab " * 400}
    return found


@pytest.fixture(scope="session")
def odd_documents(spark, texts):
    """The texts with NULLs in other columns and column names that operators use themselves; one row twice."""
    rows = [(i, text, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(text or ""), "1", "x", 1, 2, 3, "d", None, "l", 4, 5, 6, 7, 8, 9, 10, 11) for i, text in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
