"""Personal data, secrets and archives. All personal data and secrets here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
import pytest

from kpiflow.llm import crf, pii, secrets, warc
from kpiflow.llm.tagging import apart, joined, learn, tagged_spans, word_chains


def spans(operator, spark, *texts: str | None) -> list[str]:
    rows = operator(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    return [row.spans for row in sorted(rows)]


def test_patterns_of_personal_data():
    assert pii.patterns("Ü a.b@mail.example.com, x@y z@z.de@w.org") == [("email", 2, 22), ("email", 28, 34)]
    assert pii.patterns("1.2.3.4.5.6.7.256 0010.0.0.0 300.1.1.1") == [("ip", 0, 7), ("ip", 18, 28)]
    assert pii.patterns("4111 1111 1111 1111") == [("card", 0, 19)] and pii.patterns("4111 1111 1111 1112") == []
    assert pii.patterns("+1 (343) 555-6039 or +12") == [("phone", 0, 17)]


def test_field_adds_forms_that_the_patterns_miss(spark):
    found = spans(pii.find, spark, "call (212) 555-0187 today", "in 1998 they sold 12,500 of 3.14", None, "", "4111 1111 1111 1112")
    assert found == ["phone:5:19", "", "", "", ""]


def test_secrets_by_pattern_and_by_field(spark):
    found = spans(secrets.find, spark, 'API_KEY: "abcdefghijkl" and token=short', "AKIAABCDEFGHIJ1234", "0123456789abcdef0", "bearer eyJhbGciOi1.eyJzdWIiOiI5OX0.Rt6Yp3Kk8Wb2 ok", "call +1 (212) 555-0187 in 2024", None)
    assert found == ["assign:0:22", "access:0:18", "hex:0:17", "secret:7:47", "", ""]


@pytest.mark.parametrize("text, expected", [
    ("call me at 555 010 0142", "phone:11:23"), ("fax 030 1234567", "phone:4:15"), ("Tel. 0171/2345678", "phone:5:17"), ("order 4521-8890-123", ""), ("ISBN 978-0-306-40615-7", "")])
def test_words_before_a_number_tell_what_it_is(text, expected):
    field = learn(pii.labelled(), pii.WORDS, pii.features)
    assert joined(added(pii, field, text)) == expected


def added(operator, field, text: str) -> list:
    """Spans that the field finds beside the patterns."""
    chains = word_chains(text, operator.WORDS)
    found = [span for chain, path in zip(chains, field.decode([operator.features(text, chain) for chain in chains])) for span in tagged_spans(text, chain, path)]
    return apart([span for span in found if operator is secrets or pii.valid(span[0], text[span[1] : span[2]])], operator.patterns(text))


def test_phones_in_forms_and_sentences_not_in_the_table_are_found():
    rng, field = random.Random(11), learn(pii.labelled(), pii.WORDS, pii.features)

    def number(form: str) -> str:
        return re.sub("d", lambda _: str(rng.randrange(2, 10)), form)

    phones = [(before, number(form)) for before in ("please phone ", "her mobile: ", "or dial ", "whatsapp ") for form in ("0ddd ddddddd", "ddd-ddd-dddd", "(0dd) dddd dddd", "ddd.ddd.dddd", "0dd ddd ddd") for _ in range(5)]
    recalled = sum(added(pii, field, f"{before}{phone} tomorrow") == [("phone", len(before), len(before) + len(phone))] for before, phone in phones)
    others = [f"{before} {number(form)} arrived" for before in ("batch", "model no.", "flight", "article", "room") for form in ("dddd-ddd-ddd", "ddd ddd dddd", "dd-dd-ddd", "ddd") for _ in range(5)]
    assert recalled >= 0.9 * len(phones) and sum(bool(added(pii, field, text)) for text in others) <= 0.05 * len(others)


def test_secrets_not_in_the_table_are_found_and_other_odd_words_are_not():
    rng, field = random.Random(12), learn(secrets.labelled(), secrets.WORDS, secrets.features)

    def drawn(size: int, marks: str = "") -> str:
        return "".join(rng.choice(string.ascii_letters + string.digits * 2 + marks) for _ in range(size))

    made = [(before, start + drawn(size, marks)) for before, start, size, marks in (("login ", "a", 11, "!%&*"), ("bearer ", "Q", 30, ""), ("use ", "pat_", 32, ""), ("secret ", "k", 19, ""), ("pwd ", "Z", 13, "#^~?")) for _ in range(20)]
    recalled = sum(any(start <= len(before) + 1 and end >= len(before + word) - 1 for _, start, end in added(secrets, field, f"{before}{word} then")) for before, word in made)
    uuid = "-".join(("1b9d6bcd", "bbfd", "4b2d", "9b5d", "ab8dfbbd4bed"))
    others = ["login hRqk's", f"commit {uuid} broke it", "see https://www.Example.org/Path7/to?id=Ab12 there", "MacArthur met O'Neill", "call parseHttpHeader()", "the key takeaway", "bearer of news", "in 2019 and 2020", "password policy v2"]
    assert recalled >= 0.9 * len(made) and [text for text in others if added(secrets, field, text)] == []


def test_patterns_equal_plain_expressions():
    rng = random.Random(13)
    pieces = ["a.b", "@", "x.de", "mail.example", "1.2.3.4", "300.1", ".", "+1", " ", "(34)", "555-0142", "4111 1111 1111 1111", "0", "-", "token", "Api_Key", '": "', "=", "abcdefghijklmn", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "é", "\n", "password"]
    email, card = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]([\x20-]?[0-9])+"
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14)))
        personal = [("email", *m.span()) for m in re.finditer(email, text)]
        personal += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
        personal += [("card", *m.span()) for m in re.finditer(card, text) if 14 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and pii.luhn(digits)]
        personal += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub(r"\D", "", m[0])) <= 15]
        assert sorted(pii.patterns(text)) == sorted(personal), text
        hidden = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
        hidden += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        hidden += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert sorted(secrets.patterns(text)) == sorted(hidden), text


def test_scans_take_odd_documents(odd_documents, no_documents, texts):
    for operator in (pii.find, secrets.find):
        rows = operator(odd_documents).collect()
        assert len(rows) == len(texts) + 1 and {row.spans for row in rows if row.doc_id != 33} == {""}
        assert {row.base_sha256 for row in rows if not row.spans} == {hashlib.sha256(b"").hexdigest()}
        assert operator(no_documents).count() == 0


def test_viterbi_and_marginals_equal_enumeration():
    rng = np.random.default_rng(6)
    scores, moves = rng.normal(size=(3, 4, 3)), rng.normal(size=(3, 3))
    paths = np.stack(np.meshgrid(*[range(3)] * 4, indexing="ij"), -1).reshape(-1, 4)
    totals = np.array([[chain[range(4), path].sum() + moves[path[:-1], path[1:]].sum() for path in paths] for chain in scores])
    assert (crf.viterbi(scores, moves) == paths[totals.argmax(axis=1)]).all()
    chances = np.exp(totals) / np.exp(totals).sum(axis=1, keepdims=True)
    expected = np.einsum("cp,ptk->ctk", chances, np.eye(3)[paths])
    assert np.allclose(crf.marginals(scores, moves)[0], expected)


@pytest.mark.parametrize("roll_bytes", [1 << 30, 500])
def test_archives_give_the_pages_back(spark, tmp_path, roll_bytes):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    rows = [(1, "http://a.example/", page), (2, None, "short"), (3, "http://c.example/ x", page), (4, "d", None), (5, "e", "short"), (6, "f", ""), (9, "g", page), (9, "g", page)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    names = []
    for run in ("one", "two"):
        archives = warc.write(pages, f"file://{tmp_path}/{run}", shard_bytes=3000, roll_bytes=roll_bytes)
        names.append({path.name: path.read_bytes() for path in (tmp_path / run).glob("*.warc.gz")})
        found = warc.read(archives).collect()
    assert names[0] == names[1] and len(names[0]) > 1 and not (tmp_path / "one" / "temporary").exists()
    assert sorted((row.page_id, row.record_type, row.refers_to or 0, row.payload_bytes) for row in found) == sorted(
        (i, "revisit" if i in (1, 3) else "response", 9 if i in (1, 3) else 0, len((html or "").encode())) for i, _, html in rows)
    assert all(bytes(row.payload).decode() == (dict((i, html) for i, _, html in rows)[row.page_id] or "") for row in found if row.record_type == "response")
    assert warc.commit(spark, f"file://{tmp_path}/one").count() == len(names[0])


def test_no_pages_give_no_records(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.read(warc.write(pages, f"file://{tmp_path}/none")).count() == 0
    assert warc.read(warc.write(spark.createDataFrame([(3, None, None)], pages.schema), f"file://{tmp_path}/single")).count() == 1


def test_shards_stay_small_however_page_ids_are_spread(spark, tmp_path):
    ids = [-(2**63), *range(300), None, 10**15, 2**63 - 1]
    pages = spark.createDataFrame([(i, "u", str(i) * 100) for i in ids], "page_id bigint, url string, html string")
    archives = warc.write(pages, f"file://{tmp_path}/spread", shard_bytes=20_000)
    records = [row.records for row in archives.collect()]
    assert sum(records) == len(ids) and len(records) > 8 and max(records) < 80
    assert sorted(map(str, (row.page_id for row in warc.read(archives).collect()))) == sorted(map(str, ids))


@pytest.mark.parametrize("operator, text, expected", [
    (secrets, "login qzxkvbnmrtyw now", "secret:6:18"), (secrets, "bearer QZXKVBNMRTYWQPL", "secret:7:22"), (secrets, "login information, password requirements", ""),
    (pii, "call 030 - 1234567 now", "phone:5:18"), (pii, "write to ana.diaz (at) mail.example please", "email:9:35"), (pii, "pages 10 - 20 of it", "")])
def test_words_of_letters_or_marks_only_are_tagged_too(operator, text, expected):
    assert sum(map(len, word_chains(text, operator.WORDS))) == len(text.split())
    assert joined(added(operator, learn(operator.labelled(), operator.WORDS, operator.features), text)) == expected


def test_decoding_equals_a_search_of_whole_chains():
    rng = np.random.default_rng(7)
    for spread in (0.5, 3, 10):
        field = crf.Field(["B", "I", "O"], {str(i): i + 1 for i in range(9)}, np.vstack([np.zeros(3), rng.normal(size=(9, 3)) * spread]), rng.normal(size=(3, 3)))
        chains = [[(str(token),) for token in rng.integers(0, 10, size)] for size in (0, 1, 7, 0, 40, 40, 3, 0)]
        for chain, tags in zip(chains, field.decode(chains), strict=True):
            scores = np.array([[field.weights[field.features.get(token[0], 0)] for token in chain]])
            assert tags == ([field.tags[tag] for tag in crf.viterbi(scores, field.moves)[0]] if chain else [])
