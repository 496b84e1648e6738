"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns find the usual forms. A conditional random field over the shapes of all words adds others, such
as phone numbers without a country code and addresses with `(at)`. It is trained on a small labelled table of
forms in context.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import cycle

from pyspark.sql import DataFrame

from kpiflow.llm.tagging import WORDS, Span, learn, marked, scan, shape

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER, LETTER = re.compile(r"[\d@]"), re.compile(r"[^\W\d_]")
#: At signs and dots of addresses that are written out.
SPELT = re.compile(r"[\[({<](at|dot)[\])}>]", re.I)

#: Words before a number that tell what it is.
CALLS = frozenset("call phone telephone tel fax mobile cell ring dial text sms whatsapp contact reach hotline".split())
COUNTS = frozenset("order invoice ref reference ticket part item model serial isbn issn no nr number id room page pages section case version code lot batch account article paragraph flight".split())

#: Made-up forms of personal data, and numbers that are none. In both, each 5 stands for any digit (from 2 on where one comes first).
PHONES = (
    "+1 (555) 555-5555", "(555) 555-5555", "555-555-5555", "+44 20 5555 5555", "555.555.5555", "0555 555 5555", "1-555-555-5555", "555 555 5555", "030 5555555", "0555/5555555", "05555 555555", "0555 555 555", "089 55 55 55 5",
    "0555 / 5555555", "555 - 555 - 5555", "030 - 5555555",
)
FORMS = (
    "<email:ana.diaz@mail.example>", "<email:j_roe7@host.example.org>", "<email:sales@intranet>", "<email:k.lee+news@example.com>",
    "<email:ana.diaz (at) mail.example>", "<email:sales [at] host (dot) example>", "<email:roe (at) mail (dot) example>",
    "<ip:10.20.30.41>", "<ip:192.0.2.17>", "<ip:203.0.113.255:8080>", "<ip:198.51.100.7/24>",
    "<card:4000 1234 5678 9010>", "<card:4000123456789010>", "<card:5100-2233-4455-6677>", "<card:3400 123456 78901>",
)
OTHERS = (
    "1998", "2024-05-06", "06/05/2024", "10:45", "3.14", "12,500", "1,250,000.75", "50%", "v2.3.1", "$19.99", "7", "42", "365", "1/2", "4-5", "3rd", "B12", "2.0", "100 200 300", "1 2 3 4 5",
    "12 34", "10 000 000", "2019 2020 2021", "1990-1995", "#4711", "ISO-9001", "@home", "a@", "x2", "12345678", "978-3-16-148410-0", "1.2.3", "0.5 1.5 2.5", "20:15:30", "90 x 60", "A4", "18th", "24/7",
    "3 - 4", "10 / 20", "1990 - 1995", "a - b", "-", "this and that", "look at the dot",
)
#: Numbers in the form of a phone number that are none after one of these words.
CODES = ("5555-5555-555", "555-555-5555", "555 555 5555", "5555 555 5555", "55-555-555", "555.555.5555", "555/5555555", "555 5555555", "5555555555", "5555 - 555 - 555")
CONTEXTS = ("write to {} today", "{}", "from {} and then", "({})", "see {} .", "the {} of it")
PHONE_CONTEXTS = ("call me at {}", "my number is {}, thanks", "fax {}", "Tel. {}", "phone: {}", "ring {} after noon", "mobile {} or", "{}", "contact: {}", "you can reach us on {} .", "text {} now", "write to {} today")
CODE_CONTEXTS = ("order {}", "invoice {} of May", "part no. {}", "ref {}", "ticket {} is open", "serial number {}", "account {} was", "ISBN {}", "case {}, page", "item {}")


def labelled() -> list[tuple[str, list[Span]]]:
    """The labelled table: every form in several contexts, with other digits each time."""
    rng, contexts = random.Random(0), cycle(CONTEXTS)

    def drawn(form: str) -> str:
        return re.sub("5", lambda _: str(rng.randrange(10)), re.sub(r"\b5", lambda _: str(rng.randrange(2, 10)), form))

    texts = [next(contexts).format(form) for form in FORMS + OTHERS for _ in range(5)]
    texts += [context.format(f"<phone:{drawn(form)}>") for form in PHONES for context in PHONE_CONTEXTS]
    texts += [context.format(drawn(form)) for form in CODES for context in CODE_CONTEXTS]
    return [marked(text) for text in texts]


def find(documents: DataFrame, examples: Iterable[tuple[str, list[Span]]] | None = None) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for each row of `documents`.

    Counts and digest cover the patterns' spans, `spans` also the added ones, as kind:start:end in code
    points. `examples` are texts with their spans (kind, start, end). NULL and empty texts have no
    spans. Rows that repeat a doc_id each get a row. Other columns are ignored.
    """
    return scan(documents, patterns, WORDS, features, learn(labelled() if examples is None else examples, WORDS, features), KINDS, valid=valid)


def patterns(text: str) -> list[Span]:
    """Spans of the exact patterns, those of each kind apart from each other."""
    found = [("email", *span) for span in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(part := x.lstrip("0")) < 4 and int(part or 0) < 256 for x in m[0].split("."))]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := re.sub(r"[ -]", "", match[0])) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= sum(x.isdigit() for x in m[0]) <= 15]
    return found


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each at sign: all name characters before it that no earlier address took, and a dotted domain."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(x) for x in reversed(digits)]
    return sum(values[::2] + [2 * x - 9 * (x > 4) for x in values[1::2]]) % 10 == 0


def valid(kind: str, found: str) -> bool:
    """Whether an added span can be what it is tagged as: cards need their check digit, phones enough digits."""
    digits = re.sub(r"[ -]", "", found)
    if kind == "card":
        return digits.isdecimal() and digits.isascii() and 14 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 7 <= sum(map(str.isdigit, found)) <= 15


def features(text: str, chain: list[tuple[int, int]]) -> list[tuple[str, ...]]:
    """Shape features of each word of a text and its neighbours; for numbers also those of the whole group and what the words before it say."""
    shapes = ["<", *(form(text[start:end]) for start, end in chain), ">"]
    groups: dict[int, tuple[str, int, str]] = {}
    numbers = [i for i, own in enumerate(shapes) if "9" in own or "@" in own]
    first = 0
    for last, (i, following) in enumerate(zip(numbers, numbers[1:] + [len(shapes) + 2]), 1):
        # Numbers with one mark between them belong together.
        if following - i > 2 or following - i == 2 and shapes[i + 1] in ("a", "(at)"):
            group = range(numbers[first], i + 1)
            inside = [shapes[at] for at in group]
            about = hint(text, chain[group[0] - 1][0]), min(sum(own.count("9") for own in inside), 16), re.sub(r"9+", lambda run: str(min(len(run[0]), 9)), " ".join(inside[:3]))
            groups.update(dict.fromkeys(group, about))
            first = last
    return [described(before, own, after, *groups.get(i, ("", 0, ""))) for i, (before, own, after) in enumerate(zip(shapes, shapes[1:], shapes[2:]), 1)]


@lru_cache(1 << 16)
def form(word: str) -> str:
    """The shape of a word that holds a digit, an at sign or marks only; `a` for all others but written-out at signs and dots."""
    if word.isalpha():
        return "a"
    if NUMBER.search(word):
        return shape(word.strip("\"'<>[]{},;:!?"))
    return "(at)" if SPELT.match(word) else "a" if LETTER.search(word) else word[:3]


def hint(text: str, start: int) -> str:
    """Whether the words before `start` announce a number to call or a count."""
    told = [word.strip(".:,;#()").lower() for word in text[max(0, start - 30) : start].split()[-4:]]
    last = next((name for word in reversed(told) for name, known in (("call", CALLS), ("count", COUNTS)) if word in known), "")
    # "my number" is that of a phone
    return "call" if last == "count" and told[-3:-1] == ["my", "number"] else last


@lru_cache(1 << 14)
def described(before: str, own: str, after: str, hint: str, total: int, whole: str) -> tuple[str, ...]:
    """Names of the features of a word of shape `own` in a group of `total` digits."""
    digits, rough = own.count("9"), re.sub(r"9+", "9", own)
    return (
        f"s:{own}", f"r:{rough}", f"d:{min(digits, 12)}", f"m:{'@' in own}{own.count('.')}{own.count('-')}{'(' in own}", f"p:{before}", f"n:{after}",
        f"b:{re.sub(r'9+', '9', before)}|{rough}", f"a:{rough}|{re.sub(r'9+', '9', after)}", f"h:{hint}", f"ht:{hint}{total}", f"t:{total}", f"w:{whole}", f"hr:{hint}|{rough}")
