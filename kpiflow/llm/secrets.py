"""Secrets in texts and source files: passwords, tokens and keys.

Exact patterns find assignments, access keys and long hexadecimal strings. A conditional random field
tags every word as begin, inside or outside of a secret from its shape, the neighbouring words and how much
the text looks like code, and adds what the patterns miss.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import cycle

from pyspark.sql import DataFrame

from kpiflow.llm.tagging import WORDS, Span, learn, marked, scan

KINDS = ("assign", "access", "hex")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
HINTS = frozenset("password passwd pass pwd passphrase secret token key apikey api_key auth bearer credential credentials authorization login private".split())
#: Pairs of letters that fill most words of prose, but few drawn at random.
PAIRS = frozenset("""th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur
    ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su id os iv ia
    am fi ci vi pl ig tu ev ld ry mp fe bl ab gh ty op wo sa ay ex ke fr oo av ag if ap gr od bo sp rd do uc bu ei ov by rm ep tt oc fa ef cu rn sc gi da yo cr cl ga qu ue""".split())
MARKS = "\"'`<>[]{}(),;:!?"
UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Kinds of characters by name, places where letters and digits meet, and capitals after small letters.
KNOWN = [(name, re.compile(found).search) for name, found in (("a", "[a-z]"), ("A", "[A-Z]"), ("9", "[0-9]"), ("-", "[^A-Za-z0-9]"))]
TURNS, CHANGES = re.compile("(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"), re.compile("(?<=[a-z])[A-Z]")
#: That a word is no address, path or UUID.
PLAIN = "False False False"

#: Made-up secrets and other words that may look like some, put into each context in turn. In secrets, `a` stands
#: for any letter, `z` for a small one, `x` for a letter or digit, `!` for a letter, digit or mark.
CONTEXTS = ("{}", "we found {} in the log", 'conf = {{ "x": {} }};', "the {} of it", "set {} ;", "and {}, then")
FORMS = (
    "bearer <secret:eyJxxxxxxxx.eyJxxxxxxxxxxxx.xxxxxxxxxxxx>", "bearer <secret:aaaaaaaaaaaaaa>", "bearer <secret:xxxxxxxxxxxxxxxxxxxxxxxx>", "<secret:ghx_xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx>",
    "<secret:sk_live_xxxxxxxxxxxxxxxxxxxxxxxx>", "key <secret:xxxxxxxxxxxxxxxxxxxx>", "login <secret:!!!!!!!!!!!!>", "pwd <secret:!!!!!!!!!!!!!!>", "passphrase <secret:aaaaaaaa!aaaa>", "login <secret:aaaa!aaaaaaaa>",
    "auth <secret:xxxxxxx+xxxxx/xxxxxxxxxxxxx=>", "<secret:xoxb-71620394-xxxxxxxxxxxxxx>", "private <secret:MIIEvxxxxxxxxxxxxxxxxxxxx>", "pass <secret:xxxxxxxxxxxx>", "credentials <secret:!!!!!!!!!!!!!!!!>",
    "password <secret:zzzzzzzzzzzz>", "login <secret:zzzzzzzzzz>", "bearer <secret:zzzzzzzzzzzzzzzzzzzz>", "secret <secret:zzzzzzzzzzzzzz>",
)
OTHERS = (
    "1998", "2024-05-06", "3.14", "12,500", "x = 3", "a=1", "n == 10", "v2.3.1", "$19.99", "B12", "+1 (555) 555-0142", "10.20.30.41", "ana.diaz7@mail1.example.com", "4000 1234 5678 9010",
    "4000123456789010", "555-0142", "http://host.example/page?id=12", "https://Docs.example.org/Guide/v2/Start7?tab=Api&x=9", "/var/log/app1/out.log", "utf-8", "ISO-9001", "COVID-19", "chapter 12",
    "file_2024_final.txt", "i=i+1", "<b>1</b>", "sha256", "10:45", "item42", "width=100", 'class="col2"', "1234567", "mp3", "token 5", "key 12", "password 1", "www2.example.org/a1/b2",
    "commit 3f2b8c1e-9d4a-4b7e-8f60-1a2b3c4d5e6f", "id 0A1B2C3D-4E5F-6071-8293-A4B5C6D7E8F9", "McDonald", "JavaScript", "iPhone", "getElementById", "LaTeX", "PhD", "login don't", "password re-entry", "key-value", "token well-known",
    "the MacGregors", "HelloWorldExample", "readFileSync(path)", "YouTube", "end.Then", "login page.Next", "pass it's", "secret self-made",
    "login page", "secret garden", "password requirements", "token distribution", "bearer of news", "private conversation", "key characteristics", "credentials committee", "authorization procedure",
    "pass through", "login information", "private households", "rhythms", "Krzysztof", "strengths", "Weltschmerz", "NATO", "UNESCO", "INTRODUCTION", "key UNESCO",
)


def labelled() -> list[tuple[str, list[Span]]]:
    """The labelled table: every form in several contexts, secrets with other characters each time."""
    contexts, rng = cycle(CONTEXTS), random.Random(0)
    letters = string.ascii_letters
    stand_ins = {"a": letters, "z": string.ascii_lowercase, "x": letters + string.digits, "!": letters + string.digits + "!#%&*+-?@^_~"}

    def drawn(secret: re.Match) -> str:
        # Known beginnings stay: only runs of one stand-in are drawn.
        return re.sub(r"([axz!])\1{2,}|!", lambda run: "".join(rng.choice(stand_ins[run[0][0]]) for _ in run[0]), secret[0])

    return [marked(next(contexts).replace("{{", "{").replace("}}", "}").replace("{}", re.sub("(?<=<secret:)[^>]+", drawn, form))) for form in FORMS + OTHERS for _ in range(12 if form in FORMS else 5)]


def find(documents: DataFrame, examples: Iterable[tuple[str, list[Span]]] | None = None) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for each row of `documents`.

    Counts and digest cover the patterns' spans, `spans` also the added ones of kind `secret`, as
    kind:start:end in code points. NULL and empty texts have no spans. Rows that repeat a doc_id each get
    a row. Other columns are ignored.
    """
    return scan(documents, patterns, WORDS, features, learn(labelled() if examples is None else examples, WORDS, features), KINDS, ("secret",))


def patterns(text: str) -> list[Span]:
    """Spans of the exact patterns, those of each kind apart from each other."""
    lowered = text.lower()
    found = []
    if any(name in lowered for name in NAMES):
        found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def features(text: str, chain: list[tuple[int, int]]) -> list[tuple[str, ...]]:
    """What each word of a text looks like, what its neighbours say, and whether the text has many code marks."""
    code = sum(map(text.count, "{};=")) * 100 > len(text)
    words = [("", False, False), *(traits(text[start:end]) for start, end in chain), ("", False, False)]
    return [
        described(own, left[1], right[2], code, left[1] and looks_drawn(text[start:end]))
        for (start, end), left, (own, _, _), right in zip(chain, words, words[1:], words[2:])]


def looks_drawn(word: str) -> bool:
    """Whether a word of letters looks drawn at random: most of its pairs of letters are rare in prose."""
    own = word.strip(MARKS)[:200].lower()
    return len(own) > 7 and own.isascii() and own.isalpha() and sum(own[i : i + 2] in PAIRS for i in range(len(own) - 1)) * 2 < len(own) - 1


@lru_cache(1 << 16)
def traits(word: str) -> tuple[tuple, bool, bool]:
    """The looks of a word without the marks around it, whether it hints at a secret, and whether it is all letters."""
    own = word.strip(MARKS)
    letters = own.isalpha()
    if letters and own.isascii():
        kinds = "a" if own.islower() else "A" if own.isupper() else "aA"
        turns, place = 0, PLAIN
    else:
        kinds = "".join(name for name, known in KNOWN if known(own))
        turns = min(len(TURNS.findall(own[:200])), 5) if "9" in kinds else 0
        place = f"{'@' in own[1:-1] and '.' in own} {'://' in own or own[:1] == '/'} {bool(UUID.fullmatch(own))}"
    changes = min(len(CHANGES.findall(own[:200])), 4) if "aA" in kinds else 0
    return (kinds, min(len(own) // 4, 6), turns, changes, place), own.lower() in HINTS, letters


@lru_cache(1 << 14)
def described(looks: tuple, hinted: bool, plain_next: bool, code: bool, rare: bool) -> tuple[str, ...]:
    """Names of the features of a word with these looks."""
    kinds, size, turns, changes, place = looks
    return (
        f"k:{kinds}", f"l:{size}", f"t:{turns}", f"kt:{kinds}{turns}", f"lt:{size}{turns}", f"h:{hinted}{size}", f"r:{plain_next}", f"c:{code}", f"@:{place}", f"ch:{changes} {hinted}",
        f"kh:{kinds} {hinted}", f"rh:{rare} {hinted}")
