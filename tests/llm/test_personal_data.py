"""Personal data is found where plain patterns find it, and where a cue
announces it."""

import hashlib
import random
import re

import pytest

from clickweave.llm.personal_data import (PATTERN_KINDS, find_personal_data, finder, mask_personal_data, passes_luhn,
                                          personal_data)
from support import data_dir

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    """Every match of the plain patterns that passes its kind's check."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s):
        total = 0
        for i, c in enumerate(reversed(s)):
            d = int(c) * (1 + i % 2)
            total += d - 9 if d > 9 else d
        return total % 10 == 0

    right = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
             "card": lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s)),
             "phone": lambda s: 8 <= len(digits(s)) <= 15}
    return {k: [m.span() for m in re.finditer(p, text) if right[k](m[0])] for k, p in PATTERNS.items()}


def test_random_strings_give_the_matches_of_the_plain_patterns():
    chance = random.Random(5)
    find = finder()
    hits = dict.fromkeys(PATTERN_KINDS, 0)
    for _ in range(30_000):
        # made-up strings of the characters that matter
        text = "".join(chance.choice(["1", "23", "4.5", "255", ".", "-", " ", "+", "+4", "@", "a", "B.c", "é", "(", "4111 1111 1111 1111",
                                      "a@b.co", "1.2.3.4"])
                       for _ in range(chance.randint(0, 14)))
        found = find(text.encode())
        want = plain(text)
        assert {k: found[k] for k in PATTERN_KINDS} == want, text
        for k in hits:
            hits[k] += len(want[k])
    assert min(hits.values()) > 200


def test_check_digit():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


@pytest.mark.parametrize("text, kind, found", [
    # made-up accounts and logins
    ("pay to IBAN GB82 WEST 1234 5698 7654 32 today", "account", "GB82 WEST 1234 5698 7654 32"),
    ("pay to IBAN GB83 WEST 1234 5698 7654 32 today", "account", None),
    ("Passport number: X1234567.", "account", "X1234567"),
    ("account of 1999 and 2000 events", "account", None),
    ("token = \"24be64439e3e\" é", "account", "24be64439e3e"),
    ("a password is 12 letters", "account", None),
    ("see https://ann:pw1@host.example.com/x", "login", "https://ann:pw1@host.example.com"),
    ("see https://host.example.com/x", "login", None),
])
def test_cues_announce_identifiers(text, kind, found):
    spans = finder()(text.encode())[kind]
    assert [text[a:b] for a, b in spans] == ([found] if found else [])


def test_odd_rows(spark):
    # made-up texts: null, empty, very long, one repeated, and columns named like results
    long = "x" * 300_000 + " a@b.example.com " + "1 " * 200_000
    rows = [(1, None, "s"), (2, "", "s"), (3, long, "s"), (4, "ip 10.0.0.1", "s"), (4, "ip 10.0.0.1", "s"), (None, "é +1 (743) 555-3824", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted(((r.doc_id or 0, [tuple(s) for s in r.spans]) for r in find_personal_data(docs).collect()), key=str)
    assert got == [(0, [("phone", 2, 19)]), (1, []), (2, []), (3, [("email", 300_001, 300_016)]),
                   (4, [("ip", 3, 11)]), (4, [("ip", 3, 11)])]
    masked = {r.doc_id: r.masked for r in mask_personal_data(docs).where("doc_id in (1, 4)").collect()}
    assert masked == {1: "", 4: "ip <ip>"}
    assert find_personal_data(docs.limit(0)).collect() == []


def test_every_document_has_the_matches_of_the_plain_patterns(spark):
    base = data_dir("odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    rows = personal_data(spark, base).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        want = plain(texts[r.doc_id])
        listed = ",".join(f"{k}:{a}:{b}" for k in PATTERN_KINDS for a, b in want[k])
        assert [r[f"n_{k}"] for k in PATTERN_KINDS] == [len(want[k]) for k in PATTERN_KINDS]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and r.spans.startswith(listed)
