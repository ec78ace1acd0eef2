"""Personal data in texts: where it stands, and texts with it masked.

An Aho-Corasick automaton reads a text once and stops at anchors: at-signs,
plus signs, digits, schemes, and words that announce an identifier.  A small
parser for each kind of anchor then finds the boundaries of the address or
number around it, and checks what it found.
"""

from __future__ import annotations

import re
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import map_texts

#: Kinds that are found by their form alone, in the order of the result.
PATTERN_KINDS = ["email", "ip", "card", "phone"]
#: Kinds that need a scheme or a word before them.
CUED_KINDS = ["account", "login"]

#: Words that announce an identifier, as written in lower case.
IDENTIFIER_CUES = ["account", "acct", "iban", "ssn", "social security", "passport", "tax id", "driver license",
                   "customer id", "api key", "api_key", "apikey", "access key", "secret", "token", "password"]

LOCAL_PART = "abcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[a-z0-9-]+(?:\.[a-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A sign or word that says that the identifier follows.
MARK = re.compile(r"(?:[ _-]?(?:number|no|nr|id|is)\b\.?)?[ \t]*[:=#]?[ \t]*[\"']?")
IDENTIFIER = re.compile(r"[a-z0-9][a-z0-9_-]{4,}[a-z0-9]|[0-9]{2,}(?:[ -][0-9]{2,})+")
IBAN = re.compile(r"[a-z]{2}[0-9]{2}(?: ?[a-z0-9]{4}){2,7}(?: ?[a-z0-9]{1,3})?(?![a-z0-9])")
LOGIN = re.compile(r"://[^\s/@:\"'<>]+(?::[^\s/@\"'<>]*)?@[a-z0-9.-]+(?::[0-9]+)?")

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def _identifier(text: str, at: int) -> tuple[int, int] | None:
    """The identifier that a cue ending at ``at`` announces: an IBAN with right
    check digits, or, after a sign or word that says so, a word or number with
    four digits or more."""
    mark = MARK.match(text, at).end()
    if iban := IBAN.match(text, mark):
        packed = iban[0].replace(" ", "")
        if int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97 == 1:
            return iban.span()
    if text[at:mark].strip(" \t"):
        found = IDENTIFIER.match(text, mark)
        if found and sum(map(str.isdigit, found[0])) >= 4:
            return found.span()
    return None


def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in "@+0123456789":
        automaton.add_word(sign, (sign if sign in "@+" else "0", 1))
    automaton.add_word("://", ("://", 3))
    for cue in IDENTIFIER_CUES:
        automaton.add_word(cue, ("cue", len(cue)))
    automaton.make_automaton()
    return automaton


def finder():
    """The function that gives the spans of a text, by kind and then by start."""
    automaton = anchors()

    def find(text: bytes) -> dict[str, list[tuple[int, int]]]:
        text = text.lower().decode("utf-8", "replace")  # lower-cases A-Z only, so places stay
        found: dict[str, list[tuple[int, int]]] = {k: [] for k in PATTERN_KINDS + CUED_KINDS}
        after_at = after_digit = card_end = ip_end = cue_end = 0
        for last, (anchor, size) in automaton.iter(text):
            at = last - size + 1
            if anchor == "0":
                run_goes_on, after_digit = at == after_digit, at + 1
                if run_goes_on and at:
                    continue
                if at >= card_end and (m := CARD.match(text, at)):
                    card_end = m.end()
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and passes_luhn(digits):
                        found["card"].append(m.span())
                if at >= ip_end and (m := IP.match(text, at)):
                    ip_end = m.end()
                    if _is_ip(m[0]):
                        found["ip"].append(m.span())
            elif anchor == "@":
                before = text[after_at:at]  # no earlier address and no at-sign in it
                size = len(before) - len(before.rstrip(LOCAL_PART))
                after_at = at + 1
                if size and (m := DOMAIN.match(text, at)):
                    found["email"].append((at - size, m.end()))
                    after_at = m.end()
            elif anchor == "+":
                if (m := PHONE.match(text, at)) and 8 <= sum(map(str.isdigit, m[0])) <= 15:
                    found["phone"].append(m.span())
            elif anchor == "://":
                if m := LOGIN.match(text, at):
                    before = text[max(0, at - 16):at]
                    scheme = len(before) - len(before.rstrip("abcdefghijklmnopqrstuvwxyz0123456789+.-"))
                    found["login"].append((at - scheme, m.end()))
            elif at >= cue_end and not (at and text[at - 1].isalnum()) and (span := _identifier(text, last + 1)):
                found["account"].append(span)
                cue_end = span[1]
        return found

    return find


def _spans(found: dict[str, list[tuple[int, int]]]) -> list[dict]:
    return [{"kind": k, "start": s, "end": e} for k, places in found.items() for s, e in places]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: the personal data in the whole ``text`` of every row,
    as ``kind, start, end`` in code points, end exclusive, by kind and start.

    Kinds are ``email``, ``ip``, ``card`` (16 to 19 digits with a right check
    digit), ``phone`` (international, 8 to 15 digits), ``account`` (an
    identifier after a word that announces one) and ``login`` (a web address
    with a user name in it).  Spans of one kind do not overlap; those of two
    kinds may.

    A null or empty text has none.  Repeated rows each get their own result,
    other columns are ignored, and an empty table gives an empty table.
    """
    def setup():
        find = finder()
        return lambda text: (_spans(find(text)),)

    return map_texts(docs.select("doc_id", "text"), setup, pa.schema([("spans", pa.list_(SPAN))]))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, masked``: every text with its personal data replaced by the
    kind in angle brackets, such as ``<email>``.  Spans that overlap become one,
    named for the first.  A null text becomes an empty one."""
    def setup():
        find = finder()

        def mask(text: bytes) -> tuple:
            whole, parts, done = text.decode("utf-8", "replace"), [], 0
            for start, end, kind in sorted((s, -e, k) for k, places in find(text).items() for s, e in places):
                if start >= done:
                    parts += [whole[done:start], f"<{kind}>"]
                done = max(done, -end)
            return ("".join(chain(parts, [whole[done:]])),)
        return mask

    return map_texts(docs.select("doc_id", "text"), setup, pa.schema([("masked", pa.string())]))


def personal_data(spark, tables: str) -> DataFrame:
    """Personal data of every document: how many spans of each kind that its
    form alone tells, a digest of those spans, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    by_form = F.filter("spans", lambda s: s.kind.isin(PATTERN_KINDS))
    return found.select(
        "doc_id",
        *[F.size(F.expr(f"filter(spans, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in PATTERN_KINDS],
        F.sha2(listed(by_form), 256).alias("base_sha256"), listed("spans").alias("spans"))
