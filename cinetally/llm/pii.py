"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, ``://`` and words that
announce an account or a secret, in upper or lower case. A small parser for each kind reads outwards from its anchor to
where the value begins and ends, and validates it:

* ``email``: the local part before the at-sign and the domain after it;
* ``ip``: four numbers up to 255;
* ``card``: 14 to 19 digits, in groups or not, with a right Luhn check digit;
* ``phone``: a plus sign and 10 to 15 digits;
* ``address``: a web address that carries a user's name or handle;
* ``account``: the value after a word such as ``account``, ``iban`` or ``token``. An account number
  must hold a digit and not be a date, and an IBAN must have its check digits. A secret that follows a
  colon or an equals sign goes on to the next white space or closing quote, whatever it is made of;
  without such a sign it is judged like an account number.

Values of one kind never overlap; a value that fails validation is passed over as a whole.
Positions count code points. Each text is read once, so time grows with its length.

Defined results for odd rows: a null text has no spans and stays null when redacted; equal texts
get equal results; an input column named like the added one is replaced.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "address", "account")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOUR_NUMBERS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,15}$")
WEB_ADDRESS = re.compile(r"://[^\s<>\"']+")
ACCOUNT_CUES = ("account", "acct", "iban", "passport", "ssn")
SECRET_CUES = ("api key", "api_key", "apikey", "passwd", "password", "secret", "token")
ACCOUNT = re.compile(r"(?: (?i:no|nr|number|id)\b\.?)?\s{0,3}[:=#]?\s{0,3}[\"']?([A-Za-z0-9][A-Za-z0-9_-]{5,})")
SET_SECRET = re.compile(r"(?i:[ _-]?(?:key|id|value))?[\"']?[ \t]{0,3}[:=][ \t]{0,3}(?:\"([^\"\r\n]+)|'([^'\r\n]+)|([^\s\"']+))")
SAID_SECRET = re.compile(r"\s{1,3}(?:is\s{1,3})?[\"']?([^\s\"']{6,})")
DATE = re.compile(r"(?:\d{4}[-/.]\d\d?[-/.]\d\d?(?:T.*)?|\d\d?[-/.]\d\d?[-/.]\d{2,4})\W*")
IBAN = re.compile(r"\s{0,3}[:=#]?\s{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
DIGIT = re.compile("[0-9]")
SPANS = "array<struct<kind:string,start:int,end:int>>"
Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789"):
        found.add_word(anchor, ("digit" if anchor.isdigit() else anchor, len(anchor)))
    for cue in ACCOUNT_CUES + SECRET_CUES:
        found.add_word(cue, (cue, len(cue)))
    found.make_automaton()
    return found


def _lower(text: str) -> str:
    """``text`` in lower case, with every character in its place."""
    return text.replace("İ", "i").lower()  # the only character whose lower case is longer


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _passes_iban(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _secret(text: str, end: int) -> tuple[int, int, bool] | None:
    """Where the secret after a cue begins and ends, and whether it is valid."""
    if m := SET_SECRET.match(text, end):
        start, stop = m.span(m.lastindex)
        if m.lastindex == 3:  # no quote tells where it ends
            stop = start + len(m[3].rstrip(".,;"))
        return start, stop, stop - start >= (8 if text[start:stop].isalpha() else 4)
    if m := SAID_SECRET.match(text, end):
        value = m[1].rstrip(".,;:!?)")
        return m.start(1), m.start(1) + len(value), len(value) >= 6 and bool(DIGIT.search(value)) and not DATE.fullmatch(value)
    return None


def _account(text: str, cue: str, at: int, end: int) -> tuple[int, int, bool] | None:
    """Where the value after a cue begins and ends, and whether it is valid."""
    before, after = text[at - 1 : at], text[end : end + 1]
    if before.isalnum() or after.isalpha():
        return None  # the cue is part of a longer word
    if cue in SECRET_CUES:
        return _secret(text, end)
    if before == "_" or after == "_":
        return None
    if cue == "iban" and (m := IBAN.match(text, end)) and _passes_iban(m[1]):
        return *m.span(1), True
    m = ACCOUNT.match(text, end)
    return (*m.span(1), DIGIT.search(m[1]) is not None and not DATE.fullmatch(m[1])) if m else None


def find_spans(text: str) -> list[Span]:
    """Every span of ``text``, by start and then in the order of ``KINDS``."""
    spans: list[Span] = []
    free = dict.fromkeys(KINDS, 0)  # where the next value of a kind may begin
    run_end = 0

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            spans.append((kind, start, end))

    last_at_sign = 0
    passed = 0  # the end of the last value that was no account number; cues inside it have none either
    for last, (anchor, length) in _anchors().iter(_lower(text)):
        at = last + 1 - length
        if anchor == "digit":
            in_run, run_end = at == run_end and at > 0, at + 1
            if in_run:
                continue
            if at >= free["ip"] and (m := FOUR_NUMBERS.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")))
            if at >= free["card"] and (m := DIGIT_GROUPS.match(text, at)):
                digits = _digits(m[0])
                take("card", at, m.end(), 14 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "@":
            before = text[max(free["email"], last_at_sign) : at]
            last_at_sign = at + 1
            start = at - len(before) + len(before.rstrip(LOCAL_PART))
            if start < at and (m := DOMAIN.match(text, at)):
                take("email", start, m.end(), True)
        elif anchor == "+":
            if at >= free["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(), 10 <= len(_digits(m[0])) <= 15)
        elif anchor == "://":
            scheme = SCHEME.search(text, max(free["address"], at - 16), at)
            if scheme and (m := WEB_ADDRESS.match(text, at)):
                take("address", scheme.start(), m.end(), "@" in m[0])
        elif at >= free["account"] and last + 1 >= passed and (found := _account(text, anchor, at, last + 1)):
            if found[2]:
                take("account", *found)
            elif anchor in ACCOUNT_CUES:
                passed = found[1]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact_text(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch of spans replaced by the kind of its first, such as ``[EMAIL]``."""
    parts, done = [], 0
    for i, (kind, start, end) in enumerate(spans):
        if start >= done or not i:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, text_col: str = "text", into: str = "spans") -> DataFrame:
    """Add ``into``, the spans of personal data as an array of ``kind, start, end``."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t.as_py() or "")] for t in texts]
        return pa.array(rows, pa.list_(kind))

    return docs.withColumn(into, find(F.col(text_col)))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced by its kind."""

    @F.arrow_udf("string")
    def changed(texts: pa.Array) -> pa.Array:
        """The new text, or null where nothing was found."""
        rows = []
        for t in texts:
            text = t.as_py() or ""
            spans = find_spans(text)
            rows.append(redact_text(text, spans) if spans else None)
        return pa.array(rows, pa.string())

    return docs.withColumn(text_col, F.coalesce(changed(F.col(text_col)), F.col(text_col)))
