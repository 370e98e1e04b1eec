"""Licences named in texts: notice phrases and identifier tags.

One Aho-Corasick pass over a text's words finds every notice phrase and every
``SPDX-License-Identifier`` tag. The expression after a tag is put in order by a shunting-yard
parser and evaluated: which licences it names, and whether a user who accepts ``permitted``
licences may use the text. ``A or B`` needs one side, ``A and B`` both; ``A with exception`` is as
free as ``A``. Notices without a tag count as joined by *and*. A licence is labelled by its family, but
permitted by its full name: who accepts ``cc-by`` doesn't accept ``cc-by-nc``, and a notice that goes on
with "NC" or "NonCommercial" means the latter.

Defined results for odd rows: a null text counts as empty and has no words, places or labels, a
null ``permitted`` and the score 0; an expression that can't be parsed names nothing; equal texts
get equal results. An input column named like the added one is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence outright, with its label.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices that stand for a licence.
NOTICES = {
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
TAG = "spdx license identifier"
TAG_LINE = re.compile(r"SPDX-License-Identifier\s*:[ \t]*([^\r\n]*)", re.I)
TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
PERMITTED = frozenset({"apache", "bsd", "cc-by", "mit"})
#: Identifiers of one family share its label.
FAMILIES = re.compile(r"(agpl|lgpl|gpl|apache|mit|cc-by|bsd|mpl)(?![a-z])")
#: What a Creative Commons notice may add, as it stands in texts and in identifiers.
CC_TERMS = {"nc": "non ?commercial|nc", "nd": "no ?derivatives|no ?derivs|nd", "sa": "share ?alike|sa"}
CC_TERM = re.compile("|".join(f"(?P<{term}>{words})" for term, words in CC_TERMS.items()))
CC_ADDED = re.compile(rf"(?: (?:{'|'.join(CC_TERMS.values())})(?= ))+")
VERSION = re.compile(r"-[0-9].*")
BINDING = {"or": 1, "and": 2, "with": 3}
#: ASCII characters that part words.
NOT_WORDS = {*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)}
SPACED = bytes(0x20 if i in NOT_WORDS else i for i in range(256))
KIND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("places", pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))),
        ("labels", pa.list_(pa.string())),
        ("expressions", pa.list_(pa.string())),
        ("permitted", pa.bool_()),
        ("score", pa.float64()),
    ]
)
SCHEMA = (
    "struct<n_words:bigint,places:array<struct<phrase:string,label:string,word:bigint>>,"
    "labels:array<string>,expressions:array<string>,permitted:boolean,score:double>"
)


@lru_cache(maxsize=1)
def _phrases() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*NAMES, *NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def label_of(identifier: str) -> str:
    """The label of a licence identifier: its family's, or itself in lower case."""
    family = FAMILIES.match(identifier.lower())
    return family[1] if family else identifier.lower()


def full_name(identifier: str) -> str:
    """What must be permitted to use a licence: its label, for Creative Commons with all terms."""
    label = label_of(identifier)
    return VERSION.sub("", identifier.lower()) if label == "cc-by" else label


def _notice_name(label: str, following: re.Match | None) -> str:
    """The full name of a notice's licence, given the terms that follow it."""
    if label != "cc-by" or not following:
        return label
    return "-".join([label, *(m.lastgroup for m in CC_TERM.finditer(following[0]))])


def _postfix(expression: str) -> Iterator[str]:
    """A licence expression with each operator after its operands (shunting yard)."""
    waiting: list[str] = []
    operand_next, at = True, 0
    while m := TOKEN.match(expression, at):
        token, word = m[1], m[1].lower()
        if operand_next != (token == "(" or word not in (*BINDING, ")")):
            break  # what follows is a comment's end or prose
        at = m.end()
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                yield waiting.pop()
            if not waiting:
                return
            waiting.pop()
        elif word in BINDING:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[word]:
                yield waiting.pop()
            waiting.append(word)
            operand_next = True
        else:
            yield token
            operand_next = False
    yield from (x for x in reversed(waiting) if x != "(")


def evaluate(expression: str, permitted: Collection[str] = PERMITTED) -> tuple[set[str], bool | None]:
    """The labels that a licence expression names, and whether the permitted ones satisfy it."""
    values: list[tuple[set[str], bool]] = []
    for token in _postfix(expression):
        if token not in BINDING:
            label = label_of(token)
            values.append(({label}, full_name(token) in permitted))
        elif len(values) < 2:
            return set(), None
        else:
            (right, right_ok), (left, left_ok) = values.pop(), values.pop()
            if token == "with":
                values.append((left, left_ok))
            else:
                values.append((left | right, left_ok or right_ok if token == "or" else left_ok and right_ok))
    return values[0] if len(values) == 1 else (set(), None)


def scan_text(text: bytes, permitted: Collection[str]) -> tuple:
    """The fields of ``SCHEMA`` for one UTF-8 text."""
    words = text.lower().translate(SPACED).split()
    spaced = b" ".join([b"", *words, b""]).decode("latin-1")
    places, names, tagged, word, seen = [], set(), False, 0, 0
    for at, phrase in sorted((last - len(p) - 1, p) for last, p in _phrases().iter(spaced)):
        word += spaced.count(" ", seen, at)
        seen = at
        if phrase == TAG:
            tagged = True
        else:
            label = NAMES.get(phrase) or NOTICES[phrase]
            places.append((phrase, label, word))
            names.add(_notice_name(label, CC_ADDED.match(spaced, at + 1 + len(phrase))))
    labels, allowed = {label for _, label, _ in places}, []
    expressions = TAG_LINE.findall(text.decode()) if tagged else []
    for expression in expressions:
        named, ok = evaluate(expression, permitted)
        labels |= named
        allowed += [] if ok is None else [ok]
    if not allowed:
        allowed = [name in permitted for name in names]
        score = 1 - 0.5 ** len(places)
    else:
        score = 1.0
    return len(words), places, sorted(labels), expressions, all(allowed) if allowed else None, score


def scan_licenses(
    docs: DataFrame, text_col: str = "text", into: str = "licenses", permitted: Collection[str] = PERMITTED
) -> DataFrame:
    """Add ``into``: word count, places (phrase, label, index of its first word), labels,
    tagged expressions, ``permitted`` and a score from 0 (no sign of a licence) to 1 (a tag)."""
    allowed = frozenset(permitted)

    @F.arrow_udf(SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        names = [f.name for f in KIND]
        rows = [dict(zip(names, scan_text(t.as_py(), allowed), strict=True)) for t in texts.cast(pa.binary())]
        for row in rows:
            row["places"] = [{"phrase": p, "label": label, "word": w} for p, label, w in row["places"]]
        return pa.array(rows, KIND)

    return docs.withColumn(into, scan(F.coalesce(F.col(text_col), F.lit(""))))
