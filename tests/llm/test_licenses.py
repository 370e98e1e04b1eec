from __future__ import annotations

import random
import re

import pytest

from cinetally.llm.licenses import NAMES, PERMITTED, evaluate, scan_licenses, scan_text


@pytest.mark.parametrize(
    ("expression", "labels", "permitted"),
    [
        ("MIT", {"mit"}, True),
        ("GPL-2.0-only OR MIT", {"gpl", "mit"}, True),
        ("GPL-2.0-only AND MIT", {"gpl", "mit"}, False),
        ("MIT OR GPL-3.0 AND Apache-2.0", {"mit", "gpl", "apache"}, True),
        ("(MIT OR GPL-3.0) and GPL-2.0", {"mit", "gpl"}, False),
        ("GPL-2.0 WITH Classpath-exception-2.0 OR Zlib", {"gpl", "zlib"}, False),
        ("Apache-2.0 */", {"apache"}, True),
        ("CC-BY-4.0", {"cc-by"}, True),
        ("CC-BY-3.0-US", {"cc-by"}, True),
        ("CC-BY-NC-4.0", {"cc-by"}, False),
        ("CC-BY-ND-4.0", {"cc-by"}, False),
        ("CC-BY-NC-SA-4.0 OR MIT", {"cc-by", "mit"}, True),
        ("MIT AND", set(), None),
        ("", set(), None),
        (")", set(), None),
    ],
)
def test_expressions(expression, labels, permitted):
    assert evaluate(expression) == (labels, permitted)


def test_places_and_odd_texts(spark):
    texts = [
        "Licensed under the Apache License, MIT-license and MIT License; cc  BY-NC.",
        "permit license cc bye",
        "# SPDX-License-Identifier: MIT OR GPL-2.0\nGNU General Public License",
        None,
        "",
        "w " * 100_000 + "mit license mit license",
    ]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, labels int")
    found = [r.licenses for r in scan_licenses(docs).collect()]
    assert [(p.label, p.word) for p in found[0].places] == [("apache", 3), ("mit", 5), ("mit", 8), ("cc-by", 10)]
    assert (found[0].labels, found[0].permitted) == (["apache", "cc-by", "mit"], False)
    assert (found[1].n_words, found[1].places, found[1].labels, found[1].permitted) == (4, [], [], None)
    assert (found[2].labels, found[2].permitted, found[2].score) == (["gpl", "mit"], True, 1.0)
    assert [(f.n_words, f.score) for f in found[3:5]] == [(0, 0.0)] * 2
    assert [p.word for p in found[5].places] == [100_000, 100_002]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_notices_with_further_terms():
    texts = {
        "CC BY 4.0": True, "cc-by": True, "cc by nc": False, "CC BY-ND 4.0": False, "CC-BY-NC-SA": False,
        "Creative Commons Attribution 4.0": True, "Creative Commons Attribution-NonCommercial": False,
        "creative commons attribution no derivatives": False, "CC BY, ncurses": True,
    }
    for text, permitted in texts.items():
        assert scan_text(text.encode(), PERMITTED)[4] is permitted, text
    assert scan_text(b"cc by-nc", {"cc-by-nc"})[4] is True


def test_places_by_a_plain_search():
    rng = random.Random(2)
    parts = ["gnu", "general", "public", "license", "apache", "cc", "by", "mit", "Mit", "é", "-", ",", "lesser"]
    for _ in range(3000):
        text = " ".join(rng.choices(parts, k=rng.randint(0, 12)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        expected = sorted(
            (i, phrase) for phrase in NAMES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
        )
        count, places, *_ = scan_text(text.encode(), PERMITTED)
        assert count == len(words) and [(w, p) for p, _, w in places if p in NAMES] == expected
