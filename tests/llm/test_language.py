from __future__ import annotations

import math
import random
import re

import pytest

from cinetally.llm import language
from cinetally.llm.language import _sample, identify, learn_languages

#: Made-up languages: each builds words from its own syllables.
SYLLABLES = {"xa": ["ka", "tor", "mi", "sel"], "xb": ["ün", "schra", "gel", "wo"], "xc": ["ción", "lla", "que", "ro"]}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, lang, rng.randint(3, 60)), lang) for lang in SYLLABLES for _ in range(80)]
    rows += [("ka tor", "xa")] * 300 + [(None, "xa"), ("text", None), ("", "xb")]
    return learn_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_unseen_texts(spark, model):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, 12), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    found = identify(spark.createDataFrame(rows, "doc_id long, text string, language string"), model, into="found").collect()
    assert sum(r.found.lang == r.language for r in found) >= 118
    assert all(0 <= r.found.score <= 1 for r in found)
    assert not any(r.found.rejected for r in found)


def test_odd_texts(spark, model):
    rows = [(None,), ("",), ("12 $$ 3",), ("Привет, как твои дела сегодня",), ("ka tor mi " * 200_000,)]
    found = [r.language for r in identify(spark.createDataFrame(rows, "text string"), model).collect()]
    assert [(f.lang, f.score, f.rejected) for f in found[:3]] == [("und", 0.0, True)] * 3
    assert found[3].rejected and found[3].lang in SYLLABLES
    assert found[4].lang == "xa" and not found[4].rejected


def test_one_letter_is_enough(spark, model):
    rows = [(t,) for t in ("a", "5a", "é", "中", " x ", "ß.", "5", "", "-", None)]
    found = [r.language.lang for r in identify(spark.createDataFrame(rows, "text string"), model).collect()]
    assert [lang != "und" for lang in found] == [True] * 6 + [False] * 4


def test_counts_dont_depend_on_blocks(monkeypatch):
    text = "Ab, c1de  fg!é " * 5
    whole = [x.tolist() for x in language.ngram_counts(text)]
    letters = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
    assert sum(whole[1]) == 2 * len(letters) - 3  # every pair and triple once
    for block in (1, 2, 3, 7):
        monkeypatch.setattr(language, "BLOCK", block)
        assert [x.tolist() for x in language.ngram_counts(text)] == whole


def test_nearest_centroid_by_a_plain_loop(model):
    rng = random.Random(6)
    for text in [sentence(rng, lang, n) for lang in SYLLABLES for n in (1, 4, 30)]:
        weights = {b: math.log1p(n) * model.idf[b] for b, n in zip(*map(list, language.ngram_counts(text)), strict=True)}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        near = [sum(w * float(model.centroids[b, k]) for b, w in weights.items()) / norm for k in range(len(model.owners))]
        best = max(range(len(near)), key=near.__getitem__)
        lang, score, _ = model.classify(text)
        assert lang == model.languages[model.owners[best]] and score == pytest.approx(near[best], abs=1e-5)


def test_nothing_labelled(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    assert identify(docs, learn_languages(docs)).first().language.lang == "und"
    assert identify(docs.limit(0), learn_languages(docs.limit(0))).count() == 0


def test_copies_dont_crowd_out_other_texts(spark):
    rng = random.Random(3)
    texts = [sentence(rng, "xa", 12) for _ in range(50)]
    rows = [(t, "xa") for t in texts] + [("ka tor mi", "xa")] * 5000
    taken = _sample(spark.createDataFrame(rows, "text string, lang string"), 100).collect()
    assert {r.text for r in taken} == {*texts, "ka tor mi"}


def test_one_short_text_doesnt_let_long_foreign_ones_pass(spark):
    rng = random.Random(4)
    rows = [(sentence(rng, lang, rng.randint(20, 60)), lang) for lang in SYLLABLES for _ in range(80)]
    rows += [("Brö.", "xb"), ("Vy.", "xa"), ("Wu.", "xc")]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    # A made-up language that shares one syllable with each of the others.
    foreign = ["ka", "gel", "que", "pim", "dof", "hux", "zeb", "nij", "vap"]
    long = [" ".join("".join(rng.choices(foreign, k=2)) for _ in range(40)) for _ in range(20)]
    short = [sentence(rng, lang, words) for lang in SYLLABLES for words in (1, 2, 3, 5) for _ in range(5)]
    assert all(model.classify(text)[2] for text in long)
    assert not any(model.classify(text)[2] for text in short)
