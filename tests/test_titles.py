"""Films spelled differently, against a comparison of all pairs."""

from __future__ import annotations

import random
import re
import unicodedata
from itertools import combinations

import pytest

from cinetally.operators.titles import similar_titles
from cinetally.plans import tables


def pieces(title):
    plain = "".join(c for c in unicodedata.normalize("NFD", title.lower()) if unicodedata.category(c) != "Mn")
    words = re.findall(r"[^\W\d_]+", plain)
    return {f" {w} "[i : i + 2] for w in words for i in range(len(w) + 1)}


def plain_pairs(films):
    cut = []
    for catalogue, movie, name in films:
        title = name.rpartition(",")[0] if "," in name else name
        cut.append((catalogue, movie, title, pieces(title), re.sub("[^0-9]", "", title)))
    found = set()
    for a, b in combinations(sorted(cut, key=lambda f: f[:2]), 2):
        if a[2] != b[2] and a[4] == b[4] and a[3] and b[3]:
            similarity = len(a[3] & b[3]) / len(a[3] | b[3])
            if similarity >= 0.7:
                found.add((*a[:3], *b[:3], similarity))
    return found


def test_spellings(spark):
    names = ["Café Noir, The (1990),Drama", "the cafe noir (1990)", "CAFE NOIR THE (1990),War", "Café Noir, The (1991),Drama", "Café Noir, The (1990),War",
             "Café Noir - The (1990),", "1990", "", "(1990),Drama", "映画館 (1990),Drama", "映画館へ (1990),Drama", "Ö (2000)", "o (2000)"]
    films = [(rng, f"{i}", name) for i, name in enumerate(names) for rng in ("own", "partner")]
    found = similar_titles(spark.createDataFrame(films, "catalogue string, movie_id string, movie_name string"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_pairs(films)
    assert similar_titles(found.selectExpr("catalogue_a catalogue", "movie_id_a movie_id", "title_a movie_name").limit(0)).count() == 0


def test_random_misspellings(spark):
    rng = random.Random(4)
    words = ["harbour", "letters", "northern", "gale", "estuary", "the", "of", "paper", "orchard", "night"]
    films = []
    for i in range(400):
        text = [*" ".join(rng.sample(words, rng.randint(1, 4)))]
        for _ in range(rng.randint(0, 2)):
            text[rng.randrange(len(text))] = rng.choice("aeiou -")
        films.append(("own", f"{i}", f"{''.join(text)} ({rng.choice([1990, 1991])}),Drama"))
    found = similar_titles(spark.createDataFrame(films, "catalogue string, movie_id string, movie_name string")).collect()
    assert len(found) == len({tuple(r) for r in found}) > 100 and {tuple(r) for r in found} == plain_pairs(films)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_catalogues(spark, test_data, folder):
    path = f"{test_data}/{folder}"
    own = {("own", r.movie_id, r.movie_name) for r in tables.dedupe_movies(spark, path).collect()}
    found = {tuple(r) for r in tables.similar_titles(spark, path).collect()}
    assert {r for r in found if r[0] == r[3] == "own"} == plain_pairs(own)
