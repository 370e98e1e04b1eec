"""Films that are listed under differently spelled titles.

Titles are compared by the pairs of neighbouring letters in their words, without case, accents and word
order. Two titles are alike if they share enough of these pieces and have the same digits (years and
parts of a series must agree).

The join compares no title with all others. To share a part ``s`` of all their pieces, two titles must have
one of their rarest pieces in common: of ``n`` pieces, the ``n - ceil(s * n) + 1`` rarest are enough. Titles
meet on those and on their digits, and only if their numbers of pieces allow the similarity. Equal titles are
compared once, however many films bear them.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinetally.session import materialize


def letters_of(title: str) -> str:
    """``title`` in lower case without accents, and with one space for each run of other characters."""
    plain = (c for c in unicodedata.normalize("NFD", title.lower()) if unicodedata.category(c) != "Mn")
    return " ".join("".join(c if c.isalpha() else " " for c in plain).split())


def title_part(movie_name: Column) -> Column:
    """A name up to its last comma, which the genres follow; all of it without one."""
    return F.when(movie_name.contains(","), F.regexp_extract(movie_name, "(?s)^(.*),", 1)).otherwise(movie_name)


def _pieces(letters: Column) -> Column:
    """The distinct pairs of neighbouring characters in each word and the spaces around it."""
    padded = F.concat(F.lit(" "), letters, F.lit(" "))
    pairs = F.transform(F.sequence(F.lit(1), F.char_length(padded) - 1), lambda i: F.substring(padded, i, F.lit(2)))
    return F.when(letters == "", F.array().cast("array<string>")).otherwise(F.array_distinct(pairs))


def title_pieces(titles: DataFrame) -> DataFrame:
    """``title, digits, pieces`` of every distinct title that has letters; rare pieces come first."""

    @F.arrow_udf("string")
    def letters(values: pa.Array) -> pa.Array:
        return pa.array([letters_of(v.as_py()) for v in values], pa.string())

    cut = (
        titles.where("title is not null")
        .select("title")
        .distinct()
        .select("title", F.regexp_replace("title", "[^0-9]", "").alias("digits"), letters(F.col("title")).alias("letters"))
        .select("title", "digits", F.explode(_pieces(F.col("letters"))).alias("piece"))
    )
    cut = materialize(cut)
    counts = cut.groupBy("piece").agg(F.count("*").alias("n"))
    return (
        cut.join(counts, "piece")
        .groupBy("title", "digits")
        .agg(F.sort_array(F.collect_list(F.struct("n", "piece")))["piece"].alias("pieces"))
    )


def alike_titles(titles: DataFrame, at_least: float) -> DataFrame:
    """``title, other, similarity`` for every two different titles that are alike, once in each direction."""
    cut = materialize(title_pieces(titles))
    size = F.size("pieces")
    enough = size - F.ceil(F.lit(at_least) * size - 1e-9).cast("int") + 1
    rare = cut.select("title", "digits", size.alias("size"), F.explode(F.slice("pieces", F.lit(1), enough)).alias("piece"))
    other = rare.select(F.col("title").alias("other"), "digits", F.col("size").alias("other_size"), "piece")
    near = F.least("size", "other_size") >= F.lit(at_least) * F.greatest("size", "other_size") - 1e-9
    met = rare.join(other, ["digits", "piece"]).where((F.col("title") < F.col("other")) & near).select("title", "other").distinct()
    pieces = cut.select("title", "pieces")
    shared = F.size(F.array_intersect("pieces", "other_pieces"))
    found = (
        met.join(pieces, "title")
        .join(pieces.toDF("other", "other_pieces"), "other")
        .select("title", "other", (shared / (F.size("pieces") + F.size("other_pieces") - shared)).alias("similarity"))
        .where(F.col("similarity") >= at_least)
    )
    return found.union(found.select("other", "title", "similarity"))


def similar_titles(films: DataFrame, at_least: float = 0.7) -> DataFrame:
    """Pairs of ``films`` (``catalogue, movie_id, movie_name``) whose titles are alike but not equal.

    Film a comes first by catalogue, then by movie id.
    """
    listed = materialize(films.select("catalogue", "movie_id", title_part(F.col("movie_name")).alias("title")))
    a = listed.select(*[F.col(c).alias(f"{c}_a") for c in listed.columns])
    b = listed.select(*[F.col(c).alias(f"{c}_b") for c in listed.columns])
    pairs = alike_titles(listed, at_least).toDF("title_a", "title_b", "similarity")
    same = F.col("catalogue_a") == F.col("catalogue_b")
    in_order = (F.col("catalogue_a") < F.col("catalogue_b")) | same & (F.col("movie_id_a") < F.col("movie_id_b"))
    return pairs.join(a, "title_a").join(b, "title_b").where(in_order).select(*a.columns, *b.columns, "similarity")
