"""Benchmark questions in training texts, also with other numbers and names.

Texts are brought to a template: numbers, names (capitalised words inside a sentence) and units
after a number become typed placeholders, and a run of one type becomes a single one. Windows of
``WINDOW`` template words are then joined with those of the benchmark by their hash. A capitalised
word that opens a sentence may be a name or not, so windows that hold one are hashed under both
readings. In scripts without spaces between words, such as Chinese, Japanese and Thai, each letter
counts as a word.

Items that differ only in such values, and agree in which of them are equal, have one template. They
are joined once, as one group, however many they are.

Matches of a document and a template that lie on one diagonal (equal distance between both
positions) belong to one passage. Its slots must be consistent: the same value in the item always
stands for the same value in the document. Diagonals a few words apart are one passage with words
added or dropped. A template counts as leaked if ``min_share`` of it is covered. Windows that
hold an item's own values are copied word for word; if they cover that much by themselves, the
template is leaked whatever the other slots hold.

Before the join, the documents' windows go through a bitmap of the benchmark's hashes. Its size is
fixed, so it can be sent to all tasks however large the benchmark is; it lets false matches pass,
which the join drops, but never loses one.

Defined results for odd rows: null and empty texts match nothing, nor do items shorter than a
window; rows that repeat, or that share an id, are judged by their own text, and equal rows give
one result; results for documents without an id have a null id.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinetally.llm.bitmaps import hash_bitmap, in_bitmap
from cinetally.session import materialize

WINDOW = 5
MIN_SHARE = 0.8
#: Diagonals at most so many words apart belong to one passage.
MAX_SHIFT = 3
#: Words that are units when they follow a number.
UNITS = frozenset(
    "cents cm days dollars euros feet g grams hours inches kg kilograms kilometers km l liters m meters"
    " miles minutes ml mm months pounds seconds tons weeks yards years".split()
)
WORD, CAPITALISED, NUMBER, END, UNIT = range(5)
KIND_MASK = 7
PLACEHOLDERS = {CAPITALISED: 8, NUMBER: 16, UNIT: 24}
#: Distinct words that a task remembers before it starts afresh.
MAX_KNOWN = 1 << 17
SCHEMA = "struct<length:int,windows:array<struct<hash:bigint,at:int,named:boolean,slots:array<string>>>>"


def _spacing() -> bytes:
    """ASCII marks become white space, but those that end sentences become full stops."""
    table = bytearray(range(256))
    for i in range(128):
        if not chr(i).isalnum() and chr(i) not in ".'-":
            table[i] = 0x2E if chr(i) in "!?" else 0x20
    return bytes(table)


SPACING = _spacing()
#: In UTF-8, the letters of Thai and Lao, Burmese, Khmer, and Chinese and Japanese with their marks.
UNSPACED = re.compile(
    rb"\xe0[\xb8-\xbb][\x80-\xbf]|\xe1(?:[\x80-\x81]|\x82(?=[\x80-\x9f])|[\x9e-\x9f])[\x80-\xbf]"
    rb"|\xe3[\x80-\x83\x90-\xbf][\x80-\xbf]|[\xe4-\xe9][\x80-\xbf]{2}|\xef[\xa4-\xab][\x80-\xbf]"
    rb"|\xef\xbc[\x81-\x8f\x9a-\xa0]|\xef\xbd[\xa1-\xbf]|\xef\xbe[\x80-\x9f]|\xf0[\xa0-\xbf][\x80-\xbf]{2}"
)
#: Bytes that begin none of these letters.
NEVER_UNSPACED = bytes({*range(256)} - {0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0})


class _Words(dict):
    """For each word, a hash of its lower case with the word's kind in the last bits."""

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace").strip(".'-")
        lowered = text.lower()
        if not text:
            kind = END
        elif text[0].isdigit():
            kind = NUMBER
        elif lowered in UNITS:
            kind = UNIT
        elif len(text) > 1 and text[0].isupper() and not text.isupper():
            kind = CAPITALISED
        else:
            kind = WORD
        value = (xxhash.xxh64_intdigest(lowered) >> 1) & ~KIND_MASK | kind
        if len(self) >= MAX_KNOWN:
            self.clear()
        self[word] = value
        return value


@lru_cache(maxsize=1)
def _words() -> _Words:
    return _Words()


def _window_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for k in range(WINDOW):
        hashes = (hashes ^ codes[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def template_windows(text: bytes, bitmap: np.ndarray | None = None) -> tuple[int, list[tuple[int, int, bool, list[str]]]]:
    """Template length, and ``hash, position, named, slot values`` of the windows that the bitmap knows.

    ``named`` windows read the capitalised words that open their sentences as names.
    """
    if text.translate(None, NEVER_UNSPACED):  # much faster than a search
        text = UNSPACED.sub(rb" \g<0> ", text)
    words = (text.translate(SPACING) + b" ").replace(b". ", b" . ").split()
    codes = np.fromiter(map(_words().__getitem__, words), np.int64, len(words))
    kinds = codes & KIND_MASK
    ends = kinds == END
    opens = np.ones(len(words), bool)  # whether a word begins a sentence
    opens[1:] = ends[:-1]
    places = np.flatnonzero(~ends)
    kinds, codes, opens = kinds[places], codes[places] & ~KIND_MASK, opens[places]
    after_number = np.zeros(len(places), bool)
    after_number[1:] = kinds[:-1] == NUMBER
    slots = (kinds == NUMBER) | (kinds == CAPITALISED) & ~opens | (kinds == UNIT) & after_number
    names = (kinds == CAPITALISED) & opens
    kinds = np.where(slots, kinds, WORD)
    for kind, code in PLACEHOLDERS.items():
        codes[kinds == kind] = code
    repeats = np.zeros(len(places), bool)
    repeats[1:] = slots[1:] & (kinds[1:] == kinds[:-1]) & ~opens[1:]
    heads = np.flatnonzero(~repeats)
    codes, slots, names = codes[heads].view(np.uint64), slots[heads], names[heads]
    length = len(heads)
    if length < WINDOW:
        return length, []
    limits = np.append(places[heads], len(words))
    starts = np.arange(length - WINDOW + 1)
    found = []
    for named in (False, True):
        if named:  # only windows that read differently
            if not names.any():
                break
            upto = np.concatenate([[0], np.cumsum(names)])
            starts = np.flatnonzero(upto[WINDOW:] > upto[:-WINDOW])
            slots = slots | names
            codes = np.where(names, np.uint64(PLACEHOLDERS[CAPITALISED]), codes)
        hashes = _window_hashes(codes, starts)
        upto = np.concatenate([[0], np.cumsum(slots)])
        chosen = upto[starts + WINDOW] - upto[starts] < WINDOW  # placeholders alone say nothing
        if bitmap is not None:
            chosen &= in_bitmap(bitmap, hashes)
        for i in np.flatnonzero(chosen).tolist():
            at = int(starts[i])
            values = [
                b" ".join(w for w in words[limits[j] : limits[j + 1]] if w != b".").decode("utf-8", "replace").strip(".'-")
                for j in range(at, at + WINDOW)
                if slots[j]
            ]
            found.append((int(hashes[i].view(np.int64)), at, named, values))
    return length, found


def _with_windows(rows: DataFrame, text_col: str, bitmap: np.ndarray | None) -> DataFrame:
    """``rows`` with ``_template``, the struct of ``SCHEMA``."""
    shared = None if bitmap is None else rows.sparkSession.sparkContext.broadcast(bitmap)
    window = pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("named", pa.bool_()), ("slots", pa.list_(pa.string()))])

    @F.arrow_udf(SCHEMA)
    def cut(texts: pa.Array) -> pa.Array:
        known = None if shared is None else shared.value
        found = [template_windows(t.as_py(), known) for t in texts.cast(pa.binary())]
        windows = [[{"hash": h, "at": i, "named": n, "slots": s} for h, i, n, s in w] for _, w in found]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in found], pa.int32()), pa.array(windows, pa.list_(window))], ["length", "windows"]
        )

    return rows.withColumn("_template", cut(F.coalesce(F.col(text_col), F.lit(""))))


def _covered(places: str) -> Column:
    """How many words the windows at these sorted places cover."""
    return F.aggregate(
        places,
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
        lambda seen, at: F.struct(
            at.alias("last"), (seen["words"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("words")
        ),
    )["words"]


def _templates(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """``item, template, key`` of every item with a window; items with one key have one template."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    windows = F.col("_template.windows")
    named = F.filter(windows, lambda w: w["named"])
    same_in_both = F.filter(windows, lambda w: ~w["named"] & ~F.array_contains(named["at"], w["at"]))
    values = F.flatten(F.concat(same_in_both, named)["slots"])
    pattern = F.transform(values, lambda v: F.array_position(values, v))  # which slots hold equal values
    key = F.xxhash64("_template.length", same_in_both["hash"], named["hash"], pattern)
    return (
        _with_windows(items, "text", None)
        .where(F.size("_template.windows") > 0)
        .select("item", F.col("_template").alias("template"), key.alias("key"))
    )


def template_members(
    benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``<item_col>, template_id`` of every item that can be found; ``template_id`` is the least item of its template."""
    items = _templates(benchmark, item_col, text_col)
    least = items.groupBy("key").agg(F.min("item").alias("template_id"))
    return items.join(least, "key").select(F.col("item").alias(item_col), "template_id").distinct()


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """``<id_col>, text_hash, <item_col>, share, verbatim`` for each document and template leaked into it.

    ``<item_col>`` is the least item of the template; :func:`template_members` lists all. ``share`` is the
    part of the template that the passage covers, without slots that are inconsistent; ``verbatim`` tells
    whether its numbers, names and units are an item's own. ``text_hash`` is the ``xxhash64`` of the
    document's text.
    """
    items = materialize(_templates(benchmark, item_col, text_col))
    windows = F.explode("template.windows").alias("w")
    templates = (
        items.groupBy("key").agg(F.min("item").alias("item"), F.any_value("template").alias("template"))
        .select("key", "item", F.col("template.length").alias("length"), windows)
        .select("key", "item", "length", "w.hash", "w.named", F.col("w.at").alias("item_at"), F.col("w.slots").alias("item_slots"))
    )
    own = (
        items.select("key", windows)
        .select("key", F.col("w.named").alias("named"), F.col("w.at").alias("item_at"), F.col("w.slots").alias("doc_slots"))
        .distinct()
        .withColumn("is_copy", F.lit(True))
    )
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    found = (
        _with_windows(texts, "text", hash_bitmap(templates))
        .where(F.size("_template.windows") > 0)
        .select("doc", F.xxhash64("text").alias("text_hash"), F.explode("_template.windows").alias("w"))
        .select("doc", "text_hash", "w.hash", "w.named", F.col("w.at").alias("doc_at"), F.col("w.slots").alias("doc_slots"))
    )
    pair = ["doc", "text_hash", "key", "item", "length"]

    def consistent(values: str) -> Column:
        return F.size(values) == F.size(F.array_distinct(F.col(values)["item_slots"]))

    def values(rows: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(rows)))

    both = F.arrays_zip("item_slots", "doc_slots")
    diagonals = (
        found.join(templates, ["hash", "named"])
        .join(own, ["key", "named", "item_at", "doc_slots"], "left")
        .withColumn("diagonal", F.col("doc_at") - F.col("item_at"))
        .groupBy(*pair, "diagonal")
        .agg(
            F.collect_set("item_at").alias("places"),
            F.collect_set(F.when(~F.col("named"), F.col("item_at"))).alias("plain_places"),
            F.collect_set(F.when(F.col("is_copy"), F.col("item_at"))).alias("copied"),
            values(both).alias("values"),
            values(F.when(~F.col("named"), both)).alias("plain_values"),
        )
        # Words that open a sentence and are no names must not spoil the rest.
        .withColumn(
            "consistent",
            F.when(consistent("values"), F.col("places")).when(consistent("plain_values"), F.col("plain_places")).otherwise(F.slice("places", 1, 0)),
        )
        .where((F.size("consistent") > 0) | (F.size("copied") > 0))
    )
    along = Window.partitionBy(*pair).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT, F.lit(True))
    merged = lambda places: F.sort_array(F.array_distinct(F.flatten(F.collect_list(places))))
    passages = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("passage", F.sum("apart").over(along))
        .groupBy(*pair, "passage")
        .agg(*[merged(c).alias(c) for c in ("places", "consistent", "copied")])
        .withColumn("verbatim", _covered("copied") == _covered("places"))
    )
    return (
        passages.withColumn("share", F.greatest(_covered("consistent"), _covered("copied")) / F.col("length"))
        .where(F.col("share") >= min_share)
        .groupBy("doc", "text_hash", "key", "item")
        .agg(F.max("share").alias("share"), F.max("verbatim").alias("verbatim"))
        .select(F.col("doc").alias(id_col), "text_hash", F.col("item").alias(item_col), "share", "verbatim")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that a benchmark item leaked into.

    Documents are told apart by their text, so rows without an id are judged like any other.
    """
    leaks = leaked_items(docs, benchmark, **options).select("text_hash").distinct()
    text = F.col(options.get("text_col", "text"))
    return docs.join(leaks, F.xxhash64(text) == leaks["text_hash"], "left_anti")
