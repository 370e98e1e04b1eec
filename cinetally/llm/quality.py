"""Line-first cleaning of web text.

Each line is judged on its own, and lines that fail are removed. A document is rejected if that
takes away more than ``max_lost`` of its characters. The rules for a line:

* punctuation: it holds the end of a sentence, is not littered with symbols, and doesn't shout
  with doubled marks. A long line that just goes on in the next one is part of a wrapped paragraph,
  where one end of a sentence is enough. Thai and Lao have no such mark and need none;
* navigation: it isn't a row of short entries between bars, bullets or arrows;
* boilerplate: it has none of the phrases that sites put on every page.

Everything is built from Spark's own functions. Defined results for odd rows: a null text counts
as empty; a text without words keeps nothing and is rejected; lines without words are neither
judged nor counted; equal texts get equal results; input columns named like added ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Western marks count before white space only, as in "3.5"; those of other scripts always do.
SENTENCE_END = r"[.!?…][\"'”’»)\]]*(\s|$)|[。！？।॥؟۔።։။។།]"
UNMARKED_SCRIPTS = r"[\x{0E01}-\x{0EFF}]{3}"
#: After a line break: 40 characters of running text without an end came before it, and text follows.
RUNNING_ON = (
    r"(?<=[^\n|•·›»#*$%&<>]{40}\n)(?<![.!?…。！？।॥؟۔።։။។།][\"'”’»)\]]{0,2}\n)[\p{L}\p{N}\"'“‘«(]"
)
NOT_BLANK = r"[^\x20\x09-\x0D]"
DOUBLED_MARKS = r"[!?]{2}"
SEPARATORS = r"[|•·›»]"
#: Phrases that mark a line as page furniture.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "skip to content",
    "terms of service",
    "terms of use",
)
MAX_LOST = 0.5


def _without(text: Column, pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text, pattern, ""))


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, after as many underscores as set it apart from the columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.filter(F.split(text, WORD_BREAK), lambda w: w != "")


def repeated_window_words(words_col: str, window: int = 3) -> Column:
    """How many words lie in a window of words that the text has at least twice.

    Windows are compared by a 64-bit hash. They are sorted by it, so equal ones are neighbours,
    and each repeated window then adds the words that the one before it did not cover.
    """
    w = F.col(words_col)
    starts = F.slice(w, 1, F.greatest(F.size(w) - (window - 1), F.lit(0)))
    hashed = F.transform(
        starts,
        lambda first, i: F.struct(
            F.xxhash64(first, *[F.get(w, i + k) for k in range(1, window)]).alias("hash"), i.alias("at")
        ),
    )

    def repeated(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda x, i: (F.get(ordered, i - 1)["hash"] == x["hash"]) | (F.get(ordered, i + 1)["hash"] == x["hash"]),
        )
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    # The array of one element gives the sorted windows a name, so they are sorted once.
    places = F.transform(F.array(F.sort_array(hashed)), repeated)[0]
    covered = F.aggregate(
        places,
        F.struct(F.lit(-window).alias("last"), F.lit(0).alias("words")),
        lambda seen, at: F.struct(
            at.alias("last"), (seen["words"] + F.least(F.lit(window), at - seen["last"])).alias("words")
        ),
    )
    return covered["words"]


def line_passes(line: Column, sentence_ends: Column) -> Column:
    """Whether one line of text is kept, given whether its paragraph holds the end of a sentence."""
    length = F.char_length(line)
    symbols = length - _without(line, SYMBOLS)
    entries = length - _without(line, SEPARATORS)
    doubled = length - _without(line, DOUBLED_MARKS)
    lowered = F.lower(line)
    furniture = lowered.rlike("|".join(BOILERPLATE))
    return (
        (sentence_ends | line.rlike(UNMARKED_SCRIPTS))
        & (symbols * 10 <= length)
        & (doubled * 20 <= length)
        & ((entries < 2) | (entries * 40 <= length))
        & ~furniture
    )


def clean_lines(docs: DataFrame, text_col: str = "text", max_lost: float = MAX_LOST) -> DataFrame:
    """Add ``cleaned``, the text without failing lines, ``lost``, the share of characters that
    went with them, and ``accepted``."""
    def lines_of(paragraph: Column) -> Column:
        lines = F.filter(F.split(paragraph, "\n"), lambda line: line.rlike(NOT_BLANK))
        return F.struct(lines.alias("lines"), paragraph.rlike(SENTENCE_END).alias("ends"))

    def passing(paragraph: Column) -> Column:
        return F.filter(paragraph["lines"], lambda line: line_passes(line, paragraph["ends"]))

    text = F.coalesce(F.col(text_col), F.lit(""))
    # Splitting at a plain line break is much faster, and enough for texts that aren't wrapped.
    wrapped = text.rlike(rf"\n{RUNNING_ON}")
    paragraphs = F.when(wrapped, F.split(text, rf"\n(?!{RUNNING_ON})")).otherwise(F.split(text, "\n"))
    parts, whole, kept = (_unused(docs, name) for name in ("_paragraphs", "_lines", "_kept"))
    judged = (
        docs.withColumn(parts, F.transform(paragraphs, lines_of))
        .withColumn(whole, F.flatten(F.col(parts)["lines"]))
        .withColumn(kept, F.flatten(F.transform(parts, passing)))
    )

    def size(column: str) -> Column:
        return F.char_length(F.array_join(column, ""))

    lost = F.when(F.size(whole) == 0, 1.0).otherwise(1 - size(kept) / F.greatest(size(whole), F.lit(1)))
    return (
        judged.withColumn("cleaned", F.array_join(kept, "\n"))
        .withColumn("lost", lost)
        .withColumn("accepted", F.col("lost") <= max_lost)
        .drop(parts, whole, kept)
    )


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines`` and ``n_repeat_words``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_BLANK))
    listed, lines = _unused(docs, "_words"), _unused(docs, "_worded")
    return (
        docs.withColumn(listed, words(text))
        .withColumn(lines, worded)
        .withColumn("n_words", F.size(listed).cast("long"))
        .withColumn("word_chars", _without(text, WORD_BREAK).cast("long"))
        .withColumn("n_symbols", (F.char_length(text) - _without(text, SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
        .withColumn("n_repeat_words", repeated_window_words(listed).cast("long"))
        .drop(listed, lines)
    )
