"""Column expressions that read text the way the rating jobs' line formats require.

The export and hand-off formats were defined by Java programs, so "trim", "split" and
"is a number" mean what ``String.trim``, ``String.split``, ``Double.parseDouble`` and
``Integer.parseInt`` mean. Spark's built-ins differ in small ways (``trim`` strips only
spaces, ``split`` keeps trailing empty fields, casts accept ``inf`` and ``nan``), so each
helper here is a short composition of native Spark expressions that closes the gap.
Everything stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

import re
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters String.trim() removes from both ends: every code point up to U+0020.
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x21))

# Double.parseDouble grammar (after trimming): optional sign, then NaN, Infinity, a decimal
# literal with optional exponent, or a hexadecimal literal with a binary exponent; the last
# two may carry one float/double suffix. \z anchors at the true end of the text.
RATING_LITERAL = (
    r"^[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)\z"
)

# Integer.parseInt grammar: optional sign, then one or more Unicode decimal digits.
INT_LITERAL = r"^[+-]?\p{Nd}+\z"


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, built from the Unicode database."""
    source, target = [], []
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        value = unicodedata.decimal(char, None)
        if value is not None and not ("0" <= char <= "9"):
            source.append(char)
            target.append(str(value))
    return "".join(source), "".join(target)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_tables()


def java_trim(col: Column | str) -> Column:
    """String.trim(): strip every character up to U+0020 from both ends."""
    return F.trim(_col(col), F.lit(TRIM_CHARACTERS))


def java_split(col: Column | str, delimiter: str) -> Column:
    """String.split(delimiter) for a one-character delimiter: trailing empty fields are dropped.

    A line made only of delimiters gives one empty field instead of none; every caller
    needs at least two fields, so both forms classify the same.
    """
    if len(delimiter) != 1:
        raise ValueError("java_split takes a single-character delimiter")
    return F.split(F.rtrim(_col(col), F.lit(delimiter)), re.escape(delimiter))


def field(fields: Column, position: int) -> Column:
    """1-based field of a split line, or null when the line is shorter."""
    return F.get(fields, position - 1)


def is_rating_literal(text: Column | str) -> Column:
    """True when the (already trimmed) text is a number Double.parseDouble accepts."""
    return _col(text).rlike(RATING_LITERAL)


def parse_rating(text: Column | str) -> Column:
    """Double value of a rating literal, or null when the text is not one."""
    text = _col(text)
    return F.when(is_rating_literal(text), text.try_cast("double"))


def parse_int32(text: Column | str) -> Column:
    """Integer.parseInt: signed 32-bit value of a decimal literal in any script, else null."""
    text = _col(text)
    ascii_digits = F.translate(text, _DIGITS_FROM, _DIGITS_TO)
    return F.when(text.rlike(INT_LITERAL), ascii_digits.try_cast("int"))


def title_of(name: Column | str) -> Column:
    """Title a like count is keyed by: the name cut just after its last ')', then trimmed.

    Null when the name holds no ')'. Using the last bracket keeps inner parentheses
    (``Ten (Dix) (2002)``) and genres that end in one (``(no genres listed)``).
    """
    name = _col(name)
    tail = F.substring_index(name, ")", -1)
    head = F.substring(name, F.lit(1), F.length(name) - F.length(tail))
    return F.when(name.contains(")"), java_trim(head))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
