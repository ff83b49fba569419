"""Text rules of the JVM string and number parsers that the line formats assume.

The raw files were written for readers that use ``String.trim``,
``String.split`` on ``\\s+``, ``Integer.parseInt`` and ``Double.parseDouble``.
These helpers state those rules as Spark column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters that the JVM regex class \s matches: space, tab, LF,
# vertical tab, form feed and carriage return.
WHITESPACE = r" \t\n\x0B\f\r"

# String.trim removes every character up to and including U+0020 at both ends.
_TRIM_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Integer text: optional sign and ASCII digits (range is checked by the cast).
INT_TEXT = r"^[+-]?[0-9]+\z"

# Number text accepted as a double: optional sign, then NaN, Infinity, or
# digits with an optional decimal point and an optional exponent.
DOUBLE_TEXT = r"^[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"


def java_trim(c: Column) -> Column:
    """Strip all characters <= U+0020 from both ends (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(c, _TRIM_EDGES, "")


def is_int32(c: Column) -> Column:
    """True when ``c`` is a signed 32-bit integer written in ASCII digits."""
    return F.coalesce(c.rlike(INT_TEXT) & c.try_cast("int").isNotNull(), F.lit(False))


def parse_int32(c: Column) -> Column:
    """The integer value of ``c``, or NULL when ``is_int32`` is false."""
    return F.when(is_int32(c), c.try_cast("int"))


def is_double(c: Column) -> Column:
    """True when ``c`` is a number in the accepted double syntax."""
    return F.coalesce(c.rlike(DOUBLE_TEXT) & c.try_cast("double").isNotNull(), F.lit(False))


def parse_double(c: Column) -> Column:
    """The double value of ``c`` (NaN and infinities included), or NULL when invalid."""
    return F.when(is_double(c), c.try_cast("double"))


def int64_digits(c: Column) -> Column:
    """Delete every non-digit and read the rest as a 64-bit integer.

    ``"1 h 30 min"`` gives 130; no digits or an overflow give NULL.
    """
    return F.regexp_replace(c, "[^0-9]", "").try_cast("bigint")
