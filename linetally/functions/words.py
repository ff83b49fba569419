"""Word and numeronym expressions for the text corpus.

A line is cleaned by deleting every character that is not an ASCII letter
or one of the six whitespace characters, then lower-cased.  Words are the
runs between space, tab, LF, CR and FF; a vertical tab survives cleaning
but does not separate words, so it stays inside a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.functions.javatext import WHITESPACE

# Characters removed before tokenizing: all but ASCII letters and whitespace.
_DROPPED = "[^a-zA-Z" + WHITESPACE + "]"
# Word separators: space, tab, LF, CR, FF (no vertical tab).
WORD_SEPARATORS = r"[ \t\n\r\f]+"


def cleaned_text(line: Column) -> Column:
    """Lower-cased line with everything but ASCII letters and whitespace deleted."""
    return F.lower(F.regexp_replace(line, _DROPPED, ""))


def raw_word_array(line: Column) -> Column:
    """Split the cleaned line at separators; may hold empty strings at the ends."""
    return F.split(cleaned_text(line), WORD_SEPARATORS)


def numeronym(word: Column) -> Column:
    """First character, the decimal number length - 2, last character.

    Only meaningful for words of length >= 3 ('internationalization' -> 'i18n').
    """
    return F.concat(
        F.substring(word, 1, 1),
        (F.length(word) - 2).cast("string"),
        F.substring(word, -1, 1),
    )
