"""Quote-aware field splitting for the movie catalogue CSV lines.

The catalogue reader splits a line at every comma that is followed by an
even number of double quotes, keeps the quotes inside the fields, and then
drops fields that are exactly empty.  Positions are counted after that
removal, so an empty field shifts the later columns to the left.

``FIELD`` finds the same non-empty fields in one linear pass: a field is a
maximal run of characters other than comma and quote, and of quoted
sections.  For a line with an odd number of quotes, a comma splits exactly
when it would split the line with one extra quote in front, so the line is
matched with that quote added and the quote is removed from field 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A non-empty CSV field: runs of non-comma, non-quote characters and quoted
# sections, matched possessively so the scan stays linear.
FIELD = r'(?:[^,"]++|"[^"]*+")++'


def has_odd_quotes(line: Column) -> Column:
    """True when the line holds an odd number of double quotes."""
    return (F.length(line) - F.length(F.translate(line, '"', ""))) % 2 == 1


def csv_fields(line: Column) -> Column:
    """Array of the non-empty fields of ``line``, quotes kept.

    Field 0 still carries the added quote for odd-quote lines; drop its
    first character when ``has_odd_quotes(line)``.
    """
    padded = F.when(has_odd_quotes(line), F.concat(F.lit('"'), line)).otherwise(line)
    return F.regexp_extract_all(padded, F.lit(FIELD), 0)

