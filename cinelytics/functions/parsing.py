"""Strict text-to-number rules for incoming fields.

Spark's own casts are lenient (they accept ``nan``, ``4.0d``, tabs and a
trailing ``.0`` for doubles), so every rule here is a regular expression
checked on the JVM, followed by ``try_cast`` for the range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optional sign, digits, an optional fraction and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
# Infinity spelled inf or infinity in any case, with an optional sign.
INFINITY_PATTERN = r"^[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trimmed(c: str | Column) -> Column:
    """The text with surrounding space characters removed."""
    return F.trim(_col(c))


def strict_long(c: str | Column) -> Column:
    """64-bit integer from text, or NULL when absent or not a valid integer."""
    t = space_trimmed(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def strict_double(c: str | Column) -> Column:
    """Double from decimal or infinity text, or NULL when absent or invalid (NaN too)."""
    t = space_trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN) | t.rlike(INFINITY_PATTERN), t.try_cast("double"))
