"""Checks on JSON text that Spark's JSON reader leaves implicit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits, optional fraction
# and exponent.  JSON numbers re-serialised by Spark also match it.
DECIMAL_TEXT_REGEX = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white-space characters trimmed around JSON text: space, tab, line feed,
# carriage return, form feed and vertical tab.
JSON_WHITE_SPACE = " \t\n\r\f\x0b"


def is_json_object(text) -> Column:
    """True when the text is one JSON object with double-quoted keys and nothing else, false otherwise (never null).

    Spark's JSON functions stop after the first value and accept single
    quotes, so ``{"a": 1}}``, ``{"a": 1}, {"a": 2}`` and ``{'a': 1}`` would
    otherwise pass.  As the first element of an array that holds one more,
    the text must be read to its end, and as one value, for the array to
    have two.
    """
    t = _col(text)
    begins = F.btrim(t, F.lit(JSON_WHITE_SPACE)).rlike(r'^\{\s*["}]')
    return F.coalesce(begins & (F.json_array_length(F.concat(F.lit("["), t, F.lit(",1]"))) == 2), F.lit(False))


def trim_json_line(line) -> Column:
    """Drop surrounding white space and one trailing comma from a line.

    Tick files are JSON lines, or a bracketed array with a comma after each
    object; trimming makes the object lines of both shapes parseable alike.
    """
    return F.regexp_replace(_col(line), r"^\s+|\s*,?\s*$", "")


def is_blank(line) -> Column:
    """Empty or white-space-only text."""
    return _col(line).rlike(r"^\s*$")


def finite_number(text) -> Column:
    """The double value of decimal-number text when it is finite, else null."""
    t = _col(text)
    value = t.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(t.rlike(DECIMAL_TEXT_REGEX) & finite, value)
