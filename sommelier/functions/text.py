"""Column expressions for cleaning text and parsing delimited fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation rather than in Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  "n/a", "0,73" and " 5" do not match.
# \A and \z anchor at the very start and end of the text (Java's $ would
# also match before a final line break).
DECIMAL_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
WHOLE_PATTERN = r"\A[+-]?[0-9]+\z"

# One delimited field after a leading ';': either a "-quoted field (with ""
# as an escaped quote, which may hold ';' or line breaks) or plain text, in which
# quotes are text too.  The possessive parts keep the matcher from recursing once
# per character.
FIELD_PATTERN = r';("(?:[^"]++|"")*+"(?=;|\z)|[^;]*)'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize(c: str | Column) -> Column:
    """Delete every double quote and turn every space (U+0020) into '_'.

    Nothing else changes: other white space, a trailing carriage return,
    byte-order marks and case stay.  Applying it twice equals applying it
    once.
    """
    return F.translate(_col(c), ' "', "_")


def repair_name(c: str | Column) -> Column:
    """Repair a header name: drop quotes and a leading byte-order mark, and
    turn spaces into underscores.  Case is kept; nothing is trimmed."""
    return sanitize(F.regexp_replace(_col(c), "^" + BYTE_ORDER_MARK, ""))


def strip_cr(c: str | Column) -> Column:
    """A physical line without the carriage return of a CRLF ending."""
    return F.regexp_replace(_col(c), "\r\\z", "")


def split_fields(c: str | Column) -> Column:
    """Split one ';'-delimited record into its raw fields, honouring quotes.

    Missing trailing fields are simply absent; an empty field is ''.
    """
    return F.regexp_extract_all(F.concat(F.lit(";"), _col(c)), F.lit(FIELD_PATTERN), 1)


def unquote(c: str | Column) -> Column:
    """Remove the enclosing quotes of a quoted field and unescape ``""``."""
    c = _col(c)
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    inner = F.regexp_replace(c.substr(F.lit(2), F.length(c) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(c)


def trimmed(c: str | Column) -> Column:
    """The field without surrounding spaces."""
    return F.trim(_col(c))


def is_decimal(c: str | Column) -> Column:
    """True when the text is a decimal number (no surrounding spaces)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: str | Column) -> Column:
    """The value of a field as double after trimming spaces, else null."""
    t = trimmed(c)
    return F.when(is_decimal(t), t.try_cast("double"))


def whole_in_range(value: Column, low: int, high: int) -> Column:
    """True when a double is a whole number within [low, high]."""
    return (value == F.floor(value)) & (value >= F.lit(low)) & (value <= F.lit(high))
