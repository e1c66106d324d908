"""File-name patterns for selecting received files."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_to_regex(pattern: str) -> str:
    """Translate a glob into an anchored regular expression.

    ``*`` matches within one path segment, ``**`` across segments, ``?`` one
    character other than ``/``, ``[...]`` a character class, ``[!...]`` any other character and
    ``{a,b}`` either alternative.
    """
    if not isinstance(pattern, str) or not pattern:
        raise ValueError(f"invalid file pattern: {pattern!r}")
    out, i, depth = [], 0, 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            if pattern.startswith("**", i):
                out.append(".*")
                i += 2
                continue
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            end = pattern.find("]", i + 1)
            if end < 0:
                raise ValueError(f"unclosed character class in {pattern!r}")
            members = pattern[i + 1 : end].replace("\\", "\\\\")
            out.append("[^" + members[1:] + "]" if members.startswith("!") else "[" + members + "]")
            i = end
        elif ch == "{":
            depth += 1
            out.append("(?:")
        elif ch == "}" and depth:
            depth -= 1
            out.append(")")
        elif ch == "," and depth:
            out.append("|")
        else:
            out.append(re.escape(ch))
        i += 1
    if depth:
        raise ValueError(f"unclosed brace in {pattern!r}")
    return "^" + "".join(out) + "$"


def matches(column: str | Column, pattern: str | None) -> Column:
    """True when the file name matches the glob (everything when None)."""
    if pattern is None:
        return F.lit(True)
    c = F.col(column) if isinstance(column, str) else column
    return c.rlike(glob_to_regex(pattern))
