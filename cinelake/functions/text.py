"""Text helpers: substring search with SQL ILIKE semantics, and previews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIKE_SPECIAL = "%_\\"


def like_term(term: str) -> str:
    """Normalise a search term for a LIKE pattern.

    `%` and `_` stay wildcards and a backslash escapes the next character.
    A backslash before an ordinary character just means that character, so
    it is dropped; a trailing backslash means a literal backslash.
    """
    out, i = [], 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            if i + 1 == len(term):
                out.append("\\\\")
            elif term[i + 1] in _LIKE_SPECIAL:
                out.append(term[i : i + 2])
                i += 1
            else:
                out.append(term[i + 1])
                i += 1
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def contains_pattern(term: str) -> str:
    return "%" + like_term(term) + "%"


def contains(column: Column | str, term: str) -> Column:
    """Case-insensitive `column ILIKE '%term%'`; NULL never matches."""
    col = F.col(column) if isinstance(column, str) else column
    return col.ilike(contains_pattern(term))


def preview(text: Column, width: int = 200) -> Column:
    """The text itself if it has at most `width` characters, else a cut one with '...'."""
    return F.when(F.char_length(text) <= width, text).otherwise(F.concat(F.substring(text, 1, width), F.lit("...")))


def short_preview(text: Column, width: int = 100) -> Column:
    """The first `width` characters (all if shorter), always followed by '...'."""
    return F.concat(F.substring(text, 1, width), F.lit("..."))
