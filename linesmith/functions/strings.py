"""Text helpers with exact, documented semantics for raw record lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a classic Java-style trim strips from both ends
# (spaces, tabs, carriage returns and other control characters).
_LOW_CHARS = r"[\x00-\x20]"


def drop_trailing_cr(c: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def cut(c: Column, start: int, end: int) -> Column:
    """Positions ``start``..``end`` (1-based, inclusive); NULL when the text is shorter than ``end``."""
    return F.when(F.length(c) >= end, c.substr(start, end - start + 1))


def char_at(c: Column, pos: int) -> Column:
    """The character at 1-based ``pos``; NULL when the text is shorter."""
    return cut(c, pos, pos)


def control_trim(c: Column) -> Column:
    """Strip every character from U+0000 to U+0020 at both ends; inner text is kept."""
    return F.regexp_replace(c, rf"^{_LOW_CHARS}+|{_LOW_CHARS}+\z", "")


def is_blank(c: Column) -> Column:
    """True when the text holds nothing but characters up to U+0020."""
    return c.rlike(rf"^{_LOW_CHARS}*\z")


_DIGITS = "0123456789"


def only_digits(c: Column) -> Column:
    """True when the text is non-empty and made only of ASCII digits (no regular expression)."""
    return (F.length(c) > 0) & (F.translate(c, _DIGITS, "") == "")


def is_integer_text(c: Column) -> Column:
    """An optional ``+``/``-`` sign followed by one or more ASCII digits, nothing else."""
    signed = c.startswith("+") | c.startswith("-")
    body = F.when(signed, c.substr(F.lit(2), F.length(c))).otherwise(c)
    return only_digits(body)


def strict_long(c: Column) -> Column:
    """Optional sign then ASCII digits, within signed 64 bits; anything else is NULL."""
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def strict_int(c: Column) -> Column:
    """Optional sign then ASCII digits, within signed 32 bits; anything else is NULL."""
    return F.when(is_integer_text(c), c.try_cast("int"))


def all_digits(c: Column, n: int) -> Column:
    """True when the text is exactly ``n`` ASCII digits."""
    return (F.length(c) == n) & (F.translate(c, _DIGITS, "") == "")


def split_dropping_trailing(c: Column, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep``; drop trailing empty tokens.

    Leading and inner empty tokens stay.  An empty text gives one empty token
    and a text made only of separators gives no token at all, the convention
    of the classic ``String.split`` that the word and listening jobs rely on.
    """
    sep_re = re.escape(sep)
    stripped = F.regexp_replace(c, rf"(?:{sep_re})+\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep_re, -1))
    )


def split_keep_all(c: Column, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep``, keeping every empty field."""
    return F.split(c, re.escape(sep), -1)


def field(tokens: Column, i: int) -> Column:
    """Token ``i`` (0-based) of an array, NULL when absent."""
    return F.get(tokens, i)


def glob_to_regex(pattern: str) -> str:
    """Translate a path glob into an anchored Java regular expression.

    ``*`` matches any run of characters other than ``/``, ``?`` one such
    character, ``{a,b}`` either alternative; every other character matches
    itself, case-sensitively.
    """
    out = []
    depth = 0
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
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
    if depth:
        raise ValueError(f"unbalanced braces in glob {pattern!r}")
    return "^" + "".join(out) + r"\z"


def base_name(c: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(c, r"([^/]*)\z", 1)
