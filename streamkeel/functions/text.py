"""Splitting text the way ``String.split(regex)`` on the JVM does.

That split keeps leading and inner empty tokens and drops trailing ones, so an
empty string gives one empty token and a string made only of separators gives
none.  Spark's ``split`` keeps every empty token; stripping a trailing run of
separators first gives the same tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " "
# Runs of characters outside the ASCII word class [A-Za-z0-9_]; accented and
# other non-ASCII letters act as separators.
NON_WORD = "[^A-Za-z0-9_]+"
COMMA = ","


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(text: Column | str, separator: str) -> Column:
    """Tokens of ``text`` split on ``separator``, a character class or its run; trailing empty tokens dropped."""
    t = _col(text)
    # both patterns are tried from the text's first character only, so that a
    # long run anywhere in it takes linear time
    one = separator.removesuffix("+")
    separators_only = t.rlike(f"\\A{one}++\\z")
    up_to_last_token = F.regexp_extract(t, f"(?s)\\A.*(?!{one}).", 0)
    return F.when(separators_only, F.array().cast("array<string>")).otherwise(F.split(up_to_last_token, separator, -1))


def space_tokens(text: Column | str) -> Column:
    """Split on the single space U+0020 only; tabs and other blanks stay inside tokens."""
    return split_dropping_trailing(text, SPACE)


def nonword_tokens(text: Column | str) -> Column:
    """Split on runs of characters outside [A-Za-z0-9_]."""
    return split_dropping_trailing(text, NON_WORD)


def contains(text: Column | str, needle: str) -> Column:
    """Case-sensitive code-point substring test (byte substring on valid UTF-8)."""
    return _col(text).contains(F.lit(needle))


# UTF-8 sequences, with each byte written as the character of its number.
_VALID_UTF8 = (
    r"[\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


# What one U+FFFD stands for: an encoded surrogate, a sequence of several bytes that is cut short, or any other byte.
_INVALID_UTF8 = (
    r"\xED[\xA0-\xBF][\x80-\xBF]|\xE0[\xA0-\xBF]|[\xE1-\xEF][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]?|[\xF1-\xF3][\x80-\xBF]{1,2}|\xF4[\x80-\x8F][\x80-\xBF]?|[\x80-\xFF]"
)


def decode_utf8(value: Column | str) -> Column:
    """Decode message bytes as UTF-8; each invalid sequence becomes one U+FFFD."""
    text = _col(value).cast("string")
    one_by_one = F.decode(_col(value).cast("binary"), "ISO-8859-1")
    # step from one invalid sequence to the next; U+FFFD is the bytes EF BF BD
    mended = F.regexp_replace(one_by_one, rf"\G((?:{_VALID_UTF8})*+)(?:{_INVALID_UTF8})", "$1\u00ef\u00bf\u00bd")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(mended, "ISO-8859-1").cast("string"))
