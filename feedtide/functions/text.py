"""Text tokenization helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# In these patterns, whitespace means the space character and U+0009 to U+000D.
_WORD = r"\S++"
_EMPTY_FIRST_TOKEN = r"\A(?=\z|\s++\S)"


def words(text: Column | str) -> Column:
    """Split ``text`` on whitespace into non-empty words, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def tokens(text: Column | str) -> Column:
    """Tokenize for the title metric: words, plus one empty token if ``text`` is empty or whitespace precedes its first word."""
    return F.regexp_extract_all(text, F.lit(f"{_WORD}|{_EMPTY_FIRST_TOKEN}"), 0)


def terms(text: Column | str) -> Column:
    """Extract lowercase alphanumeric terms for use as model features."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]++"), 0)
