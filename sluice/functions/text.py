"""Tokenizers as Spark column expressions.

A word character is an ASCII letter, digit or ``_``; everything else separates
tokens.  So ``café`` gives ``caf`` and ``it's`` gives ``it`` and ``s``.

Two token flavours exist:

* *words*: every maximal run of word characters, in order.  Empty pieces never
  appear.
* *raw tokens*: the pieces a regex split at ``[^A-Za-z0-9_]+`` keeps, which is
  the words plus a leading ``""`` when the text is empty, or when it starts
  with separators and still holds a word character (``"--a b"`` gives
  ``["", "a", "b"]``, ``"--"`` gives nothing).

Both are single JVM expressions, so tokenizing stays inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_RUN = "[A-Za-z0-9_]+"
STARTS_WITH_SEPARATORS_THEN_WORD = "^[^A-Za-z0-9_]+[A-Za-z0-9_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Array of word-character runs of ``text``; NULL for NULL text."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_RUN), F.lit(0))


def lower_words(text: Column | str) -> Column:
    """Words of the Unicode-lower-cased text."""
    return words(F.lower(_col(text)))


def raw_tokens(text: Column | str) -> Column:
    """Split pieces of ``text`` keeping the leading empty piece (see module doc)."""
    t = _col(text)
    keeps_empty = (t == F.lit("")) | t.rlike(STARTS_WITH_SEPARATORS_THEN_WORD)
    return F.when(keeps_empty, F.array_prepend(words(t), F.lit(""))).otherwise(words(t))


def lower_raw_tokens(text: Column | str) -> Column:
    """Raw tokens of the Unicode-lower-cased text."""
    return raw_tokens(F.lower(_col(text)))


def length_route(word: Column | str, threshold: int = 5) -> Column:
    """``overFive`` for tokens longer than ``threshold``, ``equalFive`` at it, else ``main``."""
    n = F.length(_col(word))
    return (F.when(n > threshold, F.lit("overFive"))
            .when(n == threshold, F.lit("equalFive"))
            .otherwise(F.lit("main")))
