"""Fingerprints of documents whose likeness is the weighted Jaccard similarity of their words.

A text is the bag of its words, each weighted by how often it occurs.  Consistent weighted
sampling draws ``SAMPLES`` times from the bag: a word of weight ``w`` stands for the units
``(word, 1)`` to ``(word, w)``, and every draw takes the unit that comes first in an order of its
own.  Two bags draw the same unit with probability ``sum(min(w, v)) / sum(max(w, v))``, so the
share of equal draws estimates this similarity with a standard error of about
``0.5 / sqrt(SAMPLES)`` at most.

One hash of a unit names a draw and the unit's place in the order of that draw.  A draw that no
unit of the text names orders all units by a hash for this draw alone.  Those places come after
all named ones, so texts of any length agree on the order.  A text of some hundred words thus
needs little more than one hash for each word, whatever the number of draws.

A fingerprint has ``MARK`` hexadecimal digits for each draw, from the hash of the drawn unit.  Texts
with equal word counts have equal fingerprints.  A text without words (NULL, empty, white space)
has ``NO_WORDS``, which is like itself and unlike every other.

Words are runs of characters other than space and ``\\x09-\\x0D``, with ``A-Z`` in lower case.
Rows are independent: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAW_BITS = 6
SAMPLES = 1 << DRAW_BITS
MARK = 4
NO_WORDS = "-" * (SAMPLES * MARK)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _changes(i: Column, of: Callable[[Column], Column]) -> Column:
    """Whether ``of`` differs between position ``i`` and the one before; the first position has none before."""
    return ~of(i - 1).eqNullSafe(of(i))


def word_hashes(text: Column) -> Column:
    """The sorted hashes of all words, repeated ones too."""
    plain = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase + "\t\n\v\f\r", ascii_lowercase + " " * 5)
    hashes = F.transform(F.split(plain, " "), lambda word: F.xxhash64(word))
    return F.sort_array(F.array_remove(hashes, F.xxhash64(F.lit(""))))  # nothing stands between two spaces


def _units(words: Column) -> Column:
    """The sorted hashes of all units, from sorted hashes of at least one word."""
    starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: _changes(i, lambda at: F.get(words, at)))

    def of(starts: Column) -> Column:
        def run(start: Column, k: Column) -> Column:
            last = F.coalesce(F.get(starts, k + 1), F.size(words)) - 1
            several = F.transform(F.sequence(start, last), lambda i: F.xxhash64(F.get(words, i), i - start))
            return F.when(last == start, F.array(F.xxhash64(F.get(words, start), F.lit(0)))).otherwise(several)
        return F.flatten(F.transform(starts, run))

    return F.sort_array(_bound(starts, of))


def _drawn(units: Column) -> Column:
    """The hash that each draw takes, in order of the draws, from the sorted hashes of the units."""
    draw = lambda unit: F.shiftright(unit, 64 - DRAW_BITS).cast("int")  # from -SAMPLES / 2, as hashes have a sign
    leading = F.filter(units, lambda _, i: _changes(i, lambda at: draw(F.get(units, at))))

    def first_of_all(k: Column) -> Column:
        first = F.array_min(F.transform(units, lambda unit: F.xxhash64(unit, k)))
        return F.shiftleft(k.cast("long"), 64 - DRAW_BITS).bitwiseOR(F.shiftrightunsigned(first, DRAW_BITS))

    def completed(leading: Column) -> Column:
        draws = F.sequence(F.lit(-SAMPLES // 2), F.lit(SAMPLES // 2 - 1))
        others = F.transform(F.array_except(draws, F.transform(leading, draw)), first_of_all)
        return F.when(F.size(leading) == SAMPLES, leading).otherwise(F.sort_array(F.concat(leading, others)))

    return _bound(leading, completed)


def _marks(drawn: Column) -> Column:
    """The last ``MARK`` digits of every hash: what the order of the units leaves open."""
    return F.lower(F.array_join(F.transform(drawn, lambda unit: F.right(F.lpad(F.hex(unit), 16, "0"), F.lit(MARK))), ""))


def with_fingerprints(docs: DataFrame, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint ``out`` of every whole text."""
    return docs.withColumn(out, _bound(word_hashes(F.col(text_col)), lambda words: F.when(
        F.size(words) > 0, _marks(_bound(_units(words), _drawn))).otherwise(F.lit(NO_WORDS))))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal draws of two fingerprints, from 0 to 1."""
    mark = lambda of, i: F.substring(of, i * MARK + 1, F.lit(MARK))
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: mark(a, i) == mark(b, i)))
    return F.when(a.isNotNull() & b.isNotNull(), equal / F.lit(float(SAMPLES)))
