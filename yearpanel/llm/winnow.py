"""Document fingerprints by winnowing.

A text's words are hashed in rolling groups of ``GRAM``. Of every ``WINDOW``
successive hashes the smallest is kept, the rightmost one when several tie, with its
position. Any passage of ``GRAM + WINDOW - 1`` words that two texts share therefore
leaves a common entry in both fingerprints, and passages under ``GRAM`` words leave
none. All steps are built-in array functions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 8
#: An entry is one number: the hash above, below it the position counted downwards,
#: so that the smallest entry is the smallest hash at its rightmost position.
POSITION_BITS = 24
_LAST = (1 << POSITION_BITS) - 1
#: Characters of scripts that put no spaces between words.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """Entries of a text's fingerprint, in text order (array of long).

    Words are split at white space and compared in lower case. In scripts without spaces
    between words, such as Chinese or Thai, every character is a word. A text with fewer than
    ``GRAM`` words is one group; null, empty and blank texts have no entries. Equal
    texts have equal fingerprints.
    """
    lower = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(lower.rlike(_UNSPACED), F.regexp_replace(lower, f"({_UNSPACED})", " $1 ")).otherwise(lower)
    words = F.filter(F.split(spaced, r"\s+"), lambda w: w != "")

    def grams(hashes):
        groups = F.greatest(F.size(hashes) - (GRAM - 1), F.least(F.size(hashes), F.lit(1)))
        return F.transform(
            F.slice(hashes, 1, groups),
            lambda first, i: F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, GRAM)])
            .bitwiseAND(F.lit((1 << 63) - 1 - _LAST))
            .bitwiseOR(_LAST - i),
        )

    def least(step, entries):
        return F.transform(entries, lambda x, i: F.least(x, F.get(entries, i + step)))

    def windows(entries):
        smallest, step = entries, 1
        while step < WINDOW:
            smallest = _let(smallest, partial(least, step))
            step *= 2
        count = F.greatest(F.size(entries) - (WINDOW - 1), F.least(F.size(entries), F.lit(1)))
        return F.array_distinct(F.slice(smallest, 1, count))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(_let(hashes, grams), windows)


def positions(entries: Column) -> Column:
    """Word positions of the entries."""
    return F.transform(entries, lambda x: F.lit(_LAST) - x.bitwiseAND(F.lit(_LAST)))


def hashes(entries: Column) -> Column:
    """Distinct hashes of the entries, without positions."""
    return F.array_distinct(F.transform(entries, lambda x: F.shiftright(x, POSITION_BITS)))


def as_text(entries: Column) -> Column:
    """The entries in hexadecimal, in text order, joined by spaces."""
    return F.array_join(F.transform(entries, lambda x: F.lower(F.hex(x))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of both (see ``hashes``) that both have; two empty
    fingerprints are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)
