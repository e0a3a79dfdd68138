"""Order MinHash fingerprints: text likeness that follows edit distance.

A text is seen as its k-mers of words, each numbered by how many equal ones came before it.
A hash spreads them over bins and ranks them there. Each bin contributes its two lowest
k-mers as one value, hashed in the order in which they stand in the text. A bin agrees in
two texts only if both have the two k-mers in the same order, so moved text counts as
changed, which plain MinHash can't tell.

Everything is an expression over one row: no shuffle, and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .staging import count_at_or_below, let

#: Words of a k-mer.
KMER_WORDS = 3
#: A k-mer is a long: hash bits above (the first six name its bin), its place in the text below.
_PLACE = (1 << 28) - 1
_HASH = ~_PLACE


def _hash(x: Column) -> Column:
    return x.bitwiseAND(F.lit(_HASH))


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, 58)


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text``: an array<bigint> of at most 64 numbers below 2**32, one for each
    bin in use. Only a text without words, null included, has an empty one; a text of fewer
    words than a k-mer has one k-mer of them all."""

    def kmers(words: Column) -> Column:
        first = F.slice(words, 1, F.greatest(F.size(words) - (KMER_WORDS - 1), F.least(F.size(words), F.lit(1))))
        following = lambda i: [F.get(words, i + n) for n in range(1, KMER_WORDS)]
        return F.transform(first, lambda w, i: _hash(F.xxhash64(w, *following(i))).bitwiseOR(F.least(i, F.lit(_PLACE)).cast("bigint")))

    def numbered(ordered: Column) -> Column:
        """Equal k-mers lie together; each is hashed anew with its number among them."""

        def number(x: Column, i: Column) -> Column:
            first = (i == 0) | (_hash(x) != _hash(F.get(ordered, i - 1)))
            before = count_at_or_below(ordered, i, _hash(x) - 1)
            earlier = F.when(first, F.lit(0)).otherwise(i - before)
            return _hash(F.xxhash64(_hash(x), earlier)).bitwiseOR(x.bitwiseAND(F.lit(_PLACE)))

        return F.transform(ordered, number)

    def lowest_two(ranked: Column) -> Column:
        return F.filter(ranked, lambda x, i: (i < 2) | (_bin(x) != _bin(F.get(ranked, i - 2))))

    def pairs(lowest: Column) -> Column:
        def pair(x: Column, i: Column) -> Column:
            other = F.get(lowest, i + 1)
            place = lambda k: k.bitwiseAND(F.lit(_PLACE))
            both = (
                F.when(other.isNull() | (_bin(other) != _bin(x)), F.xxhash64(_hash(x)))
                .when(place(x) < place(other), F.xxhash64(_hash(x), _hash(other)))
                .otherwise(F.xxhash64(_hash(other), _hash(x)))
            )
            opens = (i == 0) | (_bin(x) != _bin(F.get(lowest, i - 1)))
            return F.when(opens, F.shiftleft(_bin(x), 26).bitwiseOR(F.shiftrightunsigned(both, 38)))

        return F.filter(F.transform(lowest, pair), lambda x: x.isNotNull())

    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    hashed = let(F.transform(words, lambda w: F.xxhash64(w)), kmers)
    return let(F.sort_array(let(F.sort_array(hashed), numbered)), lambda ranked: let(lowest_two(ranked), pairs))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins in use in which two fingerprints agree, 0 to 1; 1 if both are empty."""
    bins = lambda f: F.transform(f, lambda x: F.shiftrightunsigned(x, 26))
    used = F.size(a) + F.size(b) - F.size(F.array_intersect(bins(a), bins(b)))
    return F.when(used == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / used)


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as eight hex digits for each of its numbers."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")
