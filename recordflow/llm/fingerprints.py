"""Compact fingerprints of texts, whose likeness estimates how many word shingles they share.

One hash function maps every shingle of ``SHINGLE`` words to 64 bits. The top bits choose
one of ``BINS`` bins, and each bin keeps its smallest hash (one-permutation MinHash). An
empty bin borrows from a filled one that a hash of the bin's own number picks, so two texts
borrow alike (optimal densification). A fingerprint holds the lowest four bits of every
bin, one hexadecimal digit each. Unequal bins agree in these bits once in 16 times, which
the estimate takes off again.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordflow.llm.expressions import let, text_words

SHINGLE = 5
BINS = 256
_SHIFT = 64 - (BINS - 1).bit_length()
_CHANCE = 1 / 16
TRIES = 4


def _bin(value: Column) -> Column:
    """Bins in the order of their hashes, which are signed."""
    return (F.shiftright(value, _SHIFT) + BINS // 2).cast("int")


def _shingle_hashes(text: Column) -> Column:
    """Sorted hashes of all shingles; a shorter text is one shingle, and one without words has none."""
    words = F.transform(text_words(F.lower(text)), lambda w: F.xxhash64(w))
    return let(words, lambda w: F.sort_array(F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - (SHINGLE - 1), F.least(F.size(w), F.lit(1)))),
        lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, SHINGLE)]))))


def _bins(hashes: Column) -> Column:
    """The smallest hash of every bin in order, null for an empty bin. ``hashes`` are sorted, so
    those that open a bin are its smallest."""
    lowest = F.filter(hashes, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(hashes, i - 1))))
    none = F.lit(None).cast("bigint")
    return let(lowest, lambda low: F.concat(
        F.array_repeat(none, _bin(F.get(low, F.lit(0)))),
        F.flatten(F.transform(low, lambda x, i: F.concat(F.array(x), F.array_repeat(
            none, F.coalesce(_bin(F.get(low, i + 1)), F.lit(BINS)) - _bin(x) - 1))))))


def _digits(bins: Column) -> Column:
    """The lowest four bits of every bin as digits. In texts of few shingles all tries of an empty bin can
    fail; then the filled bin whose number hashes lowest together with the bin's lends its hash."""
    def last(i: Column) -> Column:
        filled = F.filter(bins, lambda x: x.isNotNull())
        return F.array_min(F.transform(filled, lambda x: F.struct(F.xxhash64(i, _bin(x)), x.alias("x"))))["x"]

    tries = lambda i: [F.get(bins, F.pmod(F.xxhash64(i, F.lit(n)), F.lit(BINS)).cast("int")) for n in range(TRIES)]
    return F.transform(bins, lambda x, i: F.hex(F.coalesce(x, *tries(i), last(i)).bitwiseAND(F.lit(15))))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: ``BINS`` hexadecimal digits, or an empty string for a null
    and for a text without words. Case plays no part. Equal texts have equal fingerprints."""
    return let(_shingle_hashes(F.coalesce(text, F.lit(""))), lambda hashes: F.when(F.size(hashes) == 0, "").otherwise(
        let(_bins(hashes), lambda bins: F.lower(F.array_join(_digits(bins), "")))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the shingle sets of two fingerprints. Two empty
    fingerprints are alike, an empty one is unlike all others, and a null gives null."""
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, 1) == F.substring(b, i, 1)))
    return (F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0)
            .when(a.isNotNull() & b.isNotNull(), F.greatest((equal / BINS - _CHANCE) / (1 - _CHANCE), F.lit(0.0))))
