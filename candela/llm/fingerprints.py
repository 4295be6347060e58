"""Document fingerprints by one-permutation MinHash, in built-in functions only.

A text's five-word shingles are hashed once. The top 8 bits of a hash choose
one of 256 bins and each bin keeps its smallest hash. An empty bin borrows
from a full one, chosen by hashes of the bin numbers alone (optimal
densification), so two texts borrow alike. The low 4 bits of each bin are kept:
256 bins make a string of 256 hexadecimal digits.

The share of equal digits of two fingerprints, corrected for digits that agree
by chance (1 in 16), estimates the Jaccard similarity of the shingle sets with
a standard error of about 0.03.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from candela.llm.words import SPACES, lower_ascii

BINS, BIN_SHIFT, TRIES = 256, 56, 4
EMPTY = (1 << BIN_SHIFT) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _shingle_hashes(text: Column, words: int) -> Column:
    split = F.split(F.regexp_replace(lower_ascii(text), f"^{SPACES}|{SPACES}$", ""), SPACES)
    return _let(
        F.transform(split, lambda w: F.xxhash64(w)),
        lambda w: F.when(
            F.size(w) >= words,
            F.transform(F.sequence(F.lit(0), F.size(w) - words), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(words)])),
        ).otherwise(F.array(F.xxhash64(w))),
    )


def _fullness(slot: Column) -> Column:
    """Null for an empty bin, else its value."""
    return F.nullif(slot.bitwiseAND(F.lit(EMPTY)), F.lit(EMPTY))


def _dense(bins: Column) -> Column:
    """One low digit for each bin; empty bins take a full bin's."""
    full = F.filter(bins, lambda x: _fullness(x).isNotNull())

    def digit(x: Column, i: Column, full: Column) -> Column:
        tries = [_fullness(F.get(bins, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int"))) for t in range(TRIES)]
        # Those still empty take the full bin whose number hashes lowest with theirs.
        rest = F.array_min(F.transform(full, lambda y: F.shiftleft(F.shiftright(F.xxhash64(F.shiftright(y, BIN_SHIFT), i), 4), 4).bitwiseOR(y.bitwiseAND(F.lit(15)))))
        return F.coalesce(_fullness(x), *tries, rest).bitwiseAND(F.lit(15))

    return _let(full, lambda f: F.transform(bins, lambda x, i: digit(x, i, f)))


def fingerprint(text: Column, words: int = 5) -> Column:
    """The fingerprint of a text; null counts as empty.

    A text with fewer than ``words`` words has its whole word sequence as its
    only shingle, so all texts without words share one fingerprint. A-Z count
    as lower case, and the kind and number of spaces doesn't matter.
    """
    marks = F.array(*[F.lit(((b - BINS // 2) << BIN_SHIFT) | EMPTY) for b in range(BINS)])
    hashes = _shingle_hashes(F.coalesce(text, F.lit("")), words)
    # Each bin holds a mark above all its hashes, so its first entry in order is its minimum or says that it is empty.
    ordered = F.sort_array(F.concat(hashes, marks))
    bins = _let(ordered, lambda s: F.filter(s, lambda x, i: (i == 0) | (F.shiftright(x, BIN_SHIFT) != F.shiftright(F.get(s, i - 1), BIN_SHIFT))))
    return _let(bins, lambda b: F.array_join(F.transform(_dense(b), lambda d: F.lower(F.hex(d))), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the texts behind two fingerprints."""
    equal = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda same: same))
    chance = 1 / 16
    return F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))
