"""Order MinHash fingerprints: how alike two texts are, order of words included.

A text is read as its pairs of neighbouring words (k-mers of words), each
numbered by its occurrence so that repeats count.  Every component of a
fingerprint picks the few k-mers that hash smallest after the component's own
shift of the hash space, puts them back into text order and hashes that tuple.
Moving words around changes the tuples even where the set of words stays the
same, so the share of equal components follows edit distance and not only the
words in common.

Everything is a Spark expression on one row.  NULL and empty texts share one
fingerprint; equal texts always have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.llm.columns import POSITION_MASK, high_bits, let, packed, position_of

COMPONENTS = 64
TUPLE = 2
_DIGITS = 4  # hexadecimal digits kept of each component


def _shifts(components: int) -> list[int]:
    """Starting points spread evenly over the signed 64-bit hash space, their position bits all set."""
    step = (1 << 64) // components
    return [((-(1 << 63) + j * step) & ~POSITION_MASK) | POSITION_MASK for j in range(components)]


def _numbered(kmers: Column) -> Column:
    """Sorted k-mer hashes with positions -> hashes of (k-mer, occurrence) with positions."""
    firsts = F.filter(
        F.transform(
            kmers,
            lambda x, i: F.when((i > 0) & (high_bits(x) == high_bits(F.get(kmers, i - 1))), F.lit(-1)).otherwise(i),
        ),
        lambda i: i >= 0,
    )

    def occurrences(starts: Column) -> Column:
        end = F.size(kmers)
        return F.flatten(
            F.transform(starts, lambda b, j: F.sequence(F.lit(0), F.coalesce(F.get(starts, j + 1), end) - b - 1))
        )

    return let(
        let(firsts, occurrences),
        lambda nth: F.transform(kmers, lambda x, i: packed(F.xxhash64(high_bits(x), F.get(nth, i)), position_of(x))),
    )


def fingerprint(text: Column, components: int = COMPONENTS, size: int = TUPLE) -> Column:
    """The fingerprint of a text as a string of hexadecimal digits."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", " " * 5), " ")
    kmers = let(words, lambda w: F.sort_array(F.transform(w, lambda x, i: packed(F.xxhash64(x, F.get(w, i - 1)), i))))
    shifts = F.array(*[F.lit(s) for s in _shifts(components)])

    def tuples(merged: Column) -> Column:
        # The shifts were sorted in among the k-mers; each one's index tells where its smallest k-mers begin.
        marks = F.filter(
            F.transform(merged, lambda x, i: F.when(position_of(x) == POSITION_MASK, i).otherwise(-1)),
            lambda i: i >= 0,
        )
        ring = let(
            F.filter(merged, lambda x: position_of(x) != POSITION_MASK),
            lambda real: F.concat(real, F.slice(real, 1, size)),
        )
        return let(ring, lambda r: let(marks, lambda m: F.transform(m, lambda at, j: component(F.slice(r, at - j + 1, size)))))

    def component(chosen: Column) -> Column:
        in_order = F.array_sort(chosen, lambda a, b: (position_of(a) - position_of(b)).cast("int"))
        mixed = F.aggregate(in_order, F.lit(0).cast("long"), lambda seed, x: F.xxhash64(seed, high_bits(x)))
        return F.lpad(F.hex(mixed.bitwiseAND(F.lit(16**_DIGITS - 1))), _DIGITS, "0")

    merged = let(kmers, lambda s: F.sort_array(F.concat(_numbered(s), shifts)))
    return F.lower(F.array_join(let(merged, tuples), ""))


def likeness(a: Column, b: Column, components: int = COMPONENTS) -> Column:
    """The share of equal components of two fingerprints, from 0 to 1."""
    equal = F.filter(
        F.sequence(F.lit(0), F.lit(components - 1)),
        lambda j: F.substring(a, j * _DIGITS + 1, F.lit(_DIGITS)) == F.substring(b, j * _DIGITS + 1, F.lit(_DIGITS)),
    )
    return F.size(equal) / F.lit(float(components))
