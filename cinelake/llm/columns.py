"""Small building blocks for text work inside Spark's own expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: the blank and the characters from tab to carriage return.
BLANKS = r"\x20\x09-\x0D"

#: A packed value keeps a hash in its high bits and a position in the low ones.
POSITION_BITS = 27
POSITION_MASK = (1 << POSITION_BITS) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row, however often the body reads it.

    Inside a lambda an outer expression would be computed again for each
    element; a lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text as an array; NULL and blank texts have none."""
    parts = F.split(F.coalesce(text, F.lit("")), f"[{BLANKS}]+")
    return F.filter(parts, lambda w: w != "")


def packed(value: Column, position: Column) -> Column:
    """A long that sorts by the high bits of `value` and then by `position`."""
    high = F.shiftleft(F.shiftright(value, POSITION_BITS), POSITION_BITS)
    return high.bitwiseOR(position.cast("long"))


def high_bits(value: Column) -> Column:
    return F.shiftright(value, POSITION_BITS)


def position_of(value: Column) -> Column:
    return value.bitwiseAND(F.lit(POSITION_MASK))


def running_ends(lengths: Column) -> Column:
    """For each element of an array of lengths, the sum up to and including it."""
    start = F.array().cast("array<long>")
    return F.aggregate(
        lengths,
        start,
        lambda done, n: F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)).cast("long") + n)),
    )
