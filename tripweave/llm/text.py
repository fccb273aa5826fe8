"""Column expressions over texts that the corpus operators share.

All of them run inside Spark's own expressions. An array that several parts of
an expression need is bound once with :func:`let`; naming it again inside a
lambda would have Spark compute it anew for every element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The white space that separates words: space and the controls from tab to carriage return.
WHITE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def filled(text: Column | str) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def white_split(text: Column) -> Column:
    """The words of a text, cut at white space; none for a blank text."""
    return let(
        F.btrim(text, F.lit(WHITE)),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"[ \t-\r]+")),
    )


def plain_words(text: Column) -> Column:
    """Lower-case words of letters and digits; punctuation and white space separate them."""
    return let(
        F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " ")),
    )


def window_hashes(items: Column, width: int) -> Column:
    """A 64-bit hash of every run of ``width`` neighbours in an array of longs.

    The result has ``size - width + 1`` elements, none if the array is shorter.
    """
    return let(
        items,
        lambda a: F.transform(
            F.slice(a, 1, F.greatest(F.size(a) - (width - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(a, i + k) for k in range(1, width)]),
        ),
    )


def total(numbers: Column) -> Column:
    """Sum of an array of numbers as a long; 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda s, x: s + x)
