"""Array and string expressions with near-linear cost in row size."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), body)[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan (a cumulative sum by default) over an array without nulls.

    Uses the Hillis-Steele algorithm, which doubles the stride on each pass. This takes O(n log n)
    time, whereas appending to an accumulator would take O(n^2).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        max_exponent = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values, scan)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each (``start``, ``end``) span of code points.

    Slices a character array because ``substring`` would rescan the text from the start for every span.
    """

    def slice_spans(chars: Column) -> Column:
        return transform(
            spans,
            lambda span: array_join(
                F.slice(chars, span["start"] + 1, span["end"] - span["start"]), ""
            ),
        )

    return let(split(text, ""), slice_spans)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
