"""Text and array column expressions whose cost is roughly linear in document length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, 1, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def covered_positions(starts: Column, length: Column | int) -> Column:
    """Return the distinct positions covered by the spans of size ``length`` that begin at ``starts``."""
    return F.array_distinct(
        F.flatten(
            F.transform(starts, lambda start: F.sequence(start, start + length - 1))
        )
    )


def remove_at_positions(values: Column, positions: Column) -> Column:
    """Remove the array elements at the given zero-based ``positions``."""
    return let(
        values,
        lambda array: F.transform(
            F.array_except(index_range(F.size(array)), positions), lambda i: array[i]
        ),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. The stride doubles at each step, so n elements take log n steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return let(
        values,
        lambda array: F.aggregate(
            index_range(F.ceil(F.log2(F.size(array)))), array, scan_step
        ),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regular expression, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)
