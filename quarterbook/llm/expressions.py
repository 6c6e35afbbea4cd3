"""Column expressions that process long texts in linear time without leaving the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    floor,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from quarterbook.functions.arrays import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        levels = sequence(
            lit(0), floor(log2(greatest(size(array), lit(1)))).cast("int")
        )
        return aggregate(levels, array, scan_step)

    return let(values.cast("array<int>"), scan)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the `value`, `start` and `end` of each leftmost match. The pattern must not produce empty matches.

    Offsets are zero-based code point positions, and `end` is exclusive. They are computed from the cumulative
    lengths of the matches and of the gaps left by splitting on the same pattern.
    """

    def compute_spans(matches: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                matches[i].alias("value"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
            )

        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        return when(
            size(matches) > 0,
            transform(prefix_scan(lengths, lambda a, b: a + b), build_span),
        ).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), compute_spans)
