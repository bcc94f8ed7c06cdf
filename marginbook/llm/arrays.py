"""Array column expressions that run in near-linear time in the array length.

A *span* is a struct whose first fields are ``start`` (inclusive) and ``end`` (exclusive), both zero-based.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


def bind_once(func: Callable[..., Column], *values: Column) -> Column:
    """Return ``func(*values)``, evaluating each value once rather than per element when it is used in a lambda."""
    bindings = struct(*[value.alias(f"_{i}") for i, value in enumerate(values)])
    return transform(
        array(bindings),
        lambda bound: func(*[bound[f"_{i}"] for i in range(len(values))]),
    )[0]


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(get(acc, i - stride), x)
            ),
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return bind_once(scan, values)


def merge_overlapping_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent, keeping the other fields of the first in each group."""

    def merge(ordered: Column, max_ends: Column) -> Column:
        first_spans = F.filter(
            ordered, lambda span, i: (i == 0) | (span["start"] > get(max_ends, i - 1))
        )
        group_ends = F.filter(
            max_ends,
            lambda end, i: coalesce(get(ordered, i + 1)["start"] > end, lit(True)),
        )
        return zip_with(
            first_spans, group_ends, lambda span, end: span.withField("end", end)
        )

    return bind_once(
        lambda ordered: bind_once(
            merge, ordered, prefix_scan(ordered["end"], greatest)
        ),
        sort_array(spans),
    )


def slice_around_spans(data: Column, spans: Column, unit: int = 1) -> Column:
    """Return the byte slices before, between and after sorted, disjoint spans, with ``unit`` bytes per position."""

    def slice_gaps(data: Column, spans: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(floor(length(data) / unit)))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start * unit + 1, (end - start) * unit),
        )

    return bind_once(slice_gaps, data, spans)


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted, disjoint spans from binary data."""
    # array_join only accepts strings. The casts preserve the bytes, even if a span splits a multi-byte character.
    return array_join(slice_around_spans(data, spans).cast("array<string>"), "").cast(
        "binary"
    )
