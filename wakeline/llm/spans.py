"""Find regex matches with their offsets and replace spans, using only built-in Spark functions.

All operations are row-local, so they need no shuffle, and take ``O(n log n)`` steps for ``n`` matches.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def find_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches, or null if none. ``pattern`` must not match the empty string.

    Each match has its ``value``, ``start`` and exclusive ``end`` in code points, ``byte_start`` and ``byte_end`` in
    UTF-8, and up to ``context_chars`` characters ``before`` and ``after`` it, stopping at adjacent matches.
    """

    def build_match_structs(values: Column, gaps: Column, ends: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                value.alias("value"),
                (shiftright(ends[i], 32).cast("int") - length(value)).alias("start"),
                shiftright(ends[i], 32).cast("int").alias("end"),
                ((ends[i] % 2**32).cast("int") - octet_length(value)).alias(
                    "byte_start"
                ),
                (ends[i] % 2**32).cast("int").alias("byte_end"),
                right(gaps[i], lit(context_chars)).alias("before"),
                left(gaps[i + 1], lit(context_chars)).alias("after"),
            ),
        )

    def add_offsets(values: Column, gaps: Column) -> Column:
        lengths = transform(
            values, lambda value, i: _packed_lengths(gaps[i]) + _packed_lengths(value)
        )
        return let(
            _prefix_scan(lengths, F.size(values), operator.add),
            lambda ends: build_match_structs(values, gaps, ends),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: when(
            F.size(values) > 0,
            let(split(text, pattern), lambda gaps: add_offsets(values, gaps)),
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text``. Overlapping spans are merged and use the first span's replacement."""
    edits = transform(
        spans,
        lambda span: struct(
            span.byte_start.alias("start"),
            (-span.byte_end).alias("minus_end"),
            replacement(span).alias("new"),
        ),
    )

    def rebuild_text(data: Column, edits: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(data, start + 1, end - start).cast("string")

        def build_segment(edit: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                edit.start >= prev_end,
                concat(slice_text(prev_end, edit.start), edit.new),
            )

        return concat(
            array_join(transform(edits, build_segment), ""),
            slice_text(element_at(max_ends, -1), length(data)),
        )

    def apply_edits(edits: Column) -> Column:
        max_ends = _prefix_scan(
            transform(edits, lambda edit: -edit.minus_end), F.size(edits), greatest
        )
        return let(
            text.cast("binary"),
            lambda data: let(max_ends, lambda ends: rebuild_text(data, edits, ends)),
        )

    return let(
        sort_array(edits),
        lambda ordered: when(F.size(ordered) > 0, apply_edits(ordered)).otherwise(text),
    )


def _packed_lengths(text: Column) -> Column:
    """Pack the code point count (high 32 bits) and byte count (low 32 bits) into a long, so one sum adds both."""
    return shiftleft(length(text).cast("long"), 32) + octet_length(text)


def _prefix_scan(
    values: Column, size: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the stride each step (Hillis-Steele scan)."""
    strides = transform(
        sequence(lit(0), length(F.bin(size)) - 1),
        lambda step: F.pow(2, step).cast("int"),
    )

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(value, acc[i - stride])
            ),
        )

    return aggregate(strides, values, scan_step)
