"""Column expressions for arrays of spans, which are half-open intervals ``[start, end)``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would otherwise recompute it per lambda call."""
    return F.transform(F.array(value), body)[0]


def span(start: Column, end: Column) -> Column:
    """Build a span struct with integer ``start`` and ``end`` fields."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def or_empty(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""

    def merge(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]

        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(ends, index - 1) < F.get(starts, index), F.lit(True)
            )

        return F.zip_with(
            F.filter(starts, lambda _, index: has_gap_before(index)),
            F.filter(ends, lambda _, index: has_gap_before(index + 1)),
            span,
        )

    # Sorting starts and ends independently preserves coverage and eliminates nested spans.
    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return let(F.struct(starts.alias("starts"), ends.alias("ends")), merge)


def total_length(spans: Column) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def remove_line_spans(text: Column, spans: Column) -> Column:
    """Remove the lines whose zero-based index falls in ``spans``, which must already be merged."""

    def join_remaining_lines(lines: Column) -> Column:
        def slice_lines(start: Column, end: Column) -> Column:
            indices = or_empty(F.when(start < end, F.sequence(start, end - 1)))
            return F.transform(indices, lambda index: F.get(lines, index))

        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(lines))
        return F.array_join(F.flatten(F.zip_with(starts, ends, slice_lines)), "\n")

    return F.when(
        F.size(spans) > 0, let(F.split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
