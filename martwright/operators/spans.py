"""Resolve overlapping validity intervals, so that a point in time matches at most one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup

# The number of spans per chunk when pre-aggregating a key's intervals.
STRETCH = 32


def resolve_overlapping_spans(intervals: DataFrame) -> DataFrame:
    """Split each business key's intervals into disjoint spans, keeping the max ``holder`` of each.

    Input and output have the columns ``business_key``, ``span_start``, ``span_end`` (exclusive)
    and ``holder``. The caller must clip the intervals to a bounded range, such as the calendar's
    dates. This limits the size of a key's boundary array, however many versions it has.
    """
    intervals = intervals.filter("business_key IS NOT NULL AND span_start < span_end")
    boundaries = (
        intervals.selectExpr(
            "business_key", "explode(array(span_start, span_end)) AS cut"
        )
        .groupBy("business_key")
        .agg(F.expr("sort_array(collect_set(cut)) AS cuts"))
    )
    return (
        _split_long_spans(lookup(intervals, boundaries, "business_key", how="inner"))
        .selectExpr("*", "explode(sequence(1, size(cuts) - 1)) AS span")
        .groupBy(
            "business_key",
            F.expr("cuts[span - 1] AS span_start"),
            F.expr("cuts[span] AS span_end"),
        )
        .agg(F.expr("max(holder) AS holder"))
    )


def _split_long_spans(intervals: DataFrame) -> DataFrame:
    """Split intervals every ``STRETCH`` boundaries and keep the max ``holder`` per distinct chunk.

    This collapses most of a hot key's long intervals before they are exploded into single spans.
    """
    start = f"greatest(lo, stretch * {STRETCH})"
    end = f"least(hi, (stretch + 1) * {STRETCH})"
    return (
        intervals.selectExpr(
            "*",
            "array_position(cuts, span_start) - 1 AS lo",
            "array_position(cuts, span_end) - 1 AS hi",
        )
        .selectExpr(
            "*",
            f"explode(sequence(lo div {STRETCH}, (hi - 1) div {STRETCH})) AS stretch",
        )
        .groupBy(
            "business_key",
            F.expr(f"slice(cuts, {start} + 1, {end} - {start} + 1) AS cuts"),
        )
        .agg(F.expr("max(holder) AS holder"))
    )
