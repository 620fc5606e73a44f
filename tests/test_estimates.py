"""Test that estimates stay within their documented error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest

from martwright.quality.estimates import (
    NATURAL_KEYS,
    PERCENTILES,
    estimate_hot_keys,
    estimate_measure_quantiles,
    estimate_member_counts,
)
from martwright.reports.equivalent_sql import FLAT_FACTS
from martwright.sql_fragments import build_query
from tests.comparison import query


@pytest.fixture(params=["largest", "awkward", "empty"])
def tables(request, data_dir) -> str:
    if request.param == "largest":
        return str(data_dir / "sf0.1")
    return request.getfixturevalue(request.param)


def test_member_counts_are_within_five_percent(spark, tables):
    exact_counts = {}
    for column in NATURAL_KEYS:
        sql = f"SELECT batch_date, list(trim({column}, ' ')) FROM nightly_batches GROUP BY 1"
        seen = set()
        for batch_date, values in sorted(query(tables, sql)):
            non_null = [value for value in values if value is not None]
            seen.update(non_null)
            exact_counts[batch_date, column] = (
                len(non_null),
                len(set(non_null)),
                len(seen),
            )

    estimates = estimate_member_counts(spark, tables).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        non_null, distinct_in_batch, distinct_to_date = exact_counts[row[:2]]
        assert row.filled_lines == non_null
        assert row.in_batch == pytest.approx(distinct_in_batch, rel=0.05)
        assert row.to_date == pytest.approx(distinct_to_date, rel=0.05)


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, tables):
    groups = defaultdict(list)
    for measure in ("sales", "profit"):
        sql = build_query(*FLAT_FACTS, f"SELECT category_name, {measure} FROM flat")
        for category, value in query(tables, sql):
            if value is not None and math.isfinite(value):
                groups[category, measure].append(value)

    estimates = estimate_measure_quantiles(spark, tables).collect()
    assert Counter(row[:3] for row in estimates) == Counter(
        (*group, percentile) for group in groups for percentile in PERCENTILES
    )
    for row in estimates:
        values = groups[row[:2]]
        assert row.value_count == len(values)
        assert row.estimate in values
        assert 100 * sum(v < row.estimate for v in values) <= len(values) * (
            row.percent + 0.5
        )
        assert 100 * sum(v <= row.estimate for v in values) >= len(values) * (
            row.percent - 0.5
        )


def test_hot_keys_include_all_frequent_values_and_no_rare_ones(spark, tables):
    ((total_lines,),) = query(tables, "SELECT count(*) FROM landing_sales")
    exact_counts = Counter(
        (column, value)
        for column in ("row_id", *NATURAL_KEYS)
        for (value,) in query(tables, f"SELECT trim({column}, ' ') FROM landing_sales")
        if value is not None
    )
    hot_keys = estimate_hot_keys(spark, tables).collect()
    assert {
        key for key, count in exact_counts.items() if count >= total_lines / 100
    } <= {r[:2] for r in hot_keys}
    for row in hot_keys:
        assert exact_counts[row[:2]] >= total_lines / 200
        assert abs(row.estimated_lines - exact_counts[row[:2]]) <= total_lines / 200
        assert row.total_lines == total_lines
