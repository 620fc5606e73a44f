"""Tests for SCD Type 2 dimension versioning, with one synthetic product ID per scenario."""

from collections import defaultdict

import pytest

from martwright.model import CATEGORY, PRODUCT, SUBCATEGORY
from martwright.operators.joins import join_dimension_attributes
from martwright.plans.dimensions import load_dimensions
from martwright.plans.install import create_warehouse
from tests.builders import OPEN_END_DATE, batches, day, line, get_logged_counts
from tests.comparison import rows_of

# Input product names for batch days 1 to 3, and the expected (name, start day, end day) versions.
SCENARIOS = {
    "unchanged": ([["x"], ["x"], ["x"]], [("x", 1, None)]),
    "renamed": ([["x"], ["y"], ["y"]], [("x", 1, 2), ("y", 2, None)]),
    "renamed back": ([["x"], ["y"], ["x"]], [("x", 1, 2), ("y", 2, 3), ("x", 3, None)]),
    "absent for a night": ([["x"], [], ["x"]], [("x", 1, None)]),
    "padded": ([["x"], [" x ", "x"], []], [("x", 1, None)]),
    "other case": ([["x"], ["X"], []], [("x", 1, 2), ("X", 2, None)]),
    "two names twice": (
        [["x", "y"], ["x", "y"], ["y"]],
        [("x", 1, 2), ("y", 1, 2), ("x", 2, 3), ("y", 2, None)],
    ),
    "null name twice": ([[None], [None], []], [(None, 1, None), (None, 2, None)]),
    "null then named": ([[None], ["x"], []], [(None, 1, None), ("x", 2, None)]),
    "named then null": ([["x"], [None], ["x"]], [("x", 1, None), (None, 2, None)]),
    None: ([["x"], ["x"], []], [("x", 1, None), ("x", 2, None)]),
}

NULL_SAFE_SCENARIOS = {
    "null name twice": [(None, 1, None)],
    "null then named": [(None, 1, 2), ("x", 2, None)],
    "named then null": [("x", 1, 2), (None, 2, 3), ("x", 3, None)],
    None: [("x", 1, None)],
}


def make_scenario_batches(spark):
    lines_by_day = {batch_day: [] for batch_day in (1, 2, 3)}
    for product_id, (daily_names, _) in SCENARIOS.items():
        for batch_day, names in enumerate(daily_names, 1):
            lines_by_day[batch_day] += [
                line(product_id=product_id, product_name=name) for name in names
            ]
    return batches(spark, lines_by_day)


def get_version_histories(warehouse) -> dict:
    versions = defaultdict(list)
    for row in warehouse.dimension(PRODUCT).orderBy(PRODUCT.key).collect():
        assert row.is_current == (row.eff_end_date == OPEN_END_DATE)
        end_day = None if row.is_current else row.eff_end_date.day
        versions[row.product_id].append(
            (row.product_name, row.eff_start_date.day, end_day)
        )
    return versions


@pytest.fixture(scope="module")
def loaded(spark):
    warehouse = create_warehouse(spark)
    load_dimensions(warehouse, make_scenario_batches(spark), PRODUCT.levels)
    return warehouse


def test_each_scenario_produces_expected_versions(loaded):
    assert get_version_histories(loaded) == {
        scenario: versions for scenario, (_, versions) in SCENARIOS.items()
    }


def test_single_pass_matches_incremental_load_in_rows_keys_and_counts(
    spark, loaded, warehouse
):
    for batch in make_scenario_batches(spark).passes(1):
        load_dimensions(warehouse, batch, PRODUCT.levels)
    assert rows_of(warehouse.dimension(PRODUCT)) == rows_of(loaded.dimension(PRODUCT))
    assert get_logged_counts(warehouse, PRODUCT.table) == get_logged_counts(
        loaded, PRODUCT.table
    )


def test_null_safe_loading_compares_null_as_a_value(spark, warehouse):
    load_dimensions(
        warehouse, make_scenario_batches(spark), PRODUCT.levels, null_safe=True
    )
    default_histories = {
        scenario: versions for scenario, (_, versions) in SCENARIOS.items()
    }
    assert get_version_histories(warehouse) == default_histories | NULL_SAFE_SCENARIOS


def test_child_links_to_new_parent_version_when_next_loaded(spark, warehouse):
    lines_by_day = {
        1: [
            line(product_id="prompt"),
            line(product_id="late"),
            line(product_id="orphan"),
        ],
        2: [line(product_id="prompt", category="Garden")],
        3: [
            line(product_id="late", category="Garden"),
            line(
                product_id="orphan",
                product_name="New",
                sub_category="Pots",
                category=None,
            ),
        ],
    }
    load_dimensions(
        warehouse, batches(spark, lines_by_day), [PRODUCT, CATEGORY, SUBCATEGORY]
    )
    products = join_dimension_attributes(
        warehouse.dimension(PRODUCT), warehouse.dimension, [SUBCATEGORY, CATEGORY]
    )
    current_products = products.filter("is_current").select(
        "product_id", "category_name", "eff_start_date"
    )
    assert set(rows_of(current_products)) == {
        ("prompt", "Garden", day(2)),
        ("late", "Garden", day(3)),
        ("orphan", "Kitchen", day(1)),
    }
    assert get_logged_counts(warehouse, PRODUCT.table)[day(3), "ignored"] == 1
