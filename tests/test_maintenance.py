"""Test the warehouse state after maintenance jobs run."""

from datetime import date

from martwright.maintenance.fact_keys import repoint_stale_facts
from martwright.maintenance.versions import (
    compact_product_versions,
    repair_customer_versions,
    roll_back_dimensions,
)
from martwright.model import CUSTOMER, DIMENSIONS, FACTS, PRODUCT, VALIDITY_COLUMNS
from martwright.operators.joins import join_dimension_attributes
from martwright.operators.layouts import union_dimensions
from martwright.plans.dimensions import load_dimensions
from martwright.quality.history import check_current_versions, check_validity_intervals
from martwright.sources.warehouse import Warehouse
from tests.builders import batches, day, line
from tests.comparison import rows_of


def test_history_repair_passes_checks_and_is_idempotent(spark, awkward, target):
    assert (
        not repair_customer_versions(spark, awkward, target)
        .filter("repaired")
        .isEmpty()
    )
    for check in (check_current_versions, check_validity_intervals):
        violations_df = check(spark, target).filter(
            "dimension = 'customer' AND business_key IS NOT NULL"
        )
        assert violations_df.collect() == []
    assert repair_customer_versions(spark, target).filter("repaired").isEmpty()


def test_compaction_keeps_one_row_per_run_and_preserves_fact_product_attributes(
    spark, awkward, target
):
    def collect_enriched_facts(warehouse):
        facts_df = join_dimension_attributes(
            warehouse.read(FACTS), warehouse.dimension, [PRODUCT]
        )
        return rows_of(
            facts_df.select("row_id", "product_id", "product_name", "subcategory_key")
        )

    key_map_df = compact_product_versions(spark, awkward, target)
    runs_df = key_map_df.select(
        "surviving_key", "run_start", "run_end", "run_is_current"
    ).distinct()
    before = Warehouse(spark, awkward)
    after = Warehouse(spark, target)
    assert rows_of(
        after.dimension(PRODUCT).select(PRODUCT.key, *VALIDITY_COLUMNS)
    ) == rows_of(runs_df)
    assert runs_df.count() < key_map_df.count()
    assert collect_enriched_facts(after) == collect_enriched_facts(before)


def test_repointing_stale_facts_is_idempotent(spark, awkward, target):
    first_run_df = repoint_stale_facts(spark, awkward, target)
    assert not first_run_df.filter("keys_changed > 0").isEmpty()
    assert repoint_stale_facts(spark, target).filter("keys_changed > 0").isEmpty()


def test_rollback_reverts_all_changes_after_cutoff(spark, sample, target):
    changes_df = roll_back_dimensions(spark, sample, target, date(2024, 6, 30))
    before_df = union_dimensions(DIMENSIONS, Warehouse(spark, sample).versions)
    after_df = union_dimensions(DIMENSIONS, Warehouse(spark, target).versions)
    assert (
        after_df.count()
        == before_df.count() - changes_df.filter("action = 'removed'").count()
    )
    changed_after_cutoff = "eff_start_date > '2024-06-30' OR (NOT is_current AND eff_end_date > '2024-06-30')"
    assert after_df.filter(changed_after_cutoff).isEmpty()


def test_rolled_back_batch_reloads_with_new_surrogate_keys(spark, warehouse):
    lines_by_day = {1: [line()], 2: [line(customer_name="Wrong Name")]}
    load_dimensions(warehouse, batches(spark, lines_by_day), CUSTOMER.levels)
    roll_back_dimensions(spark, warehouse.root, warehouse.root, day(1))
    warehouse = Warehouse(spark, warehouse.root)
    load_dimensions(
        warehouse, batches(spark, {2: [line(customer_name="Ada Lark")]}), [CUSTOMER]
    )
    versions_df = warehouse.dimension(CUSTOMER).select(
        "customer_key", "customer_name", "is_current"
    )
    assert set(rows_of(versions_df)) == {(1, "Ada Vole", False), (3, "Ada Lark", True)}
