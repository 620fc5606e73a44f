"""Tests for strict, same-day and late loads and repairs. Invalid values are synthetic."""

import pytest

from martwright.maintenance.archive import archive_table_name, archive_old_history
from martwright.maintenance.constraints import enforce_fact_constraints
from martwright.maintenance.parents import STRANDED_MEMBERS, reattach_stale_members
from martwright.model import CITY, FACT_WRITE_DATES, FACTS, REGION, SET_ASIDE_LINES
from martwright.plans.facts import FAILED_BATCHES, load_sales_fact_strict
from martwright.plans.nightly import load_same_day_exports
from martwright.plans.reload import reload_rejected_lines
from martwright.sources.warehouse import Warehouse
from tests.builders import OPEN_END_DATE, day, line, get_logged_counts
from tests.comparison import collect_sorted_rows
from tests.shop import (
    BEFORE,
    CHANGE,
    NOW,
    make_fact_row,
    stored_rows,
    write_shop_tables,
)


def test_strict_load_skips_and_reports_only_batches_with_unparseable_values(
    spark, tmp_path, target
):
    input_lines = [
        line(batch_date=day(1), sales="1"),
        line(batch_date=day(2), sales="2"),
        line(batch_date=day(2), row_id="9", customer_id="unknown", quantity="two"),
        line(batch_date=day(3), row_id="3", sales=None),
        line(batch_date=day(3), row_id="4", ship_date="1/1/2030"),
    ]
    source = write_shop_tables(
        tmp_path / "shop", nightly_batches=input_lines, fact_sales=[make_fact_row()]
    )
    facts = load_sales_fact_strict(spark, source, target)
    warehouse = Warehouse(spark, target)
    assert collect_sorted_rows(facts.select("row_id", "sales")) == [
        ("1", 1.0),
        ("3", None),
    ]
    assert collect_sorted_rows(warehouse.read(FAILED_BATCHES)) == [
        (day(2), 1, "quantity", "two", "9")
    ]
    expected_counts = {
        (day(1), "updated"): 1,
        (day(2), "batches failed"): 1,
        (day(3), "rejected"): 1,
    }
    assert expected_counts.items() <= get_logged_counts(warehouse, FACTS).items()


def test_same_day_exports_are_each_loaded_exactly_once(spark, tmp_path, target):
    source = write_shop_tables(
        tmp_path / "shop",
        landing_sales=[line(row_id=None, customer_name="Ada Typo")],
        nightly_batches=[line(batch_date=day(2), customer_name="Ada Lark")],
    )
    for _ in range(2):
        facts = load_same_day_exports(spark, source, target, day(29))
        assert collect_sorted_rows(
            facts.select("row_id", "customer_name", "customer_since", "customer_until")
        ) == [
            (None, "Ada Typo", day(29), day(29)),
            ("1", "Ada Lark", day(29), OPEN_END_DATE),
        ]


def test_reloaded_lines_do_not_overwrite_later_corrections(spark, tmp_path, target):
    rejected_lines = [
        line(batch_date=day(2), row_id="corrected", sales="1"),
        line(batch_date=day(1), row_id="late", sales="2"),
        line(batch_date=day(2), row_id=" late", sales="3", ship_date="12/31/2027"),
        line(batch_date=day(3), row_id="late", sales="junk"),
        line(batch_date=day(1), row_id=None, sales="4"),
        line(batch_date=day(1), row_id="forked", sales="5", customer_id="C-2"),
        line(batch_date=day(1), row_id="unknown", product_id="P-9"),
    ]
    write_dates = [
        {"row_id": "corrected", "load_date": day(2)},
        {"row_id": "late", "load_date": day(1)},
    ]
    existing_facts = [
        make_fact_row(row_id) for row_id in ("corrected", "late", "forked")
    ]
    source = write_shop_tables(
        tmp_path / "shop",
        set_aside_lines=rejected_lines,
        fact_write_dates=write_dates,
        fact_sales=existing_facts,
    )
    for _ in range(2):
        facts = reload_rejected_lines(spark, source, target).select("row_id", "sales")
        warehouse = Warehouse(spark, target)
        assert collect_sorted_rows(facts) == [
            (None, 4.0),
            ("corrected", 100.0),
            ("forked", 100.0),
            ("late", 3.0),
        ]
        assert collect_sorted_rows(
            warehouse.read(SET_ASIDE_LINES).select("row_id", "reason")
        ) == [
            ("forked", "ambiguous_update"),
            ("late", "malformed"),
            ("unknown", "product"),
        ]
        assert collect_sorted_rows(warehouse.read(FACT_WRITE_DATES))[1:] == [
            ("late", day(1)),
            ("late", day(2)),
        ]
    assert get_logged_counts(warehouse, FACTS)[day(1), "superseded"] == 2


def test_constraints_deduplicate_facts_and_exclude_orphans_from_conflicts(
    spark, tmp_path, target
):
    existing_facts = [
        make_fact_row("", None),
        make_fact_row("", None),
        make_fact_row("", city_key=999),
        make_fact_row(None, ship_mode_key=10),
    ]
    existing_facts += [
        make_fact_row("rival", 1.0),
        make_fact_row("rival", 2.0),
        make_fact_row("far", ship_date_key=20270101),
    ]
    classified_facts = enforce_fact_constraints(
        spark, write_shop_tables(tmp_path / "shop", fact_sales=existing_facts), target
    )
    assert collect_sorted_rows(
        classified_facts.select("row_id", "sales", "copies", "verdict")
    ) == [
        (None, 100.0, 1, "null_id"),
        ("", None, 2, "kept"),
        ("", 100.0, 1, "orphan"),
        ("far", 100.0, 1, "orphan"),
        ("rival", 1.0, 1, "conflict"),
        ("rival", 2.0, 1, "conflict"),
    ]
    warehouse = Warehouse(spark, target)
    assert [row.asDict() for row in warehouse.read(FACTS).collect()] == [
        make_fact_row("", None)
    ]
    expected_counts = {
        "kept": 1,
        "surplus_copy": 1,
        "null_id": 1,
        "orphan": 2,
        "conflict": 2,
    }
    assert get_logged_counts(warehouse, FACTS) == {
        (None, reason): count for reason, count in expected_counts.items()
    }


def test_archiving_preserves_referential_integrity_in_live_and_archive_tables(
    spark, tmp_path, target
):
    existing_facts = [
        make_fact_row(
            "old", order_date_key=20241229, ship_date_key=20241230, city_key=39
        ),
        make_fact_row(
            "shipped late",
            order_date_key=20241230,
            ship_date_key=20241231,
            customer_key=59,
        ),
    ]
    source = write_shop_tables(tmp_path / "shop", fact_sales=existing_facts)
    rows_by_key = {
        row[1]: row[2:]
        for row in archive_old_history(spark, source, target, CHANGE).collect()
    }
    assert len(rows_by_key) == 25
    assert {key: rows_by_key[key] for key in (2, 15, 29, 39, 41, 54, 59)} == {
        2: (0, 1, True, True),
        15: (1, 1, True, True),
        29: (0, 1, True, True),
        39: (0, 1, False, True),
        41: (0, 0, True, False),
        54: (0, 0, False, True),
        59: (1, 0, True, False),
    }
    warehouse = Warehouse(spark, target)
    tables = (
        FACTS,
        archive_table_name(FACTS),
        CITY.table,
        archive_table_name(CITY.table),
    )
    assert [
        [row[0] for row in collect_sorted_rows(warehouse.read(table))]
        for table in tables
    ] == [
        ["shipped late"],
        ["old"],
        [40, 41, 42],
        [39],
    ]


def test_reattach_cascades_to_descendants_and_reports_orphans(spark, tmp_path, target):
    regions = stored_rows(REGION, [(20, "Coast", 2, *BEFORE), (22, "Coast", 1, *NOW)])
    versions = reattach_stale_members(
        spark, write_shop_tables(tmp_path / "shop", dim_region=regions), target
    )
    new_versions = versions.filter("is_new").select(
        "origin_key", "parent_origin_key", "parent_is_new"
    )
    assert collect_sorted_rows(new_versions) == [
        (30, 22, False),
        (40, 30, True),
        (41, 30, True),
        (56, 50, False),
    ]
    expired_versions = versions.filter(
        f"NOT is_current AND eff_end_date = '{day(1)}'"
    ).select("origin_key")
    assert collect_sorted_rows(expired_versions) == [(30,), (40,), (41,), (56,)]
    orphaned_members = Warehouse(spark, target).read(STRANDED_MEMBERS)
    assert collect_sorted_rows(orphaned_members) == [
        ("city", 42, "00303", 999, "missing_parent")
    ]
    assert reattach_stale_members(spark, target, target).filter("is_new").isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        load_sales_fact_strict,
        load_same_day_exports,
        reload_rejected_lines,
        enforce_fact_constraints,
        archive_old_history,
        reattach_stale_members,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
