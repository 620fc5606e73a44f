"""Tests for reports on the sample shop dataset, using hand-calculated expected rows."""

from datetime import date

from martwright.maintenance.fact_keys import rekey_facts_at_order_date
from martwright.model import PRODUCT
from martwright.reports import flat, past, sales
from tests.shop import ALWAYS, CHANGE, make_fact_row, stored_rows


def test_geography_rollup_includes_orphans_and_counts_distinct_orders(run_on):
    facts = [
        make_fact_row(),
        make_fact_row(),
        make_fact_row(sales=None, city_key=42, order_id=None, profit=None),
    ]
    assert run_on(sales.roll_up_sales_by_geography, fact_sales=facts) == [
        (0, None, None, None, None, 3, 1, 200.0, 20.0),
        (1, None, None, None, None, 1, 0, None, None),
        (1, "Norland", None, None, None, 2, 1, 200.0, 20.0),
        (2, None, None, None, None, 1, 0, None, None),
        (2, "Norland", "Coast", None, None, 2, 1, 200.0, 20.0),
        (3, None, None, None, None, 1, 0, None, None),
        (3, "Norland", "Coast", "Fenmark", None, 2, 1, 200.0, 20.0),
        (4, None, None, None, "Lost", 1, 0, None, None),
        (4, "Norland", "Coast", "Fenmark", "Ashby", 2, 1, 200.0, 20.0),
    ]


def test_segment_revenue_uses_current_version_with_highest_key(run_on):
    facts = [make_fact_row(customer_key=key) for key in (59, 59, 61, 63, 999)]
    facts.append(make_fact_row(order_date_key=20270101))
    assert run_on(sales.segment_revenue_then_and_now, fact_sales=facts) == [
        (2026, None, None, 1, 0, 100.0),
        (2026, "Household", None, 1, 0, 100.0),
        (2026, "Household", "Trade", 1, 1, 100.0),
        (2026, "Trade", "Household", 2, 1, 200.0),
    ]


def test_top_products_sums_across_versions_breaks_ties_by_id_and_limits_to_ten(run_on):
    products = [
        (key, product_id, "Pot", 50, *ALWAYS)
        for key, product_id in enumerate("abcdefghiZkk")
    ]
    facts = [make_fact_row(product_key=key, quantity=1) for key in range(12)]
    facts += [
        make_fact_row(product_key=0, quantity=-2),
        make_fact_row(
            sales=None, order_date_key=20220101, product_key=1, quantity=None
        ),
    ]
    tables = {"dim_product": stored_rows(PRODUCT, products), "fact_sales": facts}
    assert run_on(sales.top_products_by_subcategory, **tables) == [
        (2022, "Cookware", 1, "b", 0, 0.0),
        (2026, "Cookware", 1, "k", 2, 200.0),
        *(
            (2026, "Cookware", rank, product_id, 1, 100.0)
            for rank, product_id in enumerate("Zbcdefghi", 2)
        ),
    ]


def test_lead_times_use_exact_percentiles_and_exclude_dates_outside_calendar(run_on):
    ship_date_keys = (20260104, 20260105, 20260107, 20260116, 20260230, 20270101)
    facts = [
        *(make_fact_row(ship_date_key=key) for key in ship_date_keys),
        make_fact_row(ship_mode_key=10),
    ]
    assert run_on(sales.shipping_lead_times, fact_sales=facts) == [
        (None, 2026, 1, 1, 2.0, 2, 2, 0, 0),
        ("Ground", 2026, 1, 4, 3.0, 0, 11, 1, 1),
    ]


def test_weekly_sales_cover_full_calendar_including_weeks_without_sales(run_on):
    facts = [
        make_fact_row(order_date_key=key) for key in (20211231, 20220101, 20220102)
    ]
    facts.append(make_fact_row(sales=None, order_date_key=20261231, order_id=None))
    weeks = run_on(sales.weekly_sales_by_day_type, fact_sales=facts)
    assert len(weeks) == 522
    assert [weeks[0], weeks[1], weeks[-1]] == [
        (date(2021, 12, 27), True, 52, 2, 2, 1, 200.0, 50.0),
        (date(2022, 1, 3), False, 1, 5, 0, 0, 0.0, 0.0),
        (date(2026, 12, 28), False, 53, 4, 1, 0, 0.0, 0.0),
    ]


def test_lifetime_summary_spans_all_versions_and_includes_customers_without_facts(
    run_on,
):
    facts = [
        make_fact_row(),
        make_fact_row(customer_key=59, order_date_key=5, profit=None),
        make_fact_row(customer_key=63),
    ]
    assert run_on(sales.customer_lifetime_summary, fact_sales=facts) == [
        ("C-1", "Ada Vole", 2, 2, 1, 5, 20260105, 200.0, 10.0),
        ("C-2", "Bo Finch", 2, 0, 0, None, None, None, None),
    ]


def test_version_changes_are_classified_with_ties_broken_by_key(run_on):
    assert [(*row[:3], *row[5:]) for row in run_on(past.list_version_changes)] == [
        ("city", 40, 39, "Ashby", "Ashby", "Fenmark", "Fenmark", "cascade"),
        ("customer", 60, 59, "Ada Vole", "Ada Vole", "Trade", "Household", "moved"),
        ("customer", 62, 61, "Bo Wren", "Bo Finch", "Household", "Trade", "both"),
        ("product", 55, 54, "Iron Pot", "Steel Pot", "Cookware", "Cookware", "renamed"),
    ]


def test_snapshot_on_change_date_uses_new_version_and_its_category(run_on):
    assert run_on(past.snapshot_products_as_of) == [
        ("P-1", 55, "Steel Pot", "Cookware", "Kitchen", 1),
        ("P-2", 56, None, "Cookware", "Kitchen", 1),
    ]


def test_month_end_counts_deduplicate_customers_and_apply_same_day_segment_changes(
    run_on,
):
    monthly_counts = run_on(past.count_customers_at_month_ends)
    assert len(monthly_counts) == 35 + 2 * 25
    assert [*monthly_counts[:2], *monthly_counts[35:38]] == [
        (date(2022, 1, 31), "Trade", 2, 2),
        (date(2022, 2, 28), "Trade", 2, 0),
        (CHANGE, "Household", 1, 1),
        (CHANGE, "Trade", 1, 0),
        (date(2025, 1, 31), "Household", 1, 0),
    ]


def test_geography_path_with_expired_or_missing_ancestor_is_not_current(run_on):
    assert run_on(flat.flatten_current_geography) == [
        (40, "00101", "Ashby", "Fenmark", "Coast", "Norland", True),
        (41, "00202", "Brill", "Fenmark", "Hills", "Oldland", False),
        (42, "00303", "Lost", None, None, None, False),
    ]


def test_rekey_uses_dimension_versions_effective_on_order_date(run_on):
    order_date_keys = {
        "before all": 20220102,
        "eve": 20241230,
        "of the change": 20241231,
    }
    facts = [
        make_fact_row(row_id, order_date_key=key)
        for row_id, key in order_date_keys.items()
    ]
    facts += [
        make_fact_row("overlap", customer_key=61),
        make_fact_row("no id", customer_key=63, product_key=999),
    ]
    assert run_on(rekey_facts_at_order_date, fact_sales=facts) == [
        ("before all", 20220102, 60, None, 55, None),
        ("eve", 20241230, 60, 59, 55, 54),
        ("no id", 20260105, 63, None, 999, None),
        ("of the change", 20241231, 60, 60, 55, 55),
        ("overlap", 20260105, 61, 62, 55, 55),
    ]
