"""Test load side effects (written tables and logs) and rerun behavior."""

import pytest

from martwright.model import (
    CITY,
    CUSTOMER,
    DIMENSIONS,
    FACTS,
    LANDING,
    MALFORMED_LINES,
    QUARANTINE,
    REJECTED_FACTS,
    REJECTED_LINES,
    SEGMENT,
    STATE,
)
from martwright.plans.audit import FACT_AUDIT, audit_fact_load
from martwright.plans.batches import NIGHTS_PER_PASS, Batches
from martwright.plans.dimension_jobs import load_customer_dim
from martwright.plans.dimensions import load_dimensions
from martwright.plans.facts import load_facts, load_sales_fact, upsert_facts_guarded
from martwright.plans.install import create_warehouse
from martwright.plans.nightly import read_facts_with_versions, load_batches
from martwright.plans.quarantine import RECOVERED_FACTS, retry_rejected_lines
from martwright.plans.restart_drill import load_with_injected_failure
from martwright.plans.staging import (
    stage_dimension_members,
    stage_facts,
    stage_sales_lines,
)
from martwright.sources.warehouse import Warehouse
from tests.builders import batches, day, line, get_logged_counts
from tests.comparison import rows_of
from tests.shop import write_shop_tables


@pytest.fixture(scope="module")
def first_night(spark):
    warehouse = create_warehouse(spark)
    load_batches(warehouse, batches(spark, {1: [line(row_id="1"), line(row_id="2")]}))
    return warehouse


@pytest.fixture
def stocked(first_night):
    """Return a warehouse with one member per dimension and facts with row IDs 1 and 2."""
    return first_night.branch()


def test_every_line_is_loaded_or_rejected_with_reason(spark, stocked):
    input_lines = [
        line(row_id="1", sales="7"),
        *[line(row_id="2", sales="8")] * 2,
        *[line(row_id="3")] * 2,
        line(row_id="4", sales=" $9 "),
        line(row_id="5", ship_date="1/1/2027"),
        *[line(row_id="6", city="Elsewhere")] * 2,
    ]
    load_facts(stocked, batches(spark, {2: input_lines}))
    assert rows_of(
        stocked.read(FACTS).select("row_id", "revenue", "discount_amount")
    ) == {
        ("1", 7.0, 1.75): 1,
        ("2", 100.0, 25.0): 1,
        ("3", 100.0, 25.0): 2,
    }
    assert rows_of(
        stocked.read(REJECTED_LINES).select("row_id", "reason", "sales")
    ) == {
        ("4", "malformed", " $9 "): 1,
        ("5", "ship_date", "100.0"): 1,
        ("6", "city", "100.0"): 2,
    }
    assert rows_of(
        stocked.read(REJECTED_FACTS).select("load_date", "row_id", "reason")
    ) == {(day(2), "2", "ambiguous_update"): 2}
    expected_counts = {
        "staged": 5,
        "inserted": 2,
        "updated": 1,
        "blocked": 2,
        "rejected": 4,
    }
    assert {
        name: get_logged_counts(stocked, FACTS)[day(2), name]
        for name in expected_counts
    } == expected_counts


def test_guarded_load_rejects_null_and_conflicting_row_ids_and_is_rerunnable(
    spark, stocked
):
    input_lines = [
        *[line(row_id="3")] * 2,
        line(row_id=None),
        line(sales="1"),
        line(sales="2"),
    ]
    load_facts(stocked, batches(spark, {2: input_lines, 3: input_lines}), guarded=True)
    assert rows_of(stocked.read(FACTS).select("row_id", "sales")) == {
        (row_id, 100.0): 1 for row_id in "123"
    }
    assert rows_of(stocked.read(REJECTED_FACTS).select("row_id", "reason")) == {
        (None, "null_row_id"): 2,
        ("1", "conflicting_row_id"): 4,
    }


def test_batch_rewrites_only_changed_folders(spark, stocked):
    tables = (FACTS, CUSTOMER.table)
    original_files = {table: set(stocked.read(table).inputFiles()) for table in tables}
    for batch_day, name in ((2, "Bo Wren"), (3, "Bo Finch")):
        batch = batches(
            spark,
            {batch_day: [line(row_id="3", customer_id="C-2", customer_name=name)]},
        )
        load_dimensions(stocked, batch, [CUSTOMER])
        load_facts(stocked, batch)
    assert all(
        original_files[table] <= set(stocked.read(table).inputFiles())
        for table in tables
    )
    assert rows_of(stocked.read(FACTS).select("row_id", "customer_key")) == {
        ("1", 1): 1,
        ("2", 1): 1,
        ("3", 3): 1,
    }
    assert rows_of(
        stocked.dimension(CUSTOMER).select("customer_key", "is_current")
    ) == {
        (1, True): 1,
        (2, False): 1,
        (3, True): 1,
    }


def test_multi_pass_backfill_resolves_keys_as_of_each_batch_date(spark, stocked):
    batch_days = range(2, NIGHTS_PER_PASS + 5)
    lines_by_day = {
        batch_day: [line(row_id=f"N{batch_day}", customer_name=str(batch_day % 2))]
        for batch_day in batch_days
    }
    load_dimensions(stocked, batches(spark, lines_by_day), [CUSTOMER])
    load_facts(stocked, batches(spark, lines_by_day))
    facts_df = read_facts_with_versions(stocked).filter("row_id LIKE 'N%'")
    assert rows_of(facts_df.select("row_id", "customer_since")) == {
        (f"N{batch_day}", day(batch_day)): 1 for batch_day in batch_days
    }


@pytest.mark.parametrize("guarded", [False, True])
def test_rewrites_only_folders_with_changed_facts(spark, stocked, guarded):
    def load_and_count_rewritten_rows(batch_day: int, *input_lines: dict) -> int:
        original_folders = stocked.paths(FACTS)
        load_facts(
            stocked, batches(spark, {batch_day: list(input_lines)}), guarded=guarded
        )
        replaced_folders = [
            folder for folder in original_folders if folder not in stocked.paths(FACTS)
        ]
        return stocked.read_paths(FACTS, replaced_folders).count()

    monthly_lines = [
        line(row_id=f"M{month}", order_date=f"{month}/1/2025") for month in range(1, 13)
    ]
    assert load_and_count_rewritten_rows(2, *monthly_lines) == 0
    assert (
        load_and_count_rewritten_rows(
            3, *monthly_lines, line(sales="1"), line(sales="2"), line(row_id="new")
        )
        == 0
    )
    assert load_and_count_rewritten_rows(4, monthly_lines[11] | {"profit": None}) == 12
    # The guarded load has moved the updated December fact out of its quarter's folder.
    assert load_and_count_rewritten_rows(
        5, monthly_lines[10] | {"sales": "5"}, monthly_lines[0]
    ) == (2 if guarded else 3)
    assert stocked.read(FACTS).count() == 15


def test_source_file_layout_does_not_affect_results(spark, data_dir, tmp_path):
    source = data_dir / "sf0.001"
    results = [
        [
            rows_of(job(spark, str(source)))
            for job in (load_sales_fact, load_customer_dim)
        ]
    ]
    for layout, partitioned in {"many files": False, "partitioned": True}.items():
        for table, column in {
            FACTS: "ship_mode_key",
            CUSTOMER.table: "segment_key",
        }.items():
            df = spark.read.parquet(str(source / f"{table}.parquet"))
            folder = tmp_path / layout / f"{table}.parquet"
            writer = df.write.option("maxRecordsPerFile", df.count() // 55)
            writer.parquet(str(folder), partitionBy=column if partitioned else None)
            assert len(list(folder.rglob("part-*"))) > 50
        for table in source.glob("*.parquet"):
            if not (tmp_path / layout / table.name).exists():
                (tmp_path / layout / table.name).symlink_to(table)
        folder = str(tmp_path / layout)
        results.append(
            [
                rows_of(job(spark, folder))
                for job in (load_sales_fact, load_customer_dim)
            ]
        )
    assert results[0] == results[1] == results[2]


def test_loads_new_export_for_same_date_and_skips_duplicate_export(
    spark, stocked, caplog
):
    input_lines = [line(customer_name="Ada Lark"), line(customer_id=None)]
    load_dimensions(stocked, batches(spark, {1: input_lines}), [CUSTOMER])
    expired_version = stocked.dimension(CUSTOMER).filter("NOT is_current").first()
    assert expired_version.eff_start_date == expired_version.eff_end_date == day(1)
    load_dimensions(stocked, batches(spark, {1: input_lines[::-1]}), [CUSTOMER])
    assert stocked.dimension(CUSTOMER).count() == 3
    assert "skipped: dim_customer" in caplog.text
    load_dimensions(stocked, batches(spark, {1: input_lines}, "once more"), [CUSTOMER])
    assert stocked.dimension(CUSTOMER).count() == 4


def test_replaced_landing_file_is_staged_and_loaded(spark, tmp_path, target):
    for country in ("Norland", "Sudland"):
        input_lines = [line(row_id=country, country=country)] * 2
        source = write_shop_tables(
            tmp_path / "source", landing_sales=input_lines, fact_sales=[]
        )
        members_df = stage_dimension_members(spark, source, target).filter(
            "dimension = 'country'"
        )
        assert members_df.first().member_name == country
        facts_df = load_sales_fact(spark, source, target, label="tonight")
    assert rows_of(facts_df.select("row_id")) == {("Norland",): 2, ("Sudland",): 2}
    facts_df = upsert_facts_guarded(spark, source, target, label="tonight")
    assert rows_of(facts_df.select("row_id")) == {("Norland",): 2, ("Sudland",): 1}


def test_injected_failure_interrupts_batch_with_no_changes(spark, stocked):
    stocked.replace("land", LANDING, batches(spark, {2: [line()]}).lines)
    interrupted = [
        load_with_injected_failure(spark, stocked.root, day(2), table)
        for table in (CITY.table, FACTS)
    ]
    assert interrupted == [True, True]


def test_rejects_out_of_order_batch(spark, stocked):
    load_dimensions(stocked, batches(spark, {5: [line()]}), [SEGMENT])
    with pytest.raises(ValueError, match="too late"):
        load_dimensions(stocked, batches(spark, {4: [line()]}), [SEGMENT])


def test_facts_are_restaged_after_dimension_change(spark, stocked):
    stocked.replace(
        "land", LANDING, batches(spark, {2: [line(customer_id="C-2")]}).lines
    )
    batch = Batches.landed(stocked, day(2))
    stage_facts(stocked, batch)
    load_dimensions(stocked, batch, [CUSTOMER])
    load_facts(stocked, batch)
    assert dict(stocked.read(FACTS).select("row_id", "customer_key").collect()) == {
        "1": 2,
        "2": 1,
    }


def test_interrupted_load_hides_uncommitted_writes_and_skips_completed_steps(
    spark, sample, target
):
    source_warehouse = Warehouse(spark, sample)
    source_warehouse.branch(target)
    assert load_with_injected_failure(spark, target, day(1), CITY.table)
    target_warehouse = Warehouse(spark, target)
    assert target_warehouse.paths(STATE.table) != source_warehouse.paths(STATE.table)
    assert target_warehouse.paths(CITY.table) == source_warehouse.paths(CITY.table)

    assert load_with_injected_failure(spark, target, day(1), FACTS)
    assert Warehouse(spark, target).paths(FACTS) == source_warehouse.paths(FACTS)

    assert not load_with_injected_failure(spark, target, day(1), CITY.table)
    assert not load_with_injected_failure(spark, target, day(1), FACTS)
    steps = (
        Warehouse(spark, target).run_log().select("entry", "step").distinct().collect()
    )
    assert sorted(step for _, step in steps) == sorted(
        ["stage members", "stage facts", "merge facts"]
        + [f"load {dimension.name}" for dimension in DIMENSIONS]
    )
    assert max(steps).step == "merge facts"


def test_fact_audit_matches_logged_load_counts(spark, awkward, target):
    audit = audit_fact_load(spark, awkward, target).first()
    facts_df = load_sales_fact(spark, awkward, target)
    warehouse = Warehouse(spark, target)
    assert warehouse.read(FACT_AUDIT).first().load_date == day(1)
    assert facts_df.count() == audit.facts_after
    assert get_logged_counts(warehouse, FACTS) == {
        (day(1), "staged"): audit.pairings,
        (day(1), "inserted"): audit.inserted,
        (day(1), "updated"): audit.updating,
        (day(1), "blocked"): audit.blocked,
        (day(1), "rejected"): audit.landed_lines - audit.paired_lines,
    }


def test_staging_jobs_overwrite_their_tables(spark, awkward, target):
    members_df = stage_dimension_members(spark, awkward, target)
    lines_df = stage_sales_lines(spark, awkward, target)
    warehouse = Warehouse(spark, target)
    assert dict(members_df.groupBy("dimension").count().collect()) == {
        dimension.name: warehouse.read(dimension.staging_table).count()
        for dimension in DIMENSIONS
    }
    malformed_df = warehouse.read(MALFORMED_LINES).select("landed.*")
    assert rows_of(malformed_df) <= rows_of(warehouse.read(LANDING))
    assert lines_df.count() + malformed_df.count() == warehouse.read(LANDING).count()


def test_retry_writes_recovered_facts_and_keeps_unmatched_lines_quarantined(
    spark, sample, target
):
    retried_rows = retry_rejected_lines(spark, sample, target).collect()
    warehouse = Warehouse(spark, target)
    unmatched_df = warehouse.read(QUARANTINE).filter(
        "reason NOT RLIKE 'malformed|_date'"
    )
    assert (
        warehouse.read(RECOVERED_FACTS).count()
        == sum(row.matches for row in retried_rows)
        > 0
    )
    assert unmatched_df.count() == sum(not row.recovered for row in retried_rows) > 0
