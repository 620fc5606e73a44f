"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from martwright.model import (
    ARRIVED_FILES,
    DAILY_REVENUE,
    DISTINCT_LINES,
    FACTS,
    LANDED_FILES,
    NEW_MEMBERS,
    PRODUCT,
)
from martwright.plans.dimensions import load_dimensions
from martwright.plans.install import create_warehouse
from martwright.sources.warehouse import Warehouse
from martwright.streaming.files import land_arriving_files, stream_extract_files
from martwright.streaming.inbox import Inbox
from martwright.streaming.loads import start_dimension_stream, start_fact_stream
from martwright.streaming.monitors import (
    start_deduplication_stream,
    start_daily_revenue_stream,
    start_new_members_stream,
)
from tests.builders import (
    batches,
    day,
    line,
    get_logged_counts,
    record,
    write_source_tables,
)
from tests.comparison import rows_of


class CrashingWarehouse(Warehouse):
    """Fails just before or after a table commit, so Spark never marks the micro-batch complete."""

    def __init__(self, warehouse: Warehouse, table: str, crash_after_commit: bool):
        super().__init__(warehouse.spark, warehouse.root)
        self.table = table
        self.commits = crash_after_commit

    def commit(self, step, tables, *args, **kwargs):
        should_crash = bool(tables.get(self.table))
        if self.commits or not should_crash:
            super().commit(step, tables, *args, **kwargs)
        if should_crash:
            raise RuntimeError("made-up crash")


def run_stream_with_crashes(warehouse, table, start_stream):
    """Crash a stream before and after its commit, rerun it to completion and return the table."""
    for crash_after_commit in (False, True):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_stream(
                CrashingWarehouse(warehouse, table, crash_after_commit)
            ).awaitTermination()
    reopened = Warehouse(warehouse.spark, warehouse.root)
    start_stream(reopened).awaitTermination()
    return reopened.read(table)


@pytest.fixture(scope="module")
def with_members(spark):
    warehouse = create_warehouse(spark)
    load_dimensions(warehouse, batches(spark, {1: [line()]}))
    return warehouse


@pytest.fixture
def stocked(with_members, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    return with_members.branch()


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


def test_replayed_batch_does_not_duplicate_dimension_versions(spark, stocked, inbox):
    inbox.deliver(batches(spark, {2: [line(product_name="x"), line(product_name="y")]}))
    inbox.deliver(batches(spark, {3: [line(product_name="y")]}))
    products = run_stream_with_crashes(
        stocked,
        PRODUCT.table,
        lambda warehouse: start_dimension_stream(warehouse, inbox, [PRODUCT]),
    )
    assert rows_of(products.select("product_name", "closed_on")) == {
        ("Steel Pot", day(2)): 1,
        ("x", day(3)): 1,
        ("y", None): 1,
    }


def test_replayed_batch_does_not_duplicate_facts(spark, stocked, inbox):
    inbox.deliver(
        batches(spark, {2: [line(), line(row_id=None)], 3: [line(sales="4")]})
    )
    inbox.deliver(batches(spark, {3: [line(sales="5")]}, label="late evening"))
    facts = run_stream_with_crashes(
        stocked, FACTS, lambda warehouse: start_fact_stream(warehouse, inbox)
    )
    assert rows_of(facts.select("row_id", "sales")) == {("1", 5.0): 1, (None, 100.0): 1}


def test_new_members_are_counted_once_regardless_of_arrival_order(
    spark, stocked, inbox
):
    def start_stream(warehouse):
        return start_new_members_stream(warehouse, inbox.lines())

    inbox.deliver(
        batches(spark, {5: [line(customer_id=" C-2"), line(product_id=None)]})
    )
    run_stream_with_crashes(stocked, NEW_MEMBERS, start_stream)
    inbox.deliver(batches(spark, {3: [line(customer_id="C-2", postal_code=" ")]}))
    assert rows_of(run_stream_with_crashes(stocked, NEW_MEMBERS, start_stream)) == {
        ("customer", "C-2", day(3), day(5), 2): 1,
        ("city", "", day(3), day(3), 1): 1,
    }


def test_deduplication_drops_duplicates_regardless_of_lateness(spark, stocked, inbox):
    def start_stream(warehouse):
        return start_deduplication_stream(warehouse, inbox.lines())

    inbox.deliver(batches(spark, {2: [line(profit=None)] * 2, 3: [line(profit=None)]}))
    run_stream_with_crashes(stocked, DISTINCT_LINES, start_stream)
    inbox.deliver(batches(spark, {3: [line(profit=None)]}, label="second portion"))
    inbox.deliver(
        batches(spark, {30: [line(profit=None, city=" Ashby "), line(profit="")]})
    )
    distinct_lines = run_stream_with_crashes(stocked, DISTINCT_LINES, start_stream)
    assert rows_of(distinct_lines.select("first_batch", "profit")) == {
        (day(2), None): 1,
        (day(30), ""): 1,
    }


def test_daily_revenue_applies_out_of_order_corrections(spark, stocked, inbox):
    lines_by_day = {
        4: [line(row_id="1", order_date="2/1/2026", sales="7")],
        2: [line(row_id="1"), line(row_id="2", order_date="3/1/2026", sales="1e18")],
        3: [
            line(row_id="2", order_date="3/1/2026", sales=sales)
            for sales in ("0.1", None)
        ],
    }
    for batch_day, lines in lines_by_day.items():
        inbox.deliver(batches(spark, {batch_day: lines}))
    totals = run_stream_with_crashes(
        stocked,
        DAILY_REVENUE,
        lambda warehouse: start_daily_revenue_stream(
            warehouse, inbox.lines(files_per_trigger=1)
        ),
    )
    assert set(rows_of(totals)) == {
        (date(2026, 2, 1), 1, 7.0),
        (date(2026, 3, 1), 1, 0.1),
    }


def test_trigger_aggregates_only_affected_dates(spark, stocked, inbox):
    monthly_lines = [
        line(row_id=f"M{month}", order_date=f"{month}/1/2025") for month in range(1, 13)
    ]
    for batch_day, lines in {
        2: monthly_lines,
        3: [monthly_lines[0] | {"order_date": "2/1/2025", "sales": "1"}],
    }.items():
        inbox.deliver(batches(spark, {batch_day: lines}))
        start_daily_revenue_stream(stocked, inbox.lines()).awaitTermination()
    assert get_logged_counts(stocked, DAILY_REVENUE) == {(None, "summed"): 12 + 1}
    assert min(stocked.read(DAILY_REVENUE).collect()) == (date(2025, 2, 1), 2, 101.0)


def test_rerun_ingests_only_new_files_and_reports_header_only_files(
    spark, tmp_path, target
):
    csv_records = []
    for file_name, record_texts in {
        "first": ["header", record()],
        "bare": ["header"],
    }.items():
        file_metadata = {"drop_date": day(2), "file_name": file_name}
        csv_records += [
            file_metadata | {"record_no": n, "record_text": text}
            for n, text in enumerate(record_texts, 1)
        ]
        source = write_source_tables(tmp_path / "source", csv_records=csv_records)
        assert stream_extract_files(spark, source, target).count() == 1
    arrived_files = Warehouse(spark, target).read(ARRIVED_FILES)
    assert rows_of(arrived_files.select("file_name", "is_landed", "data_records")) == {
        ("first", True, 1): 1,
        ("bare", True, 0): 1,
    }


def test_files_are_ingested_exactly_once_and_malformed_files_are_rejected(
    stocked, tmp_path
):
    def start_stream(warehouse):
        return land_arriving_files(warehouse, str(tmp_path))

    drop_dir = tmp_path / "drop_date=2026-12-02"
    drop_dir.mkdir()
    (drop_dir / "first a+b.csv").write_text(f"header\n{record()}\n{record()}\n")
    run_stream_with_crashes(stocked, LANDED_FILES, start_stream)
    (drop_dir / "second [2].csv").write_text(f"header\n{record()}\n")
    # The last record is intentionally truncated.
    (drop_dir / "broken.csv").write_text(f"header\n{record()}\n1,O-1\n")
    landed_records = run_stream_with_crashes(stocked, LANDED_FILES, start_stream)
    assert rows_of(landed_records.select("drop_date", "file_name")) == {
        (day(2), "first a+b.csv"): 2,
        (day(2), "second [2].csv"): 1,
    }
    rejected_files = (
        Warehouse(stocked.spark, stocked.root)
        .read(ARRIVED_FILES)
        .filter("NOT is_landed")
    )
    assert rows_of(rejected_files.select("file_name", "malformed_records")) == {
        ("broken.csv", 1): 1
    }
    with pytest.raises(ValueError, match="holds no checkpoint"):
        start_stream(Warehouse(stocked.spark, stocked.root).branch())
