"""Test what the loads shuffle and write when the dimensions are too large to broadcast.

All IDs and names are synthetic.
"""

import re
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from martwright import model
from martwright.operators import joins
from martwright.operators.merge import apply_merge, plan_merge
from martwright.plans import facts, nightly, quarantine, restart_drill
from martwright.plans.dimensions import load_dimensions
from martwright.plans.install import create_warehouse
from martwright.sources.snapshots import materialize
from martwright.sources.warehouse import Warehouse
from tests.builders import batches, day, create_dataframe, line
from tests.comparison import rows_of

NUM_MEMBERS = 2000
REASONS = {
    "a": "customer",
    "b": "product",
    "c": "city",
    "d": "ship_mode",
    "e": "customer",
}


def make_unique_member_line(number: int, **overrides: object) -> dict:
    """Build a line with a unique customer, product and city, hashing keys to resist compression."""
    key = sha256(bytes(number)).hexdigest()
    return (
        line(row_id=key, customer_id=key, product_id=key, postal_code=key) | overrides
    )


def get_query_plan(df) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def count_shuffles_with_column(column: str, df) -> int:
    """Count the shuffles in the DataFrame's physical plan whose input includes the column."""
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", get_query_plan(df))
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in exchange_inputs)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> str:
    """Create a warehouse with large dimensions and a landing table with a few unmatched lines."""
    warehouse = create_warehouse(spark, str(tmp_path_factory.mktemp("many-members")))
    matched_lines = [make_unique_member_line(number) for number in range(NUM_MEMBERS)]
    load_dimensions(warehouse, batches(spark, {0: matched_lines}))
    unmatched_lines = [
        make_unique_member_line(0, row_id="a", customer_id="new", product_id="new"),
        make_unique_member_line(0, row_id="b", product_id="new"),
        make_unique_member_line(0, row_id="c", city=None),
        make_unique_member_line(0, row_id="d", ship_mode="Sled"),
        make_unique_member_line(0, row_id="e", customer_id=None, city="Nowhere"),
    ]
    warehouse.replace(
        "land",
        model.LANDING,
        batches(spark, {1: matched_lines + unmatched_lines}).lines,
    )
    return warehouse.root


@pytest.fixture
def source(stored, configure) -> str:
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    return stored


@pytest.fixture
def written(monkeypatch, target) -> dict[str, list]:
    """Capture written DataFrames by table, for the target only, as other jobs may run concurrently."""
    dfs_by_table, original_write = {}, Warehouse.write

    def capture_write(self, table, df, *args, **kwargs):
        if self.root.endswith(target):
            dfs_by_table.setdefault(table, []).append(df)
        return original_write(self, table, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write", capture_write)
    return dfs_by_table


def test_rejects_lines_without_shuffling_raw_text(spark, source, target, written):
    facts.load_sales_fact(spark, source, target, day(1))
    rejected_df = Warehouse(spark, target).read(model.REJECTED_LINES)
    assert sorted(rejected_df.select("row_id", "reason").collect()) == sorted(
        REASONS.items()
    )
    assert [
        count_shuffles_with_column("landed", df) for df in written[model.REJECTED_LINES]
    ] == [0]


def test_load_resumed_after_merge_failure_writes_rejects_once(
    spark, source, target, written
):
    restart_drill.resume_nightly_batch(spark, source, target, day(1))
    assert len(written[model.REJECTED_LINES]) == 1


def test_product_names_are_shuffled_only_with_their_dimension(spark, source, target):
    enriched_df = nightly.run_nightly_batch(spark, source, target, day(1))
    assert count_shuffles_with_column("product_name", enriched_df) == 1


def test_flat_facts_join_product_names_after_last_shuffle(spark, source, target):
    flat_df = nightly.first_warehouse_load(spark, source, target, day(1))
    assert count_shuffles_with_column("product_name", flat_df) == 1


def test_lines_are_quarantined_without_being_shuffled(spark, source, target, written):
    quarantined_df = quarantine.quarantine_rejected_lines(spark, source, target)
    assert sorted(quarantined_df.select("row_id", "reason").collect()) == sorted(
        REASONS.items()
    )
    assert [
        count_shuffles_with_column("landed", df) for df in written[model.QUARANTINE]
    ] == [0]


def test_retry_revalidates_lines_without_shuffling_them(spark, source, target, written):
    retried_df = quarantine.retry_rejected_lines(spark, source, target, day(1))
    assert count_shuffles_with_column("row_id", retried_df) == 0
    assert [
        count_shuffles_with_column("landed", df) for df in written[model.QUARANTINE]
    ] == [0, 0]
    matches = sorted(retried_df.select("row_id", "matches").collect())
    assert matches == [("a", 1), ("b", 1), ("c", 0), ("d", 1), ("e", 0)]


def test_lookups_do_not_shuffle_derived_measures(spark, source, target, written):
    assert facts.load_sales_fact(spark, source, target, day(1)).count() == NUM_MEMBERS
    (staged_df,) = written[model.STAGED_FACTS]
    assert count_shuffles_with_column("sales", staged_df) == 3
    assert [
        count_shuffles_with_column(measure, staged_df)
        for measure in model.DERIVED_MEASURES
    ] == [0, 0]
    assert staged_df.select(*model.DERIVED_MEASURES).distinct().collect() == [
        (25.0, 100.0)
    ]
    assert staged_df.filter("row_id = 'b'").first().sought == [
        None,
        "new",
        None,
        None,
        None,
    ]


def test_full_fact_rows_are_compared_only_when_checksums_match(
    spark, source, target, monkeypatch
):
    warehouse = Warehouse(spark, source).branch(target)
    compared_folders = []
    original_folders_with = warehouse.folders_with

    def capture_compared_folders(table, lookup_df, *keys, **kwargs):
        compared_folders.extend(kwargs["among"] if "newer" in lookup_df.columns else [])
        return original_folders_with(table, lookup_df, *keys, **kwargs)

    def load_line(batch_day: int, **overrides: object) -> list:
        facts.load_facts(
            warehouse,
            batches(spark, {batch_day: [make_unique_member_line(0, **overrides)]}),
        )
        return warehouse.read(model.FACTS).select("discount", "profit").collect()

    monkeypatch.setattr(warehouse, "folders_with", capture_compared_folders)
    load_line(1)
    assert load_line(2, sales=None, discount="0.5", profit=None) == [(0.5, None)]
    assert not compared_folders
    # Spark's hash skips nulls, so this update does not change the checksum.
    assert load_line(3, sales=None, discount=None, profit="0.5") == [(None, 0.5)]
    assert len(compared_folders) == 1


def test_row_id_validation_does_not_shuffle_facts_with_unique_ids(
    spark, source, target, written
):
    warehouse = Warehouse(spark, source).branch(target)
    input_lines = [make_unique_member_line(number) for number in range(NUM_MEMBERS)]
    input_lines += [
        input_lines[0],
        input_lines[1] | {"sales": "1"},
        *[input_lines[2] | {"row_id": None}] * 2,
    ]
    input_lines[3] |= {"row_id": "return", "sales": "-5", "discount": "0"}
    facts.load_facts(warehouse, batches(spark, {1: input_lines}), guarded=True)
    (validated_df,) = written[f"{model.STAGED_FACTS}_screened"]
    assert count_shuffles_with_column("profit", validated_df) == 0
    assert (
        str(validated_df.filter("row_id = 'return'").first().discount_amount) == "0.0"
    )
    reason_counts = dict(validated_df.groupBy("reason").count().collect())
    assert reason_counts == {
        None: NUM_MEMBERS - 1,
        "conflicting_row_id": 2,
        "null_row_id": 1,
    }


def test_load_writes_tables_with_zstd_compression(spark, source, target):
    facts.load_sales_fact(spark, source, target, day(1))
    footers = [pq.read_metadata(path) for path in Path(target).rglob("part-*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_merge_shuffles_only_update_candidates(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    null_padding = [None] * (len(model.FACT_COLUMNS) - 2)
    schema = model.table_schema(model.FACTS)
    existing_df = create_dataframe(
        spark, [(str(number), "old", *null_padding) for number in range(500)], schema
    )
    incoming_df = create_dataframe(
        spark, [(day(1), "7", "new", *null_padding)], f"load_date date, {schema}"
    )
    merged_df = apply_merge(
        existing_df, materialize(plan_merge(incoming_df, existing_df), "plan")
    )
    assert (
        sorted(fact.order_id for fact in merged_df.collect()) == ["new"] + ["old"] * 499
    )
    assert set(
        re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", get_query_plan(merged_df))
    ) == {"1"}


@pytest.mark.parametrize("bits", [1, 256])
def test_filter_false_positives_do_not_affect_sparse_lookup(spark, monkeypatch, bits):
    monkeypatch.setattr(joins, "_FILTER_BITS", bits)
    df = spark.range(600).selectExpr("nullif(id % 300, 0) AS key", "id")
    lookup_df = spark.range(150).selectExpr(
        "nullif(id % 100 * 4, 0) AS key", "id AS value"
    )
    expected = rows_of(joins.lookup(df, lookup_df, "key"))
    assert rows_of(joins.lookup_sparse(df, lookup_df, "key")) == expected
