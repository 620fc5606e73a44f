"""Tests for warehouse commits, branches and partial rewrites."""

from datetime import date
from types import SimpleNamespace

import pytest

from martwright.model import CALENDAR_TABLE, FACTS, LANDING, SEGMENT
from martwright.operators.calendar import Calendar
from martwright.plans.dimensions import load_dimensions
from martwright.plans.install import create_warehouse
from martwright.sources.folders import new_work_path
from martwright.sources.warehouse import Warehouse
from tests.builders import batches, line
from tests.comparison import rows_of


def test_written_rows_are_invisible_until_committed(spark, warehouse):
    warehouse.replace("first", "numbers", spark.range(3))
    staged_write = warehouse.write("numbers", spark.range(5))
    assert Warehouse(spark, warehouse.root).read("numbers").count() == 3
    warehouse.commit("second", {"numbers": [staged_write.path]})
    assert Warehouse(spark, warehouse.root).read("numbers").count() == 5


def test_latest_commit_is_found_regardless_of_journal_length(spark, warehouse):
    for number in range(20):
        warehouse.commit("note", {}, marks={"number": number})
        assert Warehouse(spark, warehouse.root).mark("number") == number


def test_concurrent_commit_is_rejected(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    warehouse.commit("mine", {}, marks={"owner": "me"})
    with pytest.raises(FileExistsError):
        concurrent_writer.commit("theirs", {}, marks={"owner": "rival"})
    assert Warehouse(spark, warehouse.root).mark("owner") == "me"


def test_branch_reads_source_without_modifying_it(spark, warehouse, target):
    warehouse.replace("first", "numbers", spark.range(3))
    warehouse.branch(target).append("more", "numbers", spark.range(2))
    assert Warehouse(spark, target).read("numbers").count() == 5
    assert Warehouse(spark, warehouse.root).read("numbers").count() == 3


def test_reading_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match=LANDING):
        warehouse.read(LANDING)


def test_branch_syncs_with_source_or_raises_on_conflict(spark, warehouse, target):
    warehouse.branch(target)
    warehouse.replace("later", "numbers", spark.range(3))
    warehouse.branch(target).append("more", "numbers", spark.range(2))
    assert warehouse.branch(target).read("numbers").count() == 5
    warehouse.replace("again", "numbers", spark.range(1))
    with pytest.raises(ValueError, match="both changed numbers"):
        warehouse.branch(target)
    with pytest.raises(ValueError, match="did not start from"):
        warehouse.branch().branch(target)


def test_folders_with_returns_only_paths_containing_matching_keys(spark, tmp_path):
    root = tmp_path / "100% odd [name]"
    existing_df = spark.range(10).selectExpr("id", "int(id % 2) AS part")
    existing_df.write.parquet(str(root / "numbers.parquet"), partitionBy="part")
    warehouse = Warehouse(spark, str(root))
    for offset in (10, 20):
        warehouse.append(
            "fill", "numbers", existing_df.selectExpr(f"id + {offset} AS id", "part")
        )
    first, second, third = warehouse.paths("numbers")
    assert warehouse.folders_with("numbers", spark.range(5, 12), "id") == [
        first,
        second,
    ]
    assert warehouse.folders_with(
        "numbers", spark.range(19, 21), "id", where="part = 0"
    ) == [third]
    assert warehouse.folders_with("numbers", spark.range(50, 51), "id") == []
    assert warehouse.read_paths("numbers", []).columns == ["id", "part"]


def test_rerunning_create_warehouse_extends_calendar_and_preserves_rows(
    spark, warehouse
):
    load_dimensions(warehouse, batches(spark, {1: [line()]}), [SEGMENT])
    extended_calendar = Calendar(date(2022, 1, 1), date(2027, 12, 31))
    create_warehouse(spark, warehouse.root, extended_calendar)
    reopened = create_warehouse(spark, warehouse.root)
    assert reopened.calendar == extended_calendar
    assert reopened.read(CALENDAR_TABLE).count() == 1826 + 365
    assert (reopened.dimension(SEGMENT).count(), reopened.read(FACTS).count()) == (1, 0)


def test_reset_truncates_tables_and_clears_batch_history(spark, warehouse):
    load_dimensions(warehouse, batches(spark, {5: [line()]}), [SEGMENT])
    reset_warehouse = create_warehouse(spark, warehouse.root, reset=True)
    load_dimensions(
        reset_warehouse, batches(spark, {1: [line(segment="Trade")]}), [SEGMENT]
    )
    assert rows_of(reset_warehouse.dimension(SEGMENT).select("segment_name")) == {
        ("Trade",): 1
    }


def test_work_path_uses_checkpoint_dir_and_requires_it_on_clusters():
    def make_stub_session(master: str, conf: dict):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_work_path(configured_session, "links").startswith(
        "hdfs:///shared/martwright/links-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_path(make_stub_session("yarn", {}), "links")
