"""Test physical plan properties that timings on small datasets would not reveal."""

import re

import pytest

from martwright.model import CUSTOMER, LANDING
from martwright.operators.fact_keys import keyed_facts, join_dimension_keys
from martwright.operators.joins import lookup
from martwright.operators.staging import distinct_members
from martwright.plans.batches import Batches
from martwright.reports.sales import top_products_by_subcategory
from martwright.sources.warehouse import Warehouse
from tests.builders import day, record


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_skew_join_optimization_applies_between_aggregations(
    spark, configure, plan_of, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
    )
    skewed_df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    lookup_df = skewed_df.groupBy("key").count().filter("count != 1 OR key % 2 = 0")
    joined_df = lookup(skewed_df, lookup_df, "key", how=how)
    result_df = joined_df.groupBy("key").agg(dict.fromkeys(joined_df.columns, "max"))
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_dimension_staging_prunes_unused_columns(spark, sample, plan_of):
    members_df = distinct_members(Warehouse(spark, sample).read(LANDING), [CUSTOMER])
    assert "struct<customer_id:string,customer_name:string,segment:string>" in plan_of(
        members_df
    )


def test_key_lookup_parses_values_once_and_pushes_down_is_current_filter(
    spark, sample, plan_of
):
    warehouse = Warehouse(spark, sample)
    plan = plan_of(
        keyed_facts(warehouse.read(LANDING), warehouse.dimension, warehouse.calendar)
    )
    assert plan.count("RLIKE") == 6
    assert len(re.findall(r"PushedFilters: .*EqualTo\(is_current,true\)", plan)) == 4
    assert "product_name" not in plan


def test_dimension_lookups_exclude_raw_text_and_name_columns(
    spark, sample, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    warehouse = Warehouse(spark, sample)
    lines_df = Batches.landed(warehouse, day(1)).lines
    plan = plan_of(
        join_dimension_keys(lines_df, warehouse.dimension, warehouse.calendar, day(1))
    )
    assert "Exchange" in plan
    assert not re.search("landed|product_name|customer_name", plan)


def test_ranking_applies_partial_limit_before_shuffle(spark, sample, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        top_products_by_subcategory(spark, sample)
    )
