"""Profile exports and facts with mergeable sketches, which shuffle kilobytes instead of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.parsing import is_finite
from martwright.model import BACKLOG, FACTS, LANDING, PRODUCT
from martwright.operators.joins import join_dimension_attributes
from martwright.operators.staging import trim_lines
from martwright.sources.warehouse import Warehouse

NATURAL_KEYS = ("order_id", "customer_id", "product_id", "postal_code")
PERCENTILES = (1, 25, 50, 75, 99)

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of the quantiles is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000

# The frequent-items sketch tracks this many values, which keeps its error under 0.1% of the rows.
# A threshold of 0.75% therefore reports every key above 1% and no key below 0.5%.
_MAX_TRACKED_VALUES = 4000
_HOT_KEY_MIN_SHARE = 0.0075

# Upper bound on the number of values that can reach _HOT_KEY_MIN_SHARE.
_MAX_HOT_KEYS = 200

# Sketches are merged in two stages, first within groups of 1,000 input partitions.
_PARTITION_GROUP_EXPR = "spark_partition_id() div 1000"

# Spark merges quantile summaries in a single stage, so cap the number of tasks producing them.
_SKETCHING_TASKS = 10_000


def estimate_member_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct counts for each natural key."""
    unpivoted_df = trim_lines(Warehouse(spark, source).read(BACKLOG)).unpivot(
        "batch_date", list(NATURAL_KEYS), "column_name", "value"
    )
    # Hash the values first because the sketch ignores empty strings.
    hash_expr = "IF(value IS NULL, NULL, xxhash64(value))"
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY column_name ORDER BY batch_date)"
    )
    return (
        unpivoted_df.withColumn("tasks", F.expr(_PARTITION_GROUP_EXPR))
        .groupBy("batch_date", "column_name", "tasks")
        .agg(
            F.expr("count(value) AS filled_lines"),
            F.expr(f"hll_sketch_agg({hash_expr}, {_REGISTER_BITS}) AS sketch"),
        )
        .groupBy("batch_date", "column_name")
        .agg(
            F.expr("sum(filled_lines) AS filled_lines"),
            F.expr("hll_union_agg(sketch) AS sketch"),
        )
        .selectExpr(
            "batch_date",
            "column_name",
            "filled_lines",
            "hll_sketch_estimate(sketch) AS in_batch",
            f"hll_sketch_estimate({cumulative_sketch}) AS to_date",
        )
    )


def estimate_measure_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate sales and profit percentiles per category, as thresholds for incoming values."""
    warehouse = Warehouse(spark, source)
    probabilities = tuple(percentile / 100 for percentile in PERCENTILES)
    return (
        join_dimension_attributes(
            warehouse.read(FACTS), warehouse.dimension, reversed(PRODUCT.levels)
        )
        .unpivot("category_name", ["sales", "profit"], "measure", "value")
        .filter(is_finite("value"))
        .coalesce(_SKETCHING_TASKS)
        .groupBy("category_name", "measure")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr(
                f"percentile_approx(value, array{probabilities}, {_RANK_ACCURACY}) AS estimates"
            ),
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(array{PERCENTILES}, estimates)) AS (percent, estimate)",
        )
        .select("category_name", "measure", "percent", "value_count", "estimate")
    )


def estimate_hot_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find key values present in about 1% or more of landing rows, such as catch-all accounts."""
    unpivoted_df = trim_lines(Warehouse(spark, source).read(LANDING)).unpivot(
        [], ["row_id", *NATURAL_KEYS], "column_name", "value"
    )
    return (
        unpivoted_df.withColumn("tasks", F.expr(_PARTITION_GROUP_EXPR))
        .groupBy("column_name", "tasks")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(lines) AS total_lines"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch), {_MAX_HOT_KEYS}) AS top"
            ),
        )
        .selectExpr(
            "column_name", "inline(top) AS (key_value, estimated_lines)", "total_lines"
        )
        .filter(
            f"key_value IS NOT NULL AND estimated_lines >= {_HOT_KEY_MIN_SHARE} * total_lines"
        )
    )
