"""Predict a product's subcategory from the words in its name.

Each word votes for the subcategories it appears in, weighted by their share of its occurrences.
Words specific to one subcategory, such as the product noun, therefore outweigh brands and
adjectives that appear in many. The model is a DataFrame of votes, so it does not need to fit on
one machine for training or prediction.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model import LANDING, PRODUCT, SUBCATEGORY
from martwright.operators.joins import join_dimension_attributes, lookup
from martwright.operators.staging import trim_lines
from martwright.session import run_concurrently
from martwright.sources.snapshots import materialize
from martwright.sources.warehouse import Warehouse

# Pseudocount added to each word's total count to down-weight rare words.
_SMOOTHING = 2

# Scale votes to integers so that sums do not depend on Spark's aggregation order.
_VOTE_SCALE = 10**9

# The distinct words of a name, plus an empty token. The empty token acts as a class prior based on
# subcategory size and is the fallback for names with no known words.
_WORDS_EXPR = r"""array_append(
    array_distinct(regexp_extract_all(lower(product_name), r'[\p{L}\p{M}\p{N}]+', 0)), '')"""


def fit_word_votes(training_df: DataFrame) -> DataFrame:
    """Compute the vote for each observed (word, label) pair from (product_name, label) rows."""
    words_df = training_df.selectExpr(f"explode({_WORDS_EXPR}) AS word", "label")
    counts_df = words_df.groupBy("word", "label").count()
    share = f"count / (sum(count) OVER (PARTITION BY word) + {_SMOOTHING})"
    return counts_df.selectExpr(
        "word", "label", f"bigint(pow({share}, 2) * {_VOTE_SCALE}) AS vote"
    )


def predict_labels(names_df: DataFrame, votes_df: DataFrame) -> DataFrame:
    """Return the top-voted label per distinct ``product_name``, breaking ties by smallest label."""
    # Each name expands to a row per word and label, so stop AQE from coalescing small partitions.
    num_partitions = int(names_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_df = (
        names_df.select("product_name")
        .distinct()
        .repartitionByRange(num_partitions, "product_name")
    )
    words_df = distinct_df.selectExpr("*", f"explode({_WORDS_EXPR}) AS word")
    return (
        lookup(words_df, votes_df, "word", how="inner")
        .groupBy("product_name", "label")
        .agg(F.expr("sum(vote) AS votes"))
        .groupBy("product_name")
        .agg(F.expr("min(struct(-votes, label)).label AS label"))
    )


def predict_product_subcategory(spark: SparkSession, source: str) -> DataFrame:
    """Train on current products and predict subcategories for new or renamed ones in the export.

    The export's own subcategory is returned for comparison and does not affect the prediction.
    """
    warehouse = Warehouse(spark, source)
    products_df = warehouse.dimension(PRODUCT)
    training_df = (
        join_dimension_attributes(
            products_df.filter("is_current"), warehouse.dimension, [SUBCATEGORY]
        )
        .selectExpr("product_name", "subcategory_name AS label")
        .dropna()
    )
    product_cols = list(PRODUCT.attributes)
    unseen_df = (
        trim_lines(warehouse.read(LANDING))
        .select(*product_cols, "sub_category")
        .dropna(subset=product_cols)
        .distinct()
        .groupBy(*product_cols)
        .agg(F.expr("min(sub_category) AS stated_subcategory"))
        .join(products_df.select(*product_cols).distinct(), product_cols, "left_anti")
    )
    unseen_df, votes_df = run_concurrently(
        spark,
        [
            partial(materialize, unseen_df, "unseen-products"),
            partial(materialize, fit_word_votes(training_df), "word-votes"),
        ],
    )
    return lookup(
        unseen_df, predict_labels(unseen_df, votes_df), "product_name"
    ).selectExpr(*product_cols, "stated_subcategory", "label AS predicted_subcategory")
