"""Find likely duplicate customers by fuzzy name matching.

Matching ignores case, accents, punctuation, legal suffixes and word order. Normalized names that
are equal or one typo apart share a *signature*: the name itself or the name with one character
deleted. Distinct names are blocked by signature and delivery city, then compared by edit distance.
Each spelling is compared once per city, and its customers are linked to the earliest customer with
the same name and with each similar name, so the cost of a common name is linear in its row count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import tokenize_name
from martwright.model import CITY, CUSTOMER, FACTS
from martwright.operators.components import link_to_min_node
from martwright.operators.joins import join_dimension_attributes, lookup
from martwright.sources.snapshots import materialize
from martwright.sources.warehouse import Warehouse

# Legal entity suffixes, ignored because they do not help identify a company.
LEGAL_SUFFIXES = ("co", "corp", "gmbh", "inc", "limited", "llc", "ltd", "plc")

# Threshold for 1 - edit distance / length of the longer name. Typos weigh more in short names.
MIN_SIMILARITY = 0.85

_NAME_VARIANT_COLUMNS = ("written_name", "sorted_name")
_POSTAL_NAME_KEY = ("postal_code", *_NAME_VARIANT_COLUMNS)


def find_duplicates(
    customers_df: DataFrame,
    deliveries_df: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    namesakes: bool = False,
) -> DataFrame:
    """Match customers that have similar current or historical names and share a delivery city.

    ``customers_df`` has any number of (customer_key, customer_id, customer_name) rows per id, and
    ``deliveries_df`` has (customer_id, postal_code) rows. Each match points to the id with the
    lower minimum surrogate key and reports the best name pair found, its ``similarity`` and the
    number of ``shared_cities``. ``confidence`` is 'high' for equal normalized names and 'medium'
    for a fuzzy match. Set ``namesakes`` to include equal names with no shared city as 'low'.
    """
    valid_df = customers_df.dropna(subset=["customer_id", "customer_name"])
    first_keys_df = valid_df.groupBy("customer_id").agg(
        F.expr("min(customer_key) AS first_key")
    )
    names_df = _with_normalized_names(
        valid_df.select("customer_id", "customer_name").distinct()
    )
    profiles_df = materialize(
        lookup(names_df, first_keys_df, "customer_id"), "customer-profiles"
    )
    cities_df = materialize(deliveries_df.dropna().distinct(), "customer-cities")
    locations_df = lookup(cities_df, profiles_df, "customer_id", how="inner")
    if namesakes:
        locations_df = locations_df.unionByName(profiles_df, allowMissingColumns=True)
    profile = F.struct(
        "first_key", "customer_id", "customer_name", *_NAME_VARIANT_COLUMNS
    ).alias("profile")
    locations_df = materialize(
        locations_df.filter("sorted_name != ''"), "customer-places"
    )
    city_profiles_df = locations_df.select(*_POSTAL_NAME_KEY, profile)

    exact_matches_df = link_to_min_node(
        city_profiles_df.withColumn("name", _name_join_key()), "profile", "name"
    )
    best_match = "max(struct(similarity, node.customer_name, anchor.customer_name AS matched_name))"
    pairs_df = materialize(
        exact_matches_df.select("node", "anchor")
        .unionByName(_link_similar_names(city_profiles_df, min_similarity))
        .withColumn("similarity", _name_similarity())
        .filter(
            f"node.first_key != anchor.first_key AND similarity >= {min_similarity}D"
        )
        .groupBy("node.customer_id", F.expr("anchor.customer_id AS matched_id"))
        .agg(F.expr(f"{best_match} AS best")),
        "similar-customers",
    )
    customer_cities_df = lookup(
        pairs_df.drop("best"), cities_df, "customer_id", how="inner"
    )
    matched_cities_df = cities_df.withColumnRenamed("customer_id", "matched_id")
    shared_cities_df = lookup(
        customer_cities_df,
        matched_cities_df,
        "matched_id",
        "postal_code",
        how="left_semi",
    )
    join_keys = ["customer_id", "matched_id"]
    return pairs_df.join(
        shared_cities_df.groupBy(*join_keys).count(), join_keys, "left"
    ).selectExpr(
        "customer_id",
        "best.customer_name",
        "matched_id",
        "best.matched_name",
        "best.similarity",
        "coalesce(count, 0) AS shared_cities",
        "IF(count IS NULL, 'low', IF(best.similarity = 1, 'high', 'medium')) AS confidence",
    )


def match_duplicate_customers(
    spark: SparkSession, source: str, namesakes: bool = False
) -> DataFrame:
    """Suggest customer merges based on the full name history and all fact rows."""
    warehouse = Warehouse(spark, source)
    fact_keys_df = warehouse.read(FACTS).select(CUSTOMER.key, CITY.key).distinct()
    enriched_df = join_dimension_attributes(
        fact_keys_df, warehouse.dimension, [CUSTOMER, CITY]
    )
    deliveries_df = enriched_df.select("customer_id", "postal_code")
    return find_duplicates(
        warehouse.dimension(CUSTOMER), deliveries_df, namesakes=namesakes
    )


def _with_normalized_names(customers_df: DataFrame) -> DataFrame:
    """Add two normalized name columns: the words concatenated in original and in sorted order."""
    return (
        customers_df.withColumn("words", tokenize_name("customer_name"))
        .withColumn(
            "words", F.expr(f"filter(words, word -> word NOT IN {LEGAL_SUFFIXES})")
        )
        .selectExpr(
            *customers_df.columns,
            "concat_ws('', words) AS written_name",
            "concat_ws('', sort_array(words)) AS sorted_name",
        )
    )


def _name_join_key() -> Column:
    """Build a null-safe composite join key from the sorted name and postal code."""
    return F.array("sorted_name", F.col("postal_code").cast("string"))


def _name_similarity() -> Column:
    """Return the best Levenshtein similarity of ``node`` and ``anchor`` across name variants."""
    similarities = (
        F.expr(
            f"1 - levenshtein({left}, {right}) / greatest(len({left}), len({right}))"
        )
        for left, right in (
            (f"node.{name}", f"anchor.{name}") for name in _NAME_VARIANT_COLUMNS
        )
    )
    return F.greatest(*similarities)


def _link_similar_names(
    city_profiles_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Link each ``node`` to the earliest customer with each similar name in its city, if older."""
    spellings_df = materialize(
        city_profiles_df.filter("postal_code IS NOT NULL")
        .groupBy(*_POSTAL_NAME_KEY)
        .agg(F.expr("min(profile) AS profile"))
        .select(
            "postal_code", "profile", F.monotonically_increasing_id().alias("spelling")
        ),
        "customer-spellings",
    )
    nodes_df = spellings_df.withColumnRenamed("profile", "node")
    anchors_df = spellings_df.withColumnsRenamed(
        {"profile": "anchor", "spelling": "other"}
    )
    candidates_df = lookup(
        _find_candidate_pairs(spellings_df), nodes_df, "spelling", how="inner"
    )
    similar_df = (
        lookup(candidates_df, anchors_df, "other", "postal_code", how="inner")
        .filter(_name_similarity() >= min_similarity)
        .selectExpr(
            "postal_code", "node.*", "anchor", "anchor.sorted_name AS similar_name"
        )
        .filter("sorted_name != similar_name")
        .groupBy(*_POSTAL_NAME_KEY, "similar_name")
        .agg(F.expr("min(anchor) AS anchor"))
    )
    linked_df = lookup(
        city_profiles_df,
        similar_df,
        *_POSTAL_NAME_KEY,
        how="inner",
        where="profile > anchor",
    )
    return linked_df.selectExpr("profile AS node", "anchor")


def _find_candidate_pairs(spellings_df: DataFrame) -> DataFrame:
    """Return the (``spelling``, ``other``) pairs that share a signature and postal code.

    Names in a block differ from its signature by at most one inserted character, so the block size
    is bounded regardless of the number of customers.
    """
    signature = "concat(left(name, slip - 1), substr(name, slip + 1))"
    blocking_keys_df = (
        spellings_df.select("spelling", "postal_code", "profile.*")
        .selectExpr(
            "*", "explode(array_distinct(array(written_name, sorted_name))) AS name"
        )
        .selectExpr("*", "explode(sequence(0, length(name))) AS slip")
        .selectExpr("spelling", f"xxhash64({signature}, postal_code) AS clue")
    )
    other_keys_df = blocking_keys_df.withColumnRenamed("spelling", "other")
    pairs_df = lookup(
        blocking_keys_df, other_keys_df, "clue", how="inner", where="spelling != other"
    )
    return pairs_df.drop("clue").distinct()
