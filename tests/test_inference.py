"""Test the prediction models and duplicate matching. Customer and product names are synthetic."""

import numpy as np
import pytest

from martwright.inference.duplicate_customers import (
    find_duplicates,
    match_duplicate_customers,
)
from martwright.inference.profit import ESTIMATED_PROFITS, fit_profit_model, fit_weights
from martwright.inference.subcategories import (
    fit_word_votes,
    predict_labels,
    predict_product_subcategory,
)
from martwright.model import CUSTOMER, FACTS
from martwright.sources.warehouse import Warehouse
from tests.builders import create_dataframe
from tests.comparison import query, rows_of
from tests.shop import (
    NOW,
    DIMENSION_VERSIONS,
    make_fact_row,
    stored_rows,
    write_shop_tables,
)

UNSEEN_PRODUCTS_SQL = """
    SELECT id, name, min(stated) FROM (
        SELECT trim(product_id, ' ') AS id, trim(product_name, ' ') AS name,
            trim(sub_category, ' ') AS stated
        FROM landing_sales)
    ANTI JOIN dim_product ON product_id = id AND product_name = name
    WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY ALL"""

LABELS_SQL = """
    SELECT DISTINCT subcategory_name FROM dim_product p JOIN dim_subcategory USING (subcategory_key)
    WHERE p.is_current AND product_name IS NOT NULL AND subcategory_name IS NOT NULL"""


@pytest.mark.parametrize(
    ("size", "least_accuracy"), [("sf0.01", 0.30), ("sf0.1", 0.55)]
)
def test_subcategory_predictions_meet_minimum_accuracy(
    spark, data_dir, size, least_accuracy
):
    source = str(data_dir / size)
    labels = {label for (label,) in query(source, LABELS_SQL)}
    predictions = predict_product_subcategory(spark, source).collect()
    is_correct = [
        row[2] == row[3] for row in predictions if row.stated_subcategory in labels
    ]
    assert np.mean(is_correct) >= least_accuracy


def test_every_unseen_product_gets_one_known_label(spark, awkward):
    predictions = predict_product_subcategory(spark, awkward).collect()
    assert sorted(row[:3] for row in predictions) == sorted(
        query(awkward, UNSEEN_PRODUCTS_SQL)
    )
    assert {row[3:] for row in predictions} <= set(query(awkward, LABELS_SQL))


def test_prediction_uses_discriminative_word_and_falls_back_to_majority_label(spark):
    examples = [
        *[(f"{brand} Steel Pot", "Cookware") for brand in ("Aro", "Bex", "Cil", "Dun")],
        *[(f"{brand} Steel Hammer", "Tools") for brand in ("Aro", "Bex", "Cil")],
    ]
    votes = fit_word_votes(
        create_dataframe(spark, examples, "product_name string, label string")
    )
    names_df = create_dataframe(
        spark, [("Dun steel HAMMER",), ("Zzz",), ("",)], "product_name string"
    )
    assert dict(predict_labels(names_df, votes).collect()) == {
        "Dun steel HAMMER": "Tools",
        "Zzz": "Cookware",
        "": "Cookware",
    }


def test_weights_match_ridge_regression(spark):
    rng = np.random.default_rng(1)
    sales = rng.uniform(1, 500, 50)
    samples = {
        "varied": np.column_stack([sales, sales * rng.uniform(0, 0.4, 50), sales / 4]),
        "one discount": np.column_stack(
            [sales, sales / 10, sales / 4 + rng.normal(size=50)]
        ),
        "one row": np.array([[1000.0, 0.0, 70.0]]),
        "all zero": np.zeros((2, 3)),
    }
    rows = [(name, *row) for name, sample in samples.items() for row in sample.tolist()]
    schema = "name string, sales double, discount_amount double, profit double"
    for name, count, *weights in fit_weights(
        create_dataframe(spark, rows, schema), "name"
    ).collect():
        augmented = np.vstack([samples[name], np.eye(2, 3)])
        expected_weights = np.linalg.lstsq(augmented[:, :2], augmented[:, 2])[0]
        assert (count, weights) == (len(samples[name]), pytest.approx(expected_weights))


def test_estimated_profits_are_stored_separately_from_facts(spark, sample, target):
    fit_profit_model(spark, sample, target)
    warehouse = Warehouse(spark, target)
    missing_profit_df = warehouse.read(FACTS).filter(
        "profit IS NULL AND discount_amount IS NOT NULL"
    )
    estimates_df = warehouse.read(ESTIMATED_PROFITS).filter(
        "estimated_profit IS NOT NULL"
    )
    assert (
        rows_of(estimates_df.select("row_id"))
        == rows_of(missing_profit_df.select("row_id"))
        != {}
    )
    assert warehouse.paths(FACTS) == Warehouse(spark, sample).paths(FACTS)


def test_finds_seeded_duplicates_without_false_positives(spark):
    customer_rows = [
        ("original", "Zoé Marlow-Finch", ["01", "02"]),
        ("restyled", "finch,  ZOE marlow", ["01", "02", "03"]),
        ("letter swapped", "Zoe Malrow Finch", ["02"]),
        ("letter missing", "Zoe Marlo Finch", ["01"]),
        ("slip elsewhere", "Zoe Marlow Pinch", ["09"]),
        ("namesake", "Zoé Marlow-Finch", [None]),
        ("neighbour", "Ivo Marlow-Finch", ["01"]),
        ("firm", "Harbour Tools", ["05"]),
        ("firm with legal form", "Harbour Tools, Ltd.", ["05", "05"]),
        ("short name", "Al Wu", ["07"]),
        ("other short name", "Al Xu", ["07"]),
        ("married", "Eva Lindqvist", ["06"]),
        ("married", "Eva Okafor", ["04"]),
        ("former name", "Eva Lindqvist", ["04", "06"]),
        ("no letters", "???", ["08"]),
        ("no letters either", "", ["08"]),
    ]
    customers_df = create_dataframe(
        spark,
        [
            (key, customer_id, name)
            for key, (customer_id, name, _) in enumerate(customer_rows)
        ],
        "customer_key bigint, customer_id string, customer_name string",
    )
    deliveries_df = create_dataframe(
        spark,
        [
            (customer_id, code)
            for customer_id, _, postal_codes in customer_rows
            for code in postal_codes
        ],
        "customer_id string, postal_code string",
    )
    matches_df = find_duplicates(customers_df, deliveries_df, namesakes=True)
    assert rows_of(
        matches_df.select("customer_id", "matched_id", "shared_cities", "confidence")
    ) == {
        ("restyled", "original", 2, "high"): 1,
        ("letter swapped", "original", 1, "medium"): 1,
        ("letter missing", "original", 1, "medium"): 1,
        ("namesake", "original", 0, "low"): 1,
        ("firm with legal form", "firm", 1, "high"): 1,
        ("former name", "married", 2, "high"): 1,
    }


@pytest.mark.parametrize(
    ("names", "links"),
    [
        (["John Smith", "Jon Smithe", "Jon Smiths"], {(2, 1)}),
        (["John Smith", "Jon Smithe", "Jon Smith"], {(2, 0), (2, 1)}),
        (
            ["John Smith", *["Jon Smithe", "Jon Smiths"] * 50],
            {(key, 1) for key in range(2, 101)} | {(key, 2) for key in range(3, 101)},
        ),
    ],
)
def test_older_similar_name_does_not_mask_matches(spark, names, links):
    customers_df = create_dataframe(
        spark,
        [(key, str(key), name) for key, name in enumerate(names)],
        "customer_key bigint, customer_id string, customer_name string",
    )
    matches_df = find_duplicates(
        customers_df, customers_df.selectExpr("customer_id", "'01' AS postal_code")
    )
    pairs_df = matches_df.selectExpr("int(customer_id)", "int(matched_id)")
    assert rows_of(pairs_df) == dict.fromkeys(links, 1)


def test_seeded_duplicate_is_matched_via_facts_and_scored(spark, tmp_path):
    candidates = [(71, "C-7", "Ada Volle", 10, *NOW), (72, "C-8", "Ada Vole", 10, *NOW)]
    source = write_shop_tables(
        tmp_path,
        dim_customer=stored_rows(
            CUSTOMER, [*DIMENSION_VERSIONS[CUSTOMER], *candidates]
        ),
        fact_sales=[
            make_fact_row(),
            make_fact_row(customer_key=71),
            make_fact_row(customer_key=72, city_key=41),
        ],
    )
    assert match_duplicate_customers(spark, source).collect() == [
        ("C-7", "Ada Volle", "C-1", "Ada Vole", 0.875, 1, "medium")
    ]


def test_links_all_customers_sharing_a_name_in_any_version(spark, awkward, empty):
    same_name_sql = """
        SELECT customer_id FROM (
            SELECT customer_id, min(customer_key) AS first_key,
                unnest(list(customer_name)) AS name
            FROM dim_customer WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
            GROUP BY customer_id)
        WHERE regexp_matches(name, '[a-z]')
        QUALIFY first_key > min(first_key) OVER (PARTITION BY name)"""
    matches = match_duplicate_customers(spark, awkward, namesakes=True).collect()
    linked_ids = {(row.customer_id,) for row in matches if row.similarity == 1}
    assert set(query(awkward, same_name_sql)) <= linked_ids
    assert all(row.customer_id != row.matched_id for row in matches)
    assert match_duplicate_customers(spark, empty).collect() == []
