"""Compare generic operators with brute-force results, lowering size limits to force partitioning."""

from collections import Counter, defaultdict
from random import Random

from martwright.model import FACT_COLUMNS, FACTS, table_schema
from martwright.operators import version_order
from martwright.operators.components import find_connected_components, link_to_min_node
from martwright.operators.keys import assign_keys
from martwright.operators.merge import apply_merge, plan_merge
from martwright.operators.spans import resolve_overlapping_spans
from martwright.sources.snapshots import materialize
from tests.builders import day, create_dataframe
from tests.comparison import rows_of


def test_keys_are_consecutive_in_code_point_order(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    names = [None, *sorted(["", "Z", "a", "～", "😀", *map(str, range(500))])]
    df = create_dataframe(
        spark, [(name,) for name in Random(1).sample(names, len(names))], "name string"
    )
    keyed_df = assign_keys(df.repartition(5), "key", ["name"], 2**40)
    assert dict(keyed_df.collect()) == dict(enumerate(names, 2**40 + 1))


def test_multi_batch_merge_matches_sequential_merges(spark):
    rng = Random(2)

    def make_random_fact(tag: str) -> tuple:
        row_id = rng.choice([None, *map(str, range(60))])
        return (row_id, rng.choice([tag, None]), *[None] * (len(FACT_COLUMNS) - 2))

    existing_rows = [make_random_fact(f"stored {i}") for i in range(30)]
    rows_by_day = {
        batch_day: [make_random_fact(f"{batch_day}.{i}") for i in range(40)]
        for batch_day in range(1, 6)
    }

    expected, expected_actions = existing_rows, Counter()
    for batch_day, batch_rows in rows_by_day.items():
        existing_ids = {row[0] for row in expected} - {None}
        id_counts = Counter(row[0] for row in batch_rows)
        updates = {
            row[0]: row
            for row in batch_rows
            if row[0] in existing_ids and id_counts[row[0]] == 1
        }
        expected = [updates.get(row[0], row) for row in expected]
        expected += [row for row in batch_rows if row[0] not in existing_ids]
        for row_id, *_ in batch_rows:
            action = (
                "updated"
                if row_id in updates
                else "blocked" if row_id in existing_ids else "inserted"
            )
            expected_actions[day(batch_day), action] += 1

    incoming_rows = [
        (day(batch_day), *row)
        for batch_day, batch_rows in rows_by_day.items()
        for row in batch_rows
    ]
    existing_df = create_dataframe(spark, existing_rows, table_schema(FACTS))
    incoming_df = create_dataframe(
        spark, incoming_rows, f"load_date date, {table_schema(FACTS)}"
    )
    plan_df = materialize(plan_merge(incoming_df, existing_df), "plan")
    assert rows_of(apply_merge(existing_df, plan_df)) == Counter(expected)
    assert rows_of(plan_df.select("load_date", "action")) == expected_actions


def test_running_min_and_max_carry_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(version_order, "BLOCK_BITS", 5)
    rng = Random(3)
    rows = [
        (rng.choice(["a", "b", None]), day(rng.randint(1, 3)), key, rng.randrange(1000))
        for key in rng.sample(range(-200, 200), 200)
    ]
    versions_df = create_dataframe(
        spark, rows, "id string, eff_start_date date, surrogate_key bigint, v bigint"
    )
    result_df = version_order.add_preceding_max(versions_df, ["id"], "v", "highest")
    result_df = version_order.add_following_min(result_df, ["id"], "v", "lowest")

    expected = Counter()
    for group in ("a", "b", None):
        history = sorted(row[1:] for row in rows if row[0] == group)
        values = [value for *_, value in history]
        for i, version in enumerate(history):
            extremes = max(values[:i], default=None), min(values[i + 1 :], default=None)
            expected[group, *version, *extremes] += 1
    assert rows_of(result_df) == expected


def test_overlapping_spans_resolve_to_max_holder_at_each_point(spark, monkeypatch):
    monkeypatch.setattr("martwright.operators.spans.STRETCH", 3)
    rng = Random(4)
    input_spans = [
        (rng.choice([*"abcdef", None]), start, start + rng.randint(-2, 8), holder)
        for holder in range(80)
        for start in [rng.randrange(40)]
    ]
    expected = {
        (key, point): holder
        for key, start, end, holder in input_spans
        for point in range(start, end)
        if key is not None
    }
    schema = "business_key string, span_start bigint, span_end bigint, holder bigint"
    resolved_spans = resolve_overlapping_spans(
        create_dataframe(spark, input_spans, schema)
    ).collect()
    actual = [
        ((key, point), holder)
        for key, start, end, holder in resolved_spans
        for point in range(start, end)
    ]
    assert sorted(actual) == sorted(expected.items())


def test_finds_connected_components_for_long_chains_and_large_groups(spark):
    rng = Random(5)
    chain = rng.sample(range(150), 150)
    memberships = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    memberships += [(node, "crowd") for node in range(200, 500)]
    memberships += [
        (rng.randrange(490, 600), str(rng.randrange(70))) for _ in range(120)
    ]

    groups = defaultdict(set)
    for node, name in memberships:
        groups[name].add(node)
    component_by_node = {node: {node} for node, _ in memberships}
    for nodes in groups.values():
        merged = set().union(*(component_by_node[node] for node in nodes))
        component_by_node |= dict.fromkeys(merged, merged)

    edges_df = link_to_min_node(
        create_dataframe(spark, memberships, "id bigint, name string"), "id", "name"
    )
    assert rows_of(find_connected_components(edges_df)) == Counter(
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    )
