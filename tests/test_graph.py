"""Test the iterative jobs against pure-Python reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfmate.operators import graph as algorithms
from shelfmate.operators.catalog import resolve_final_successors
from shelfmate.operators.walks import compute_item_random_walks
from shelfmate.plans import core_sql, graph, learning
from shelfmate.sources import scratch
from tests.comparing import assert_rows_equal, make_df, run_query


def cells(data_dir):
    return run_query(
        data_dir, f"SELECT item_a, item_b, weight FROM ({core_sql.FIT_MODEL})"
    )


def load_user_items(data_dir):
    return run_query(data_dir, f"WITH {core_sql.USER_ITEMS_CTE} SELECT * FROM held")


def build_item_adjacency(data_dir):
    """Build an item adjacency map weighted by the number of users each pair shares."""
    baskets = defaultdict(list)
    adjacency = defaultdict(Counter)
    for user, item in load_user_items(data_dir):
        baskets[user].append(item)
    for basket in baskets.values():
        for item in basket:
            adjacency[item].update(other for other in basket if other != item)
    return adjacency


def add_group_sizes(labels):
    sizes = Counter(labels.values())
    return [(item, label, sizes[label]) for item, label in labels.items()]


def check_pagerank(spark, data_dir):
    model = cells(data_dir)
    items = {a for a, _, _ in model}
    ranks = {item: 1 / len(items) for item in items}
    for _ in range(20):
        prev_ranks = ranks
        ranks = {item: 0.15 / len(items) for item in items}
        for a, b, weight in model:
            ranks[b] += 0.85 * prev_ranks[a] * weight
    assert_rows_equal(graph.item_pagerank(spark, data_dir), ranks.items())


def check_components(spark, data_dir):
    adjacency = build_item_adjacency(data_dir)
    labels = {}
    for root in sorted(adjacency):
        frontier = [root]
        while frontier:
            item = frontier.pop()
            if item not in labels:
                labels[item] = root
                frontier.extend(adjacency[item])
    assert_rows_equal(graph.item_components(spark, data_dir), add_group_sizes(labels))


def check_communities(spark, data_dir):
    adjacency = build_item_adjacency(data_dir)
    labels = {item: item for item in adjacency}

    def select_label(item):
        votes = Counter({labels[item]: max(adjacency[item].values(), default=1)})
        for neighbour, weight in adjacency[item].items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    for _ in range(10):
        labels = {item: select_label(item) for item in adjacency}
    assert_rows_equal(graph.item_communities(spark, data_dir), add_group_sizes(labels))


def check_dense_core(spark, data_dir):
    core, prev_size = load_user_items(data_dir), None
    while len(core) != prev_size:
        prev_size = len(core)
        user_degrees, item_degrees = Counter(user for user, _ in core), Counter(
            item for _, item in core
        )
        core = [
            (user, item)
            for user, item in core
            if user_degrees[user] >= 5 and item_degrees[item] >= 5
        ]
    expected = [
        (user, item, user_degrees[user], item_degrees[item]) for user, item in core
    ]
    assert_rows_equal(graph.dense_rating_core(spark, data_dir), expected)


def check_biases(spark, data_dir):
    valid_sql = f"SELECT DISTINCT * FROM ratings WHERE {core_sql.USABLE_PREDICATE} AND isfinite(rating)"
    ratings = run_query(data_dir, f"SELECT user_id, item_id, rating FROM ({valid_sql})")
    rows = [
        {"user": ("user", u), "item": ("item", i), "rating": r} for u, i, r in ratings
    ]
    mean = sum(row["rating"] for row in rows) / max(len(rows), 1)
    counts = Counter(row[side] for row in rows for side in ("user", "item"))
    biases = defaultdict(float)
    for side, other in [("item", "user"), ("user", "item")] * 10:
        residual_sums = defaultdict(float)
        for row in rows:
            residual_sums[row[side]] += row["rating"] - mean - biases[row[other]]
        biases.update(
            {key: total / (counts[key] + 5) for key, total in residual_sums.items()}
        )
    expected = [(*key, count, mean + biases[key]) for key, count in counts.items()]
    assert_rows_equal(learning.rating_bias_model(spark, data_dir), expected)


def test_long_replacement_chain_resolves_to_final_successor(spark):
    chain = [(n, n + 1) for n in range(100)]
    cycle = [(1000 + n, 1000 + (n + 1) % 8) for n in range(8)]
    products = make_df(spark, "item_id bigint, replaced_by bigint", chain + cycle)
    assert_rows_equal(resolve_final_successors(products), [(n, 99) for n in range(99)])


@pytest.fixture
def saved_tables(monkeypatch):
    """Capture the contents of every intermediate table written during the test."""
    tables, write = [], scratch._write

    def write_and_record(df, path):
        write(df, path)
        tables.append(pq.read_table(path.removeprefix("file:")).to_pydict())

    monkeypatch.setattr(scratch, "_write", write_and_record)
    return tables


def test_random_walk_writes_no_rows_for_unseeded_component(spark, saved_tables):
    edges = [
        (a, b, 0.5)
        for component in ((1, 2), (8, 9))
        for a in component
        for b in component
    ]
    model = make_df(spark, "item_a bigint, item_b bigint, weight double", edges)
    actual = compute_item_random_walks(
        model, make_df(spark, "item_id bigint", [(1,)]), 0.5, 0.05
    ).sort("item_id")
    assert [row.probability for row in actual.collect()] == pytest.approx(
        [0.75, 0.25], abs=0.05
    )
    assert not any(
        {8, 9} & set(column) for table in saved_tables for column in table.values()
    )


def test_k_core_peeling_writes_only_degrees_and_frontiers(spark, saved_tables):
    biclique = [(user, item) for user in (0, -1) for item in (0, -1)]
    chain = [(n, n - step) for n in range(1, 4) for step in (0, 1)]
    core = algorithms.k_core(
        make_df(spark, "user_id bigint, item_id bigint", biclique + chain), 2
    )
    assert_rows_equal(core, [(*pair, 2, 2) for pair in biclique])
    assert not any({"user_id", "item_id"} <= table.keys() for table in saved_tables)
