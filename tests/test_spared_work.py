"""Tests that expensive operations run only on the rows that require them."""

import pytest
from pyspark.sql import functions as F

from shelfmate.learning import retrieval
from shelfmate.operators import association, joins, ordering, ranking, similar_users
from shelfmate.operators.model import fit_tallies
from shelfmate.operators.ratings import aggregate_ratings
from shelfmate.session import configured
from shelfmate.sources import scratch
from tests.comparing import assert_rows_equal, assert_df_equal, make_df


def test_bounds_are_computed_only_for_users_of_items_with_many_neighbours(
    spark, monkeypatch
):
    baskets = {1: [1, 2, 3], 2: [1, 4, 5], 3: [8, 9], 4: [8]}
    rows = [(user, item, 4.0) for user, items in baskets.items() for item in items]
    aggregated_df = aggregate_ratings(
        make_df(spark, "user_id bigint, item_id bigint, rating double", rows)
    )
    model = fit_tallies(aggregated_df)
    bounded_user_ids = set()

    def spy_highest_bounds(cells, histories, *limits, original=ranking._highest_bounds):
        bounded_user_ids.update(row.user_id for row in histories.collect())
        return original(cells, histories, *limits)

    monkeypatch.setattr(ranking, "_highest_bounds", spy_highest_bounds)
    recommendations_df = ranking.recommend_top_unseen_bounded(
        model, aggregated_df, 1, neighbours=2
    )
    assert_df_equal(
        recommendations_df, ranking.recommend_top_unseen(model, aggregated_df, 1)
    )
    assert bounded_user_ids == {1, 2}


@pytest.fixture
def holdings(spark):
    df = spark.range(900).selectExpr(
        "id % 120 AS user_id", "pmod(xxhash64(id), 25) AS item_id"
    )
    return scratch.save(df.distinct())


def test_nearest_peers_skips_per_item_comparison_for_short_histories(
    holdings, monkeypatch
):
    monkeypatch.setattr(
        similar_users, "_compared", lambda *_: pytest.fail("Items were shuffled.")
    )
    assert similar_users.find_nearest_peers(holdings, 1, 3).count() == 120 * 3


def test_tiled_and_per_item_comparisons_find_same_peers(holdings, monkeypatch):
    def find_peers(history_threshold):
        monkeypatch.setattr(similar_users, "LONG_HISTORY", history_threshold)
        return similar_users.find_nearest_peers(holdings, 5, 3)

    monkeypatch.setattr("shelfmate.operators.peer_tiles.TILE_USERS", 40)
    per_item_df = find_peers(0)
    assert_df_equal(find_peers(6), per_item_df)
    assert_df_equal(find_peers(25), per_item_df)


def test_running_total_range_partitions_only_large_groups(spark, monkeypatch):
    range_partitioned_counts = []

    def spy_in_ranges(df, order, original=ordering._in_ranges):
        range_partitioned_counts.append(df.count())
        return original(df, order)

    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", 5)
    monkeypatch.setattr(ordering, "_in_ranges", spy_in_ranges)
    rows = [(key, n) for key in range(10) for n in range(2 if key else 20)]
    skewed_df = make_df(spark, "key int, n int", rows)
    totals_df = ordering.running_total(skewed_df, ["key"], ["n"], F.lit(1), "total")
    assert_rows_equal(totals_df, [(key, n, n + 1) for key, n in rows])
    assert range_partitioned_counts == [20]


def test_shuffle_partitions_scale_with_pair_count(spark, holdings, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(joins, "LEAST_ROWS_PER_TASK", 500)
    partition_counts = []
    original_setting = spark.conf.get("spark.sql.shuffle.partitions")

    def spy_write(df, path, original=scratch._write):
        partition_counts.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        original(df, path)

    monkeypatch.setattr(scratch, "_write", spy_write)
    assert scratch.save(association.top_k_by_confidence(holdings, 2)).count() == 25 * 2
    assert (
        max(partition_counts) >= 9
        and spark.conf.get("spark.sql.shuffle.partitions") == original_setting
    )


@pytest.fixture
def saved_sizes(spark, monkeypatch):
    row_counts = []

    def spy_write(df, path, original=scratch._write):
        original(df, path)
        row_counts.append(spark.read.schema(df.schema).parquet(path).count())

    monkeypatch.setattr(scratch, "_write", spy_write)
    return row_counts


@pytest.fixture
def rivals(spark):
    """Return scores for eight users who rank forty items identically."""
    return spark.range(320).selectExpr(
        "id % 8 user_id", "id div 8 item_id", "40D - id div 8 score"
    )


def test_item_audiences_materialize_only_top_users_per_block(spark, saved_sizes):
    rows = [(0, item, 1.0) for item in range(6)] + [
        (user, 0, float(user)) for user in range(1, 51)
    ]
    aggregated_df = aggregate_ratings(
        make_df(spark, "user_id bigint, item_id bigint, rating double", rows)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        audiences_df = ranking.build_item_audiences(
            fit_tallies(aggregated_df), aggregated_df, 1
        )
        assert_rows_equal(
            audiences_df, [(item, 1, 50, 50 / 6, 50) for item in range(1, 6)]
        )
    assert max(saved_sizes) == len(rows)


def test_users_are_routed_only_to_block_with_largest_factor_norms(spark, monkeypatch):
    def make_factors(n, id_col, norm):
        factors_expr = (
            f"array({norm} * cos(id + {n / 7}), {norm} * sin(id + {n / 7})) AS factors"
        )
        return scratch.save(spark.range(n).selectExpr(f"id AS {id_col}", factors_expr))

    def spy_visits(*args, original=retrieval._visits):
        routes_df = original(*args)
        visited_blocks.update(row.block for row in routes_df.collect())
        return routes_df

    visited_blocks = set()
    monkeypatch.setattr(retrieval, "PACKET_ROWS", 8)
    monkeypatch.setattr(retrieval, "_visits", spy_visits)
    for limit_name in ("LANE_USERS", "USERS_AT_ONCE", "MAX_HITS"):
        monkeypatch.setattr(retrieval, limit_name, 7)
    users_df = make_factors(20, "user_id", "1")
    items_df = make_factors(200, "item_id", "if(id < 64, 9, 1)")
    seen_df = users_df.selectExpr("user_id", "user_id AS item_id")
    pairs_df = (
        users_df.toDF("user_id", "u")
        .crossJoin(items_df)
        .join(seen_df, seen_df.columns, "anti")
    )
    scores_df = pairs_df.selectExpr(
        *seen_df.columns, "u[0] * factors[0] + u[1] * factors[1] AS score"
    )
    assert_df_equal(
        retrieval.top_k_by_factors(users_df, items_df, seen_df, 2),
        ranking.select_top_k_per_user(scores_df, 2),
    )
    assert len(visited_blocks) == 1
