"""Test that fitting and scoring write and shuffle no more rows than necessary."""

import re
from itertools import groupby

import pytest

from shelfmate.operators import joins, ranking
from shelfmate.operators.gathering import join_aggregate
from shelfmate.operators.model import cooccurrence, fit_tallies
from shelfmate.operators.ratings import aggregate_ratings
from shelfmate.operators.scoring import score_tallies
from shelfmate.session import configured
from shelfmate.sources import scratch
from tests.comparing import assert_df_equal, make_df

# A shelf is a group of three items. Each user rates two items from a single shelf.
SHELVES, USERS = 40, 600
ITEMS, CELLS = 3 * SHELVES, 9 * SHELVES


@pytest.fixture(autouse=True)
def in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "LEAST_ROWS_PER_TASK", 1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def tallies(spark):
    item_expr = (
        f"id % {SHELVES} * 3 + (id div {SHELVES} + id div {USERS}) % 3 AS item_id"
    )
    return aggregate_ratings(
        spark.range(2 * USERS).selectExpr(
            f"id % {USERS} AS user_id", item_expr, "4D rating"
        )
    )


@pytest.fixture
def saved_sizes(spark, monkeypatch):
    row_counts = []

    def write_and_record(df, path, write=scratch._write):
        write(df, path)
        row_counts.append(spark.read.schema(df.schema).parquet(path).count())

    monkeypatch.setattr(scratch, "_write", write_and_record)
    return row_counts


@pytest.fixture
def shuffle_sizes(capsys):
    def get_shuffle_sizes(df):
        """Return the row count of each shuffle in an executed DataFrame, last shuffle first."""
        df.explain("formatted")
        counts = re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
        return [float(count) for count in counts]

    return get_shuffle_sizes


def test_adding_categories_does_not_copy_model(spark, tallies, saved_sizes):
    products = spark.range(ITEMS).selectExpr("id AS item_id", "id div 3 AS category_id")
    recommendations = ranking.recommend_diversified(
        fit_tallies(tallies), tallies, products, 10, 3
    ).collect()
    actual = sorted(
        (row.user_id, row.category_id, row.score) for row in recommendations
    )
    assert actual == [(user, user % SHELVES, 2.0) for user in range(USERS)]
    assert saved_sizes.count(CELLS) == 1


def test_partitioning_users_does_not_copy_ratings(tallies, saved_sizes):
    scores = score_tallies(fit_tallies(tallies), tallies).collect()
    assert sorted(row.score for row in scores) == [2.0] * USERS + [3.0] * 2 * USERS
    assert max(saved_sizes) == USERS


def test_join_aggregate_handles_null_owners_and_unmatched_keys(spark):
    rows = [(owner, key) for owner in (None, 1, 2) for key in (None, *range(9))]
    left = make_df(spark, "owner int, key int", rows)
    right = make_df(spark, "key int, x int", [(4, 7)])

    def aggregate(df):
        return df.groupBy("owner", "x").count()

    assert_df_equal(
        join_aggregate(left, right, ["key"], "owner", aggregate),
        aggregate(left.join(right, "key")),
    )


def test_identical_baskets_are_paired_in_same_partition(spark, tallies, shuffle_sizes):
    with configured(spark, {"spark.sql.shuffle.partitions": "6"}):
        counts = cooccurrence(tallies)
        assert (
            sorted(row.co_count for row in counts.collect())
            == [5] * 2 * ITEMS + [10] * ITEMS
        )
    n_distinct_baskets = 3 * SHELVES
    assert shuffle_sizes(counts)[0] <= n_distinct_baskets * 2**2


def test_full_storefront_lists_are_not_reshuffled(
    spark, tallies, saved_sizes, shuffle_sizes
):
    sellable_items = spark.range(ITEMS).toDF("item_id")
    target_users = spark.range(USERS + 1).toDF("user_id")
    recommendations = ranking.recommend_for_storefront(
        fit_tallies(tallies), tallies, sellable_items, target_users, 1
    )
    assert sorted(row.source for row in recommendations.collect()) == [
        "personal"
    ] * USERS + ["popular"]
    assert max(shuffle_sizes(recommendations)) < USERS
    assert saved_sizes.count(CELLS) == 1


def test_saved_counts_are_clustered_by_candidate(spark, tallies):
    files = fit_tallies(tallies).select("item_a", "item_b").inputFiles()
    candidate_ids = [row.item_a for row in spark.read.parquet(*files).collect()]
    assert len(candidate_ids) == CELLS
    assert len(list(groupby(candidate_ids))) < ITEMS + len(files)


def test_saved_rating_aggregates_are_clustered_by_user(tallies):
    run_lengths = [
        len(list(group))
        for _, group in groupby(row.user_id for row in tallies.collect())
    ]
    assert run_lengths == [2] * USERS
