"""Test model fitting and scoring on cases small enough to verify by hand."""

import math

import pytest
from pyspark.sql import functions as F

from shelfmate import as_ratings, fit, recommend, score
from shelfmate.operators import model, scoring
from shelfmate.operators.ratings import filter_finite_ratings, aggregate_ratings
from shelfmate.sources.tables import SCHEMAS, read_table
from tests import worked_example
from tests.comparing import assert_rows_equal, assert_df_equal, make_df


def ratings(spark, *rows):
    return make_df(spark, "user_id string, item_id string, rating double", rows)


@pytest.fixture(scope="module")
def example(spark):
    return ratings(spark, *worked_example.RATINGS)


@pytest.fixture(scope="module")
def example_model(example):
    return fit(example)


def test_worked_example(example, example_model):
    assert_rows_equal(example_model, worked_example.MODEL)
    assert_rows_equal(recommend(example), worked_example.SCORES)


def test_contributions_sum_to_scores(example, example_model):
    terms = scoring.contributions(example_model, example)
    assert terms.count() == 135
    assert_rows_equal(scoring.sum_contributions(terms), worked_example.SCORES)


def test_new_user_scores_use_candidate_totals_and_ignore_unknown_items(
    spark, example_model
):
    scores = score(
        example_model, ratings(spark, ("9", "10007", 4.0), ("9", "99999", 5.0))
    )
    expected = {"10001": 4 / 21, "10004": 4 / 18, "10005": 0.4, "10007": 1.0}
    assert_rows_equal(scores, [("9", *entry) for entry in expected.items()])


def test_partial_model_matches_full_model_for_small_visitor_batch(
    spark, awkward, as_if_large, monkeypatch
):
    history = read_table(spark, awkward, "ratings")
    visitors = make_df(
        spark, SCHEMAS["visitor_ratings"], [(1, 2, 4.0), (1, 205, 1.5), (2, 999, 1.0)]
    )
    expected = score(fit(history), visitors)
    monkeypatch.delattr(scoring, "fit_tallies")
    assert_df_equal(recommend(history, for_ratings=visitors), expected)


def test_repeated_ratings_are_not_deduplicated(spark):
    df = ratings(
        spark, ("u", "B", 1.0), ("u", "A", 4.0), ("u", "A", 2.0), ("v", "B", 5.0)
    )
    assert_rows_equal(model.user_baskets(df), [("u", ["A", "A", "B"]), ("v", ["B"])])
    assert_rows_equal(
        model.cooccurrence(aggregate_ratings(df)),
        [("A", "A", 4), ("A", "B", 2), ("B", "A", 2), ("B", "B", 2)],
    )
    assert_rows_equal(
        recommend(df),
        [("u", "A", 26 / 6), ("u", "B", 3.5), ("v", "A", 10 / 6), ("v", "B", 2.5)],
    )


def test_scores_are_sparse_and_keep_zero_and_nan(spark):
    df = ratings(
        spark, ("1", "A", 4.0), ("1", "B", math.nan), ("2", "C", 0.0), ("2", "A", None)
    )
    assert_rows_equal(
        recommend(df), [("1", "A", math.nan), ("1", "B", math.nan), ("2", "C", 0.0)]
    )


def test_fit_avoids_row_level_self_join_for_shared_account(spark):
    guest_ratings = spark.range(200_000).selectExpr(
        "7 AS user_id", "id % 2 AS item_id", "1D AS rating"
    )
    assert_rows_equal(
        fit(guest_ratings),
        [(a, b, 10**10, 2 * 10**10, 0.5) for a in (0, 1) for b in (0, 1)],
    )


def test_scores_are_linear_in_ratings_regardless_of_partitioning(spark, awkward):
    df = filter_finite_ratings(read_table(spark, awkward, "ratings"))
    doubled_df = df.withColumn("rating", 2 * F.col("rating")).repartition(5)
    assert_df_equal(
        recommend(doubled_df), recommend(df).withColumn("score", 2 * F.col("score"))
    )


def test_as_ratings_maps_columns_and_validates_values(spark):
    rows = [(1, "a", "4.5"), (2, "a", "many"), (None, "a", "1"), (3, "a", None)]
    reviews = make_df(spark, "who bigint, what string, stars string", rows)
    assert_rows_equal(
        as_ratings(reviews, "who", "what", "stars", "drop"), [(1, "a", 4.5)]
    )
    with pytest.raises(Exception, match="not a number: many"):
        as_ratings(reviews, "who", "what", "stars").collect()
    with pytest.raises(ValueError):
        as_ratings(reviews, "who", "what", "stars", "ignore")
