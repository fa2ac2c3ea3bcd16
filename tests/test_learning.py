"""Test that trained models produce valid output and beat simple baselines on realistic data."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfmate.learning.clicks import build_click_features
from shelfmate.learning.least_squares import ridge_fit
from shelfmate.learning.segments import segment
from shelfmate.plans import learning
from shelfmate.plans.core_sql import USER_ITEMS_CTE, USABLE_PREDICATE
from shelfmate.plans.periods import HOLDOUT_START, MIDYEAR
from shelfmate.plans.reports_sql import HOLDOUT_CTE, TRAINING_PREDICATE
from shelfmate.plans.similarity_sql import OVERLAPS_CTE
from shelfmate.sources.scratch import new_scratch_path
from shelfmate.sources.tables import read_table
from tests.comparing import assert_df_equal, connect_duckdb, make_df, run_query

# Skip accuracy checks on samples with fewer rows than this.
MIN_SAMPLE_SIZE = 500


def query_sets_by_user(data_dir, sql):
    items_by_user = defaultdict(set)
    for user, item in run_query(data_dir, sql):
        items_by_user[user].add(item)
    return items_by_user


def rating_factors(spark, data_dir):
    valid_sql = f"(SELECT DISTINCT * FROM ratings WHERE {USABLE_PREDICATE} AND isfinite(rating))"
    holdout = run_query(
        data_dir,
        f"SELECT rating_id, rating FROM {valid_sql} WHERE NOT ({TRAINING_PREDICATE})",
    )
    actual = learning.factor_rating_predictions(spark, data_dir).toPandas()
    assert sorted(zip(actual.rating_id, actual.rating)) == sorted(holdout)
    assert actual.prediction.between(0.5, 5).all()
    if len(actual) >= MIN_SAMPLE_SIZE:
        [(mean,)] = run_query(
            data_dir, f"SELECT avg(rating) FROM {valid_sql} WHERE {TRAINING_PREDICATE}"
        )
        error = np.linalg.norm(actual.rating - actual.prediction)
        assert error <= 0.87 * np.linalg.norm(actual.rating - mean)


def implicit_factors(spark, data_dir):
    seen_by_user = query_sets_by_user(
        data_dir, f"WITH {HOLDOUT_CTE} SELECT user_id, item_id FROM used"
    )
    targets = query_sets_by_user(data_dir, f"WITH {HOLDOUT_CTE} SELECT * FROM targets")
    n_users = Counter(item for items in seen_by_user.values() for item in items)
    recommendations = defaultdict(list)
    output_path = new_scratch_path(spark, "factors")
    actual = learning.implicit_factor_recommendations(spark, data_dir, output_path)
    for user, *entry in sorted(actual.collect()):
        recommendations[user].append(entry)
    user_factors = dict(spark.read.parquet(f"{output_path}/users").collect())
    item_factors = pd.DataFrame(
        dict(spark.read.parquet(f"{output_path}/items").collect())
    )
    assert set(recommendations) <= set(seen_by_user)
    for user, seen in seen_by_user.items():
        ranks, items, scores = zip(*recommendations[user])
        assert ranks == tuple(range(1, min(10, len(n_users) - len(seen)) + 1))
        assert len(set(items) & set(n_users) - seen) == len(items)
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )
        unseen_scores = (user_factors[user] @ item_factors.values)[
            ~item_factors.columns.isin(seen)
        ]
        np.testing.assert_allclose(scores, np.sort(unseen_scores)[::-1][:10], atol=1e-9)
    if len(targets) >= MIN_SAMPLE_SIZE:
        popular_items = sorted(n_users, key=lambda item: (-n_users[item], item))
        hits = popular_hits = 0
        for user, relevant in targets.items():
            hits += any(item in relevant for _, item, _ in recommendations[user])
            popular_hits += bool(
                relevant
                & set([i for i in popular_items if i not in seen_by_user[user]][:10])
            )
        assert hits > 1.5 * popular_hits


def item_vectors(spark, data_dir):
    sql = f"WITH {USER_ITEMS_CTE} SELECT item_id, count(*) FROM held GROUP BY 1 HAVING count(*) >= 5"
    actual = learning.item_vectors(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(run_query(data_dir, sql))
    vectors = {row.item_id: np.array(row.embedding) for row in actual}
    assert all(len(v) == 32 and abs(v @ v - 1) < 1e-9 for v in vectors.values())
    if (n := len(vectors)) >= MIN_SAMPLE_SIZE:
        sql = (
            f"WITH {OVERLAPS_CTE} SELECT item_a, item_b FROM overlap WHERE n_both >= 5"
        )
        related_similarity = np.mean(
            [vectors[a] @ vectors[b] for a, b in run_query(data_dir, sql)]
        )
        vector_sum = sum(vectors.values())
        assert related_similarity - (vector_sum @ vector_sum - n) / (n * (n - 1)) >= 0.5


def segments(spark, data_dir):
    sql = f"""
    WITH {USER_ITEMS_CTE} SELECT user_id, department, count(*) AS n FROM held JOIN products USING (item_id)
    WHERE department IS NOT NULL GROUP BY ALL
    """
    counts = (
        connect_duckdb(data_dir).sql(sql).df().set_index(["user_id", "department"]).n
    )
    counts = counts.unstack(fill_value=0)
    output_path = new_scratch_path(spark, "centres")
    actual = (
        learning.shopper_segments(spark, data_dir, output_path)
        .toPandas()
        .set_index("user_id")
    )
    assert actual.n_items.to_dict() == counts.sum(axis=1).to_dict()
    if len(actual):
        assert actual.segment.between(0, 7).all()
        profiles = counts.div(counts.sum(axis=1), axis=0)
        centroids = profiles.groupby(actual.segment).mean()
        saved = (
            spark.read.parquet(output_path)
            .toPandas()
            .set_index(["segment", "department"])
            .share
        )
        np.testing.assert_allclose(saved.unstack(fill_value=0), centroids)
        distances = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
        assigned_centroids = centroids.loc[actual.segment[profiles.index]]
        assigned_distances = ((profiles.values - assigned_centroids.values) ** 2).sum(
            axis=1
        )
        assert (assigned_distances <= distances.min(axis=1) + 1e-12).all()
        assert (
            assigned_distances.sum()
            <= 0.5 * ((profiles - profiles.mean()) ** 2).values.sum()
        )


def clicks(spark, data_dir):
    impressions_sql = "(SELECT DISTINCT * FROM impressions)"
    is_holdout = f"shown_at >= '{HOLDOUT_START}'"
    holdout = run_query(
        data_dir,
        f"SELECT impression_id, clicked FROM {impressions_sql} WHERE {is_holdout}",
    )
    actual = learning.click_probability_model(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(holdout)
    assert all(0 < row.probability < 1 for row in actual)
    labelled = [row[1:] for row in actual if row.clicked is not None]
    if len(labelled) >= MIN_SAMPLE_SIZE:
        clicked, probs = map(np.array, zip(*labelled))
        [(train_ctr,)] = run_query(
            data_dir,
            f"SELECT avg(clicked::INT) FROM {impressions_sql} WHERE NOT {is_holdout}",
        )
        auc = (pd.Series(probs).rank()[clicked].mean() - (clicked.sum() + 1) / 2) / sum(
            ~clicked
        )
        assert auc >= 0.62
        model_loglik, baseline_loglik = (
            np.log(np.where(clicked, p, 1 - p)).mean() for p in (probs, train_ctr)
        )
        assert model_loglik > baseline_loglik


@pytest.mark.parametrize("shop", ["medium_shop", "awkward", "empty_shop"])
@pytest.mark.parametrize(
    "check", [rating_factors, implicit_factors, item_vectors, segments, clicks]
)
def test_learned_model(check, shop, outcomes):
    outcomes[check, shop].result()


def test_ridge_fit_solves_normal_equations(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(9, 3))
    y = rng.normal(size=9)
    shared_gram = np.ones((3, 3))
    df = make_df(spark, "x array<double>, y double", zip(x.tolist(), y))
    coefficients = df.agg(
        ridge_fit("x", "y", 3, F.lit(0.5), shared_gram[np.triu_indices(3)])
    ).first()[0]
    np.testing.assert_allclose(
        coefficients, np.linalg.solve(x.T @ x + shared_gram + np.eye(3) / 2, x.T @ y)
    )


def test_segment_handles_high_cardinality_departments(spark):
    shares = "map(string(id % 2), 0.9D, 'own ' || id, 0.1D) AS shares"
    actual = segment(
        spark.range(10_500).selectExpr("id AS user_id", "10L AS n_items", shares), 2
    )
    groups = actual.groupBy("segment").agg(
        F.count("*"), F.expr("count(DISTINCT user_id % 2)")
    )
    assert [row[1:] for row in groups.collect()] == [(5_250, 1)] * 2


def test_click_features_ignore_ratings_received_after_impression(spark, awkward):
    impressions = read_table(spark, awkward, "impressions").where(
        F.col("shown_at") <= F.lit(MIDYEAR)
    )
    ratings = read_table(spark, awkward, "ratings")
    products = read_table(spark, awkward, "products")
    prior_ratings = ratings.where(F.col("received_at") < F.lit(MIDYEAR))
    assert_df_equal(
        build_click_features(impressions, ratings, products),
        build_click_features(impressions, prior_ratings, products),
    )
