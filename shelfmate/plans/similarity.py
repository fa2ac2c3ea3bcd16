"""Table jobs for item similarity, frequent itemset mining and user similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmate.operators import association, itemsets, similar_items, similar_users
from shelfmate.operators.joins import shuffles_sized_for
from shelfmate.operators.ratings import (
    filter_finite_ratings,
    build_user_items,
    aggregate_ratings,
)
from shelfmate.sources import scratch
from shelfmate.sources.tables import read_table

# Chi-squared critical value for one degree of freedom at p = 0.001.
CHI_SQUARE_CRITICAL_VALUE = 10.83


def bought_together_parts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the `k` parts most often bought with each part, treating each order as a basket."""
    line_items = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_partkey"
    )
    with shuffles_sized_for(spark, line_items.count()):
        baskets = scratch.save(
            line_items.toDF("user_id", "item_id").dropna().distinct()
        )
    return association.top_k_by_confidence(baskets, k).withColumnRenamed(
        "n_both", "n_orders"
    )


def item_overlap_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popularity-normalized similarity (Jaccard, cosine and lift) for each item pair."""
    return association.overlap_similarity(_load_user_items(spark, data_dir))


def item_rating_correlation(
    spark: SparkSession, data_dir: str, min_users: int = 3
) -> DataFrame:
    """Compute the rating correlation of each product pair across the users who rated both."""
    aggregated_ratings = aggregate_ratings(
        filter_finite_ratings(read_table(spark, data_dir, "ratings"))
    )
    return association.rating_correlation(aggregated_ratings, min_users)


def significant_item_pairs(
    spark: SparkSession, data_dir: str, min_llr: float = CHI_SQUARE_CRITICAL_VALUE
) -> DataFrame:
    """Find item pairs that co-occur more than expected by chance, using a log-likelihood ratio test."""
    return association.significant_pairs(_load_user_items(spark, data_dir), min_llr)


def approx_heavy_pairs(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the most frequent item pairs (heavy hitters) without counting every pair."""
    return association.heavy_hitter_pairs(_load_user_items(spark, data_dir), one_in)


def approx_similar_items(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.4, tolerance: float = 0.05
) -> DataFrame:
    """Find similar product pairs by approximate cosine similarity of their positive ratings."""
    positive_ratings = filter_finite_ratings(
        read_table(spark, data_dir, "ratings")
    ).filter(F.col("rating") > 0)
    return similar_items.find_cosine_pairs(
        aggregate_ratings(positive_ratings), min_cosine, tolerance
    )


def cold_item_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Match cold-start (unrated) products to rated neighbours they can be shown alongside."""
    products = read_table(spark, data_dir, "products")
    return similar_items.find_cold_start_neighbours(
        products, read_table(spark, data_dir, "ratings"), k
    )


def frequent_item_bundles(
    spark: SparkSession, data_dir: str, min_users: int = 10, max_size: int = 4
) -> DataFrame:
    """Mine frequent itemsets with a support of at least `min_users` users."""
    return itemsets.find_bundles(_load_user_items(spark, data_dir), min_users, max_size)


def bundle_completion_rules(
    spark: SparkSession, data_dir: str, min_users: int = 5, min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules that predict a third product from a product pair."""
    return itemsets.mine_association_rules(
        _load_user_items(spark, data_dir), min_users, min_confidence
    )


def lookalike_accounts(
    spark: SparkSession, data_dir: str, min_items: int = 20, min_jaccard: float = 0.8
) -> DataFrame:
    """Find accounts with long, near-duplicate histories, a sign of fraud rings inflating counts."""
    threshold = Fraction(min_jaccard).limit_denominator()
    return similar_users.find_similar_user_pairs(
        _load_user_items(spark, data_dir), min_items, threshold
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, min_items: int = 5, k: int = 5
) -> DataFrame:
    """Find approximate nearest neighbours for each user with at least `min_items` rated items."""
    return similar_users.find_nearest_peers(
        _load_user_items(spark, data_dir), min_items, k
    )


def _load_user_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_user_items(read_table(spark, data_dir, "ratings"))
