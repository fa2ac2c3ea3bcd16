"""Recommendation quality metrics, mostly evaluated against a temporal holdout of later ratings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmate.operators.catalog import UNKNOWN
from shelfmate.operators.joins import LookupJoiner, count_rows_per_key, lookup_join
from shelfmate.operators.model import cooccurrence, fit_tallies, normalize
from shelfmate.operators.ranking import (
    select_top_k_per_user,
    filter_unseen_candidates,
    recommend_top_unseen,
    add_scores,
)
from shelfmate.operators.ratings import (
    USER_ITEM_KEY,
    select_interactions,
    aggregate_ratings,
)
from shelfmate.operators.scoring import get_score_terms, score_tallies
from shelfmate.operators.variants import select_top_cells
from shelfmate.sources import scratch


def compute_ranking_metrics(
    train: DataFrame, test: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute precision, recall, hit rate and NDCG at each cutoff `k`.

    Metrics are averaged over all users with training ratings and a new item in the test set,
    including those who get no recommendations.
    """
    train_stats = aggregate_ratings(train)
    targets, eval_user_stats = _build_holdout(train_stats, test)
    recommendations = recommend_top_unseen(
        fit_tallies(train_stats), eval_user_stats, max(cutoffs)
    )
    rank = F.col("rank")
    n_targets = F.col("n_targets")
    per_user = (
        targets.join(recommendations, USER_ITEM_KEY, "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_targets"),
            *(F.count_if(rank <= k).alias(f"hits_{k}") for k in cutoffs),
            *(
                F.sum(F.when(rank <= k, 1 / F.log2(rank + 1))).alias(f"gain_{k}")
                for k in cutoffs
            ),
        )
    )
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(r + 2) for r in range(max(cutoffs))))
    )

    def metrics_at(k: int) -> Column:
        hits = F.col(f"hits_{k}")
        ideal_dcg = F.element_at(ideal_dcgs, F.least(F.lit(k), n_targets).cast("int"))
        return F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("n_users"),
            F.avg(hits / k).alias("precision"),
            F.avg(hits / n_targets).alias("recall"),
            F.avg(F.least(hits, F.lit(1))).alias("hit_rate"),
            F.avg(F.zeroifnull(f"gain_{k}") / ideal_dcg).alias("ndcg"),
        )

    return per_user.agg(F.array(*map(metrics_at, cutoffs)).alias("means")).select(
        F.inline("means")
    )


def pruning_sweep(
    train: DataFrame, test: DataFrame, cell_limits: Sequence[int], k: int
) -> DataFrame:
    """Report model size and the number of users with a top-k hit for each per-candidate cell limit.

    The cells are ranked once, and all the pruned models are scored in one pass.
    """
    train_stats = aggregate_ratings(train)
    targets, eval_user_stats = _build_holdout(train_stats, test)
    max_cells = F.explode(F.lit(list(cell_limits))).alias("max_cells")
    ranked_cells = select_top_cells(cooccurrence(train_stats), max(cell_limits)).select(
        "*", max_cells
    )
    retained_cells = ranked_cells.filter(F.col("rank") <= F.col("max_cells"))
    models = scratch.save(normalize(retained_cells, ["max_cells"]))
    # Pruning may drop a candidate's diagonal cell. A zero-count placeholder still marks it as rated.
    diagonal_cells = models.filter(F.col("rank") == 1).withColumns(
        {"item_b": F.col("item_a"), "co_count": F.lit(0)}
    )
    scores = score_tallies(
        models.unionByName(diagonal_cells), eval_user_stats, carry=["max_cells"]
    )
    recommendations = select_top_k_per_user(
        filter_unseen_candidates(scores), k, per=["max_cells"]
    )
    hits = recommendations.join(targets, USER_ITEM_KEY, "semi").groupBy("max_cells")
    n_users = targets.agg(F.count_distinct("user_id")).scalar()
    return (
        train.sparkSession.range(1)
        .select(max_cells)
        .join(
            models.groupBy("max_cells").agg(F.count("*").alias("n_cells")),
            "max_cells",
            "left",
        )
        .join(hits.agg(F.count_distinct("user_id").alias("n_hit")), "max_cells", "left")
        .fillna(0)
        .select("max_cells", "n_cells", n_users.alias("n_users"), "n_hit")
    )


def _build_holdout(
    train_stats: DataFrame, test: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize known users' new items in the test set, and those users' training stats."""
    new_items = scratch.save(
        select_interactions(test).distinct().join(train_stats, USER_ITEM_KEY, "anti")
    )
    known_users = train_stats.select("user_id").distinct()
    targets = scratch.save(lookup_join(new_items, known_users, ["user_id"], "semi"))
    eval_users = targets.select("user_id").distinct()
    return targets, scratch.save(
        lookup_join(train_stats, eval_users, ["user_id"], "semi")
    )


def predict_from_neighbours(train: DataFrame, test: DataFrame) -> DataFrame:
    """Add a predicted rating to each test row, with a `basis` column naming the method used.

    The prediction is the mean of the user's other ratings weighted by co-occurrence with the item
    ('neighbours'), falling back to the item mean ('item') and then the global mean ('global').
    """
    train_stats = aggregate_ratings(train)
    test = scratch.save(test)
    test_key_counts = scratch.save(count_rows_per_key(test, USER_ITEM_KEY))

    def weighted_mean(weight: Column) -> Column:
        return F.sum(weight * F.col("rating_sum")) / F.sum(weight * F.col("n_rows"))

    neighbour_means = (
        get_score_terms(
            fit_tallies(train_stats),
            train_stats,
            test_key_counts.select(*USER_ITEM_KEY),
        )
        .filter(F.col("source_id") != F.col("item_id"))
        .groupBy(*USER_ITEM_KEY)
        .agg(weighted_mean(F.col("co_count")).alias("neighbour_mean"))
    )
    item_means = scratch.save(
        train_stats.groupBy("item_id").agg(weighted_mean(F.lit(1)).alias("item_mean"))
    )
    global_mean = train_stats.agg(weighted_mean(F.lit(1))).scalar()
    basis = (
        F.when(F.isnotnull("neighbour_mean"), "neighbours")
        .when(F.isnotnull("item_mean"), "item")
        .otherwise("global")
    )
    with_item_mean = lookup_join(test, item_means, ["item_id"], "left")
    return (
        LookupJoiner(test_key_counts, USER_ITEM_KEY)
        .join(with_item_mean, neighbour_means, "left")
        .select(
            *test.columns,
            F.coalesce("neighbour_mean", "item_mean", global_mean).alias("prediction"),
            basis.alias("basis"),
        )
    )


def click_rates_by_score_band(
    impressions: DataFrame,
    model: DataFrame,
    rating_stats: DataFrame,
    band_edges: Sequence[float],
) -> DataFrame:
    """Compute click-through rate by score band: 0 for unscored, 1 below the first edge, and so on."""
    labelled = impressions.select("impression_id", *USER_ITEM_KEY, "clicked").dropna(
        subset="clicked"
    )
    band = sum(((F.col("score") >= edge).cast("int") for edge in band_edges), F.lit(1))
    return (
        add_scores(scratch.save(labelled.distinct()), model, rating_stats)
        .groupBy(F.zeroifnull(band).alias("band"))
        .agg(F.count("*").alias("n_shown"), F.count_if("clicked").alias("n_clicked"))
        .withColumn("click_rate", F.col("n_clicked") / F.col("n_shown"))
    )


def compute_exposure(recommendations: DataFrame, products: DataFrame) -> DataFrame:
    """Compute catalog coverage, total exposure and the Gini coefficient for each department.

    Gini is defined over all product pairs but is computed from an exposure histogram: a product's
    exposure is added once per less exposed product and subtracted once per more exposed product.
    """
    item_exposure = recommendations.groupBy("item_id").agg(
        F.count("*").alias("exposure")
    )
    histogram = (
        products.join(item_exposure, "item_id", "left")
        .fillna({"department": UNKNOWN, "exposure": 0})
        .groupBy("department", "exposure")
        .agg(F.count("*").alias("n"))
    )
    department_window = Window.partitionBy("department")
    n_at_or_below = F.sum("n").over(department_window.orderBy("exposure"))
    n_at_or_above = F.sum("n").over(department_window.orderBy(F.desc("exposure")))
    n_slots = F.col("n") * F.col("exposure")
    pairwise_diff_sum = F.sum(n_slots.cast("double") * F.col("lead"))
    return (
        histogram.withColumn("lead", n_at_or_below - n_at_or_above)
        .groupBy("department")
        .agg(
            F.sum("n").alias("n_products"),
            F.sum(F.when(F.col("exposure") > 0, F.col("n")).otherwise(0)).alias(
                "n_exposed"
            ),
            F.sum(n_slots).alias("n_slots"),
            F.try_divide(
                pairwise_diff_sum, F.sum("n").cast("double") * F.sum(n_slots)
            ).alias("gini"),
        )
    )
