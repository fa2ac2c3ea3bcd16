"""Build ranked recommendation lists from scores. Ties are always broken by the lowest id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmate.operators.gathering import (
    BLOCK_COLUMN,
    join_aggregate,
    owner_grouping_keys,
)
from shelfmate.operators.joins import (
    ApproximateKeyFilter,
    count_rows_per_key,
    lookup_join,
    nullable_lookup_join,
)
from shelfmate.operators.model import key_by_rated_item
from shelfmate.operators.ordering import with_global_row_number, running_total, top_k
from shelfmate.operators.ratings import (
    USER_ITEM_KEY,
    count_items_per_user,
    count_users_per_item,
)
from shelfmate.operators.scoring import score_pairs, get_score_terms, score_tallies
from shelfmate.sources import scratch

LIST_COLUMNS = ["user_id", "rank", "item_id", "score"]

# Relative tolerance for floating-point error, as bounds and scores are summed in different orders.
ROUNDING_TOLERANCE = 1e-9


def filter_unseen_candidates(scores: DataFrame) -> DataFrame:
    """Keep non-NaN scores for items the user has not rated."""
    return scores.filter(~F.col("rated") & ~F.isnan("score")).drop("rated")


def select_top_k_per_user(
    candidates: DataFrame, k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return each user's top k scores in each `per` group as (user_id, rank, item_id, score, ...)."""
    group_keys = [*owner_grouping_keys(candidates, "user_id"), *per]
    ranked = top_k(candidates, group_keys, [F.desc("score"), "item_id"], k)
    return ranked.select(*LIST_COLUMNS, *ranked.drop(*LIST_COLUMNS).columns)


def recommend_top_unseen(
    model: DataFrame,
    tallies: DataFrame,
    k: int,
    per: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top k unrated items. The `per` columns match users to their model.

    `source` is the unfiltered model that `model` was derived from, as in `score_tallies`.
    """

    def select_top_unseen(scores: DataFrame) -> DataFrame:
        return select_top_k_per_user(filter_unseen_candidates(scores), k)

    return score_tallies(model, tallies, per, choose=select_top_unseen, source=source)


def select_top_neighbours(model: DataFrame, k: int) -> DataFrame:
    """Return the k highest-weight off-diagonal cells for each rated item, with a `rank` column."""
    off_diagonal_cells = model.filter(F.col("item_a") != F.col("item_b"))
    return top_k(off_diagonal_cells, ["item_b"], [F.desc("weight"), "item_a"], k)


def recommend_top_unseen_bounded(
    model: DataFrame, tallies: DataFrame, k: int, neighbours: int
) -> DataFrame:
    """Compute the same result as `recommend_top_unseen`, using upper bounds to prune candidates.

    Candidates are shortlisted from each rated item's top `neighbours`, and the item's largest
    pruned weight bounds its contribution to any other candidate. A user's list is accepted if its
    k-th exact score exceeds the upper bounds of all candidates outside the shortlist. All other
    users fall back to full scoring, as do those whose items have no neighbours to prune.
    """
    prunable_item_counts = count_rows_per_key(model, ["item_b"]).filter(
        F.col("key_rows") > neighbours + 1
    )
    prunable_items = scratch.save(
        prunable_item_counts.select(F.col("item_b").alias("item_id"))
    )
    if prunable_items.isEmpty():
        return recommend_top_unseen(model, tallies, k)
    raters = lookup_join(
        tallies.select("user_id", "item_id"), prunable_items, ["item_id"], "semi"
    )
    users = scratch.save(raters.select("user_id").distinct())
    histories = scratch.save(lookup_join(tallies, users, ["user_id"], "semi"))
    items = scratch.save(histories.select(F.col("item_id").alias("item_b")).distinct())
    cells = scratch.save(lookup_join(model, items, ["item_b"], "semi"))
    verified_lists = scratch.save(
        _build_verified_top_k_lists(cells, histories, k, neighbours)
    )
    verified_users = verified_lists.filter(F.col("rank") == k).select("user_id")
    fallback_tallies = scratch.save(
        lookup_join(tallies, verified_users, ["user_id"], "anti")
    )
    return verified_lists.unionByName(recommend_top_unseen(model, fallback_tallies, k))


def _build_verified_top_k_lists(
    model: DataFrame, tallies: DataFrame, k: int, neighbours: int
) -> DataFrame:
    """Return the top-k lists whose k-th exact score exceeds every upper bound outside the shortlist."""
    bounds = scratch.save(_highest_bounds(model, tallies, 2 * k + 1, neighbours))
    is_shortlisted = F.col("rank") <= 2 * k
    max_pruned_bound = F.max(
        F.greatest("slack", F.when(~is_shortlisted, F.col("score")))
    ).alias("ceiling")
    kth_bound = F.max(F.when(F.col("rank") == k, F.col("score"))).alias("hope")
    thresholds = scratch.save(
        bounds.groupBy("user_id")
        .agg(max_pruned_bound, kth_bound)
        .filter("hope > ceiling")
    )

    shortlist = bounds.filter(is_shortlisted).join(thresholds, "user_id", "semi")
    exact_scores = score_pairs(model, tallies, shortlist)
    lists = scratch.save(
        select_top_k_per_user(exact_scores.filter(~F.isnan("score")), k)
    )
    exceeds_threshold = F.col("score") > F.col("ceiling") + ROUNDING_TOLERANCE * F.abs(
        "ceiling"
    )
    verified_users = (
        lists.filter(F.col("rank") == k)
        .join(thresholds, "user_id")
        .filter(exceeds_threshold)
    )
    return lists.join(verified_users.select("user_id"), "user_id", "semi")


def _highest_bounds(
    model: DataFrame, tallies: DataFrame, k: int, neighbours: int
) -> DataFrame:
    """Return top-k lists where `score` is an upper bound and `slack` bounds what pruned cells add."""
    ranked = scratch.save(select_top_neighbours(model, neighbours + 1))
    diagonal_cells = model.filter(F.col("item_a") == F.col("item_b"))
    pruned_model = (
        ranked.filter(F.col("rank") <= neighbours)
        .drop("rank")
        .unionByName(diagonal_cells)
    )
    cutoff_weights = ranked.filter(F.col("rank") > neighbours).selectExpr(
        "item_b item_id", "weight cut"
    )
    term_bound = F.zeroifnull("cut") * F.greatest("rating_sum", F.lit(0.0))
    rated = scratch.save(
        lookup_join(tallies, cutoff_weights, ["item_id"], "left").withColumn(
            "at_most", term_bound
        )
    )
    slack_per_user = rated.groupBy("user_id").agg(F.sum("at_most").alias("slack"))

    def rank_by_upper_bound(terms: DataFrame) -> DataFrame:
        adjustment = F.sum(F.col("weight") * F.col("rating_sum") - F.col("at_most"))
        bounds = terms.groupBy(
            *owner_grouping_keys(terms, "user_id"), "candidate_id", "slack"
        ).agg(
            (adjustment + F.col("slack")).alias("score"),
            F.bool_or(F.col("candidate_id") == F.col("item_id")).alias("rated"),
        )
        return select_top_k_per_user(
            filter_unseen_candidates(
                bounds.withColumnRenamed("candidate_id", "item_id")
            ),
            k,
        )

    cells = scratch.save(
        key_by_rated_item(pruned_model.select("item_a", "item_b", "weight"))
    )
    rated_with_slack = scratch.save(lookup_join(rated, slack_per_user, ["user_id"]))
    return join_aggregate(
        rated_with_slack, cells, ["item_id"], "user_id", rank_by_upper_bound
    )


def build_item_audiences(model: DataFrame, tallies: DataFrame, k: int) -> DataFrame:
    """Return each item's top k users who have not rated it, with the total candidate count."""
    order = [F.desc("score"), "user_id"]

    def select_top_k_per_block(scores: DataFrame) -> DataFrame:
        """Keep the top k users per item and block, storing the candidate count on the first row."""
        unseen = filter_unseen_candidates(scores)
        if BLOCK_COLUMN not in unseen.columns:
            return unseen.withColumn("n", F.lit(1).cast("long"))
        rank_window = Window.partitionBy("item_id", BLOCK_COLUMN).orderBy(*order)
        count_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            unseen.withColumns(
                {
                    "rank": F.row_number().over(rank_window),
                    "n": F.count("*").over(count_window),
                }
            )
            .filter(F.col("rank") <= k)
            .select(
                *unseen.columns,
                F.when(F.col("rank") == 1, F.col("n")).otherwise(0).alias("n"),
            )
        )

    candidates = scratch.save(
        score_tallies(model, tallies, choose=select_top_k_per_block)
    )
    candidate_counts = scratch.save(
        candidates.groupBy("item_id").agg(F.sum("n").alias("n_candidates"))
    )
    top_users = top_k(candidates, ["item_id"], order, k)
    return top_users.join(candidate_counts, "item_id").select(
        "item_id", "rank", "user_id", "score", "n_candidates"
    )


def add_explanations(
    lists: DataFrame, model: DataFrame, tallies: DataFrame
) -> DataFrame:
    """Add each score's top contributing item, its contribution and the number of source items."""
    lists = scratch.save(lists)
    contribution = F.col("co_count") * F.col("rating_sum") / F.col("row_total")
    sort_key = F.struct(
        (-contribution).alias("negated"), "source_id", contribution.alias("part")
    )
    terms = get_score_terms(model, tallies, lists)
    explanations = terms.groupBy(
        *owner_grouping_keys(terms, "user_id"), *lists.drop("user_id").columns
    ).agg(F.min(sort_key).alias("largest"), F.count("*").alias("n_sources"))
    return explanations.select(
        *lists.columns,
        F.col("largest.source_id").alias("because_item_id"),
        F.col("largest.part").alias("contribution"),
        "n_sources",
    )


def recommend_diversified(
    model: DataFrame, tallies: DataFrame, products: DataFrame, k: int, per_category: int
) -> DataFrame:
    """Return top-k lists with a limit per category. Items without a category form one group.

    A greedy scan that skips full categories only ever selects each category's top `per_category`
    items, so two ranking passes give the same result without a loop.
    """
    categories = products.select(F.col("item_id").alias("item_a"), "category_id")
    categorized_model = lookup_join(
        model.drop("weight"), categories, ["item_a"], "left"
    )

    def select_diversified_top_k(scores: DataFrame) -> DataFrame:
        top_per_category = select_top_k_per_user(
            filter_unseen_candidates(scores), per_category, per=["category_id"]
        )
        return select_top_k_per_user(top_per_category.drop("rank"), k)

    return score_tallies(
        categorized_model,
        tallies,
        carry=["category_id"],
        choose=select_diversified_top_k,
        source=model,
    )


def recommend_for_storefront(
    model: DataFrame,
    tallies: DataFrame,
    sellable_items: DataFrame,
    target_users: DataFrame,
    k: int,
) -> DataFrame:
    """Recommend k sellable items per target user: personalized first, backfilled by popularity."""
    sellable_cells = lookup_join(
        model, sellable_items.toDF("item_a"), ["item_a"], "semi"
    )
    histories = scratch.save(lookup_join(tallies, target_users, ["user_id"], "semi"))
    personalized = scratch.save(
        recommend_top_unseen(sellable_cells, histories, k, source=model)
    )
    popularity = count_users_per_item(tallies).join(sellable_items, "item_id", "semi")
    popular = _fill_with_popular_items(
        target_users, personalized, histories, popularity, k
    )
    return personalized.withColumn("source", F.lit("personal")).unionByName(
        popular.withColumn("source", F.lit("popular")), allowMissingColumns=True
    )


def _fill_with_popular_items(
    target_users: DataFrame,
    personalized: DataFrame,
    histories: DataFrame,
    popularity: DataFrame,
    k: int,
) -> DataFrame:
    """Return (user_id, rank, item_id) rows that backfill short lists with the most popular items.

    Only rated or already recommended items are excluded, so the top k positions plus one per rated
    item are always enough. This avoids a cross join with the full popularity ranking.
    """
    ranking = with_global_row_number(popularity, [F.desc("n_users"), "item_id"]).select(
        "position", "item_id"
    )
    personalized_counts = personalized.groupBy("user_id").agg(
        F.max("rank").alias("n_personal")
    )
    backfill_users = scratch.save(
        target_users.join(personalized_counts, "user_id", "left")
        .join(count_items_per_user(histories), "user_id", "left")
        .fillna(0, ["n_personal", "n_items"])
        .filter(F.col("n_personal") < k)
    )
    position = F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_items") + k)).alias(
        "position"
    )
    user_positions = backfill_users.select("user_id", "n_personal", position)
    excluded = personalized.select("user_id", "item_id").union(
        histories.select("user_id", "item_id")
    )
    # Only users with both a short list and a rating history have items to exclude.
    user_filter = ApproximateKeyFilter.of(
        backfill_users.filter(F.col("n_items") > 0), F.col("user_id").cast("string")
    )
    candidates = lookup_join(user_positions, ranking, ["position"]).join(
        user_filter.passed(excluded), USER_ITEM_KEY, "anti"
    )
    return (
        top_k(candidates, ["user_id"], ["position"], k)
        .select(
            "user_id", (F.col("rank") + F.col("n_personal")).alias("rank"), "item_id"
        )
        .filter(F.col("rank") <= k)
    )


def add_scores(df: DataFrame, model: DataFrame, tallies: DataFrame) -> DataFrame:
    """Add each row's user-item score, or null if it is missing or NaN. Expects a materialized `df`."""
    scores = score_pairs(model, tallies, df).filter(~F.isnan("score"))
    return nullable_lookup_join(df, scores, ["user_id", "item_id"])


def rerank_impressions(
    impressions: DataFrame, model: DataFrame, tallies: DataFrame
) -> DataFrame:
    """Rank each request's impressions by score. Unscored ones come last, in their original order."""
    deduplicable = impressions.select(
        "impression_id", "request_id", "user_id", "item_id", "slot"
    )
    scored = scratch.save(
        add_scores(scratch.save(deduplicable.distinct()), model, tallies)
    )
    order = [F.desc_nulls_last("score"), "slot", "impression_id"]
    ranked = running_total(scored, ["request_id"], order, F.lit(1), "new_slot")
    return ranked.select(
        "impression_id", "request_id", "score", F.col("new_slot").cast("int")
    )
