"""The item-to-item co-occurrence model.

    co_count   C(a,b) = sum over users of (their rows for a) * (their rows for b), a = b included
    row_total  T(a)   = sum of C(a,b) over b
    weight     C(a,b) / T(a)

`item_a` is always the candidate and `item_b` the item that was rated. Rating values are ignored.
Functions that take `per` build a separate model for each value of those non-null columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.gathering import owner_grouping_keys, self_join_aggregate
from shelfmate.operators.joins import LookupJoiner, lookup_join, pair_join, self_join
from shelfmate.operators.ratings import select_interactions, aggregate_ratings
from shelfmate.sources import scratch

MODEL_COLUMNS = ["item_a", "item_b", "co_count", "row_total", "weight"]


def user_baskets(ratings: DataFrame) -> DataFrame:
    """Return (user_id, items): each user's rated items in ascending order, including duplicates."""
    rating_stats = (
        select_interactions(ratings)
        .groupBy("user_id", "item_id")
        .agg(F.count("*").alias("n_rows"))
    )
    return baskets_from_rating_stats(rating_stats).select("user_id", "items")


def baskets_from_rating_stats(rating_stats: DataFrame) -> DataFrame:
    """Return (user_id, items, n_items, n_distinct) for export. Fitting never needs whole baskets.

    Duplicate items are shuffled as a single entry with a count and expanded in the output row.
    """
    entries = F.sort_array(F.collect_list(F.struct("item_id", "n_rows")))
    repeated_items = F.transform(
        "entries", lambda e: F.array_repeat(e["item_id"], e["n_rows"].cast("int"))
    )
    baskets = rating_stats.groupBy("user_id").agg(
        entries.alias("entries"),
        F.sum("n_rows").alias("n_items"),
        F.count("*").alias("n_distinct"),
    )
    return baskets.select(
        "user_id", F.flatten(repeated_items).alias("items"), "n_items", "n_distinct"
    )


def rating_stats_from_baskets(baskets: DataFrame) -> DataFrame:
    """Materialize row counts per user and item, treating each basket row as a separate user.

    The baskets must come from a file scan, so that a retried task generates the same IDs.
    """
    baskets_with_ids = baskets.select(
        F.monotonically_increasing_id().alias("user_id"), "items"
    )
    user_items = baskets_with_ids.select("user_id", F.explode("items").alias("item_id"))
    return scratch.save(
        user_items.groupBy("user_id", "item_id").agg(F.count("*").alias("n_rows"))
    )


def item_pairs(rating_stats: DataFrame) -> DataFrame:
    """Return (user_id, item_a, item_b, n_pairs): each user's share of each co-occurrence count."""
    pairs = self_join(rating_stats, ["user_id"], item="item_id", n="n_rows")
    return pairs.select(
        "user_id", "item_a", "item_b", _row_pair_count().alias("n_pairs")
    )


def cooccurrence(rating_stats: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return (item_a, item_b, co_count) for every ordered pair of items that share a user."""
    return cooccurrence_with_users(rating_stats, per).drop("n_users")


def cooccurrence_with_users(
    rating_stats: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return co-occurrence counts with `n_users`, the number of users contributing to each.

    The matrix is symmetric, so only the upper triangle is aggregated. The sums are mirrored before
    the shuffle, so that each candidate's counts are co-located.
    """

    def aggregate_pairs(pairs: DataFrame) -> DataFrame:
        return symmetrize(
            pairs.filter(F.col("item_a") <= F.col("item_b"))
            .groupBy(*per, "item_a", *owner_grouping_keys(pairs, "item_b"))
            .agg(
                F.sum(_row_pair_count()).alias("co_count"),
                F.count("*").alias("n_users"),
            )
        )

    user_keys = [*per, "user_id"]
    cell_keys = [*per, "item_a", "item_b"]
    return self_join_aggregate(
        rating_stats,
        user_keys,
        "item_id",
        aggregate_pairs,
        cell_keys,
        item="item_id",
        n="n_rows",
    )


def count_common_users(user_items: DataFrame) -> DataFrame:
    """Count the users who have both items: (item_a, item_b, n_both) with item_a < item_b."""
    pairs = self_join(
        user_items, ["user_id"], F.col("item_a") < F.col("item_b"), item="item_id"
    )
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("n_both"))


def symmetrize(pairs: DataFrame, prefix: str = "item") -> DataFrame:
    """Make a relation symmetric by adding (b, a) for each off-diagonal (a, b)."""
    a = F.col(f"{prefix}_a")
    b = F.col(f"{prefix}_b")
    is_swapped = F.col("_swapped")
    return (
        pairs.withColumn("_swapped", F.explode(F.array(F.lit(False), F.lit(True))))
        .filter(~is_swapped | (a != b))
        .withColumns(
            {
                f"{prefix}_a": F.when(is_swapped, b).otherwise(a),
                f"{prefix}_b": F.when(is_swapped, a).otherwise(b),
            }
        )
        .drop("_swapped")
    )


def row_totals(counts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return (item_a, row_total): the sum of each candidate's counts."""
    return counts.groupBy(*per, "item_a").agg(F.sum("co_count").alias("row_total"))


def item_totals(rating_stats: DataFrame) -> DataFrame:
    """Compute (item_id, n_rows, self_count, row_total) without generating item pairs.

    Each row of an item pairs with every row of its user, so it adds that user's basket size to T.
    """
    n_rows = F.col("n_rows")
    basket_sizes = rating_stats.groupBy("user_id").agg(F.sum(n_rows).alias("size"))
    return (
        lookup_join(rating_stats, basket_sizes, ["user_id"])
        .groupBy("item_id")
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum(n_rows * n_rows).alias("self_count"),
            F.sum(n_rows * F.col("size")).alias("row_total"),
        )
    )


def add_weights(
    counts: DataFrame,
    totals: DataFrame,
    per: Sequence[str] = (),
    joiner: LookupJoiner | None = None,
) -> DataFrame:
    """Add the candidate's `row_total` and the `weight` to materialized counts.

    The weight is null if the total is 0.
    """
    weight = F.try_divide("co_count", "row_total").alias("weight")
    # Every count has a total, but a left join can be pruned from plans that do not use the total.
    joined_df = (joiner or LookupJoiner.of(counts, [*per, "item_a"])).join(
        counts, totals, "left"
    )
    return joined_df.select(*counts.columns, "row_total", weight)


def normalize(counts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Turn counts with one row per pair into a model in which each candidate's weights sum to 1."""
    counts = scratch.save(counts.sortWithinPartitions(*per, "item_a", "item_b"))
    # A single pass computes both the totals and the key counts used to salt their join.
    join_keys = [*per, "item_a"]
    aggregates = F.sum("co_count").alias("row_total"), F.count("*").alias("key_rows")
    key_stats = scratch.save(counts.groupBy(*join_keys).agg(*aggregates))
    # Grouping tells Spark that the keys are unique, which it needs in order to prune the join.
    totals = key_stats.groupBy(*join_keys).agg(F.max("row_total").alias("row_total"))
    return add_weights(
        counts, totals, per, LookupJoiner(key_stats.drop("row_total"), join_keys)
    )


def normalize_with_duplicates(counts: DataFrame) -> DataFrame:
    """Normalize counts that may contain duplicate pairs.

    All duplicates contribute to the row total, but only each pair's largest count is kept.
    """
    cells = scratch.save(
        counts.groupBy("item_a", "item_b").agg(
            F.max("co_count").alias("co_count"), F.sum("co_count").alias("count_sum")
        )
    )
    totals = row_totals(cells.withColumn("co_count", F.col("count_sum")))
    return add_weights(cells.drop("count_sum"), totals)


def key_by_rated_item(model: DataFrame) -> DataFrame:
    """Key the model by the rated `item_id`. Each cell keeps the total of its `candidate_id`."""
    renamed_df = model.withColumnsRenamed(
        {"item_b": "item_id", "item_a": "candidate_id"}
    )
    return renamed_df.select(
        "item_id", "candidate_id", *model.drop("item_a", "item_b").columns
    )


def fit_tallies(rating_stats: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Fit the model on ratings aggregated per user and item."""
    return normalize(cooccurrence(rating_stats, per), per)


def fit_for_items(rating_stats: DataFrame, items: DataFrame) -> DataFrame:
    """Fit only the model cells whose rated item is in `items`, a table of distinct `item_id`s.

    Only those items' pairs are generated. The totals still cover all pairs.
    """
    selected_stats = scratch.save(lookup_join(rating_stats, items, ["item_id"], "semi"))
    rated_items = selected_stats.select("user_id", "item_id", "n_rows").toDF(
        "user_id", "item_b", "n_b"
    )
    candidates = rating_stats.select("user_id", "item_id", "n_rows").toDF(
        "user_id", "item_a", "n_a"
    )
    grouped_pairs = pair_join(rated_items, candidates, ["user_id"]).groupBy(
        "item_a", "item_b"
    )
    counts = scratch.save(grouped_pairs.agg(F.sum(_row_pair_count()).alias("co_count")))
    totals = item_totals(rating_stats).select(
        F.col("item_id").alias("item_a"), "row_total"
    )
    return scratch.save(add_weights(counts, totals))


def fit(ratings: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Fit the model on ratings, returning (item_a, item_b, co_count, row_total, weight)."""
    return fit_tallies(aggregate_ratings(ratings, per), per)


def _row_pair_count() -> Column:
    return F.col("n_a") * F.col("n_b")
