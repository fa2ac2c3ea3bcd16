"""Item similarity based on ratings, or on tags for unrated items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmate.functions.numeric import floor_power_of_two
from shelfmate.operators.joins import (
    find_skewed_keys,
    count_rows_per_key,
    lookup_join,
    pair_join,
)
from shelfmate.operators.ordering import top_k
from shelfmate.operators.ratings import select_interactions, count_items_per_user
from shelfmate.sources import scratch

# Categories with more products than this are joined on tag subsets instead of compared pairwise.
CROWDED_CATEGORY = 200

# Subsets are enumerated only for products with at most this many tags.
MAX_SUBSET_TAGS = 10

# Floating-point error can put a cosine that is exactly at the threshold this far below it.
ROUNDING_TOLERANCE = 1e-12


def find_cosine_pairs(
    tallies: DataFrame, min_cosine: float, tolerance: float
) -> DataFrame:
    """Return (item_a, item_b, cosine) for all pairs whose mean-rating vectors reach `min_cosine`.

    Ratings must be positive. The cosines are exact; `tolerance` only affects performance.

    Long user histories generate most of the pairs but contribute little to a frequently rated item.
    Each item's entries from the longest histories are therefore flagged `minor`, up to a `tolerance`
    fraction of its squared norm, and candidate generation never pairs two minor entries. By
    Cauchy-Schwarz, this underestimates a cosine by at most `tolerance`, so the omitted terms are
    added back only for pairs that could still reach the threshold.
    """
    mean_ratings = scratch.save(
        lookup_join(tallies, count_items_per_user(tallies), ["user_id"]).select(
            "user_id",
            "item_id",
            (F.col("rating_sum") / F.col("n_rows")).alias("value"),
            floor_power_of_two("n_items").alias("size_class"),
        )
    )
    item_window = Window.partitionBy("item_id")
    squared_norm = F.sum("squares").over(item_window)
    cumulative_squares = F.sum("squares").over(
        item_window.orderBy(F.desc("size_class"))
    )
    size_classes = (
        mean_ratings.groupBy("item_id", "size_class")
        .agg(F.sum(F.col("value") * F.col("value")).alias("squares"))
        .withColumns(
            {
                "length": F.sqrt(squared_norm),
                "minor": cumulative_squares <= tolerance * squared_norm,
            }
        )
    )
    entries = scratch.save(
        lookup_join(mean_ratings, size_classes, ["item_id", "size_class"]).select(
            "user_id",
            "item_id",
            (F.col("value") / F.col("length")).alias("value"),
            "minor",
        )
    )
    other_entries = entries.toDF("user_id", "other_id", "other_value", "other_minor")
    pair_key = F.least("item_id", "other_id"), F.greatest("item_id", "other_id")
    candidates = scratch.save(
        pair_join(entries.filter(~F.col("minor")), other_entries, ["user_id"])
        .filter(F.col("other_minor") | (F.col("item_id") < F.col("other_id")))
        .groupBy(*pair_key)
        .agg(F.sum(F.col("value") * F.col("other_value")))
        .toDF("item_a", "item_b", "part")
        .filter(F.col("part") >= min_cosine - tolerance - ROUNDING_TOLERANCE)
    )
    minor_entries = entries.filter("minor").drop("minor")
    minor_a, minor_b = (
        minor_entries.toDF("user_id", f"item_{side}", f"value_{side}") for side in "ab"
    )
    with_minor_a = scratch.save(pair_join(candidates.drop("part"), minor_a, ["item_a"]))
    residual_terms = lookup_join(with_minor_a, minor_b, ["user_id", "item_b"]).select(
        "item_a", "item_b", F.col("value_a") * F.col("value_b")
    )
    return (
        candidates.union(residual_terms)
        .groupBy("item_a", "item_b")
        .agg(F.least(F.sum("part"), F.lit(1.0)).alias("cosine"))
        .filter(F.col("cosine") >= min_cosine - ROUNDING_TOLERANCE)
    )


def find_cold_start_neighbours(
    products: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """For each unrated product, find the k rated products in its category with the most similar tags.

    `similarity` is the Jaccard similarity of the lower-case tag sets. The result is exact.
    """
    rated_items = (
        select_interactions(ratings)
        .select("item_id", F.lit(True).alias("rated"))
        .distinct()
    )
    normalized_tags = F.array_sort(
        F.array_distinct(F.transform(F.array_compact("tags"), F.lower))
    )
    tagged_products = scratch.save(
        products.dropna(subset=["category_id", "tags"])
        .join(rated_items, "item_id", "left")
        .select(
            "item_id",
            "category_id",
            normalized_tags.alias("tags"),
            F.isnotnull("rated").alias("rated"),
        )
        .withColumn("n_tags", F.size("tags"))
        .filter(F.col("n_tags") > 0)
    )
    skewed_categories = find_skewed_keys(
        count_rows_per_key(tagged_products, ["category_id"]), CROWDED_CATEGORY
    )
    if skewed_categories is None:
        overlaps = _count_overlaps_by_tag(
            tagged_products.withColumn("by_subset", F.lit(False))
        )
    else:
        use_subsets = F.isnotnull("key_rows") & (F.col("n_tags") <= MAX_SUBSET_TAGS)
        flagged = tagged_products.join(
            skewed_categories, "category_id", "left"
        ).withColumn("by_subset", use_subsets)
        overlaps = _count_overlaps_by_tag(flagged).union(
            _count_overlaps_by_subset(flagged.filter("by_subset"), k)
        )
    union_size = F.col("n_tags") + F.col("neighbour_tags") - F.col("n_shared")
    similarities = overlaps.withColumn("similarity", F.col("n_shared") / union_size)
    top_neighbours = top_k(
        similarities, ["item_id"], [F.desc("similarity"), "neighbour_id"], k
    )
    return top_neighbours.select("item_id", "rank", "neighbour_id", "similarity")


_OVERLAP_KEY = ["item_id", "n_tags", "neighbour_id", "neighbour_tags"]


def _count_overlaps_by_tag(products: DataFrame) -> DataFrame:
    """Count shared tags for all unrated-rated pairs, except where both products are `by_subset`."""
    join_keys = ["category_id", "tag", "lane"]
    entries = products.withColumn("tag", F.explode("tags"))
    regular_probes = entries.withColumn("lane", F.lit(False))
    subset_probes = entries.filter(~F.col("by_subset")).withColumn("lane", F.lit(True))
    unrated = _select_unrated_side(regular_probes.union(subset_probes), join_keys)
    rated = _select_rated_side(
        entries.withColumn("lane", F.col("by_subset")), join_keys
    )
    return (
        pair_join(unrated, rated, join_keys)
        .groupBy(*_OVERLAP_KEY)
        .agg(F.count("*").alias("n_shared"))
    )


def _count_overlaps_by_subset(products: DataFrame, k: int) -> DataFrame:
    """Count shared tags for top-k candidate pairs, in time linear in the number of products.

    When the shared tags are exactly a given subset, the products with the fewest other tags have
    the highest similarity. Keeping k such products per subset is therefore sufficient.
    """
    join_keys = ["category_id", "subset"]
    bitmasks = F.sequence(
        F.lit(1), F.call_function("shiftleft", F.lit(1), "n_tags") - 1
    )
    subset = F.filter("tags", lambda _, index: F.bit_get("mask", index) == 1)
    subsets = products.withColumn("mask", F.explode(bitmasks)).withColumn(
        "subset", subset
    )
    top_per_subset = top_k(
        _select_rated_side(subsets, join_keys),
        join_keys,
        ["neighbour_tags", "neighbour_id"],
        k,
    )
    matches = lookup_join(
        _select_unrated_side(subsets, join_keys),
        scratch.save(top_per_subset),
        join_keys,
    )
    return matches.groupBy(*_OVERLAP_KEY).agg(F.max(F.size("subset")).alias("n_shared"))


def _select_unrated_side(entries: DataFrame, join_keys: list[str]) -> DataFrame:
    return entries.filter(~F.col("rated")).select(*join_keys, "item_id", "n_tags")


def _select_rated_side(entries: DataFrame, join_keys: list[str]) -> DataFrame:
    rated = entries.filter("rated").select(*join_keys, "item_id", "n_tags")
    return rated.toDF(*join_keys, "neighbour_id", "neighbour_tags")
