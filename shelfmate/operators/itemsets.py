"""Frequent itemset and association rule mining.

Itemsets are grown Apriori-style, one item at a time and only from frequent itemsets, so a large
basket is never expanded into all of its subsets. MLlib's FP-growth is unsuitable because it has no
itemset size limit: a group of accounts with thirty items in common would yield a billion itemsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.joins import LookupJoiner, lookup_join, self_join
from shelfmate.operators.ratings import count_users
from shelfmate.sources import scratch


def find_frequent_itemsets(
    interactions: DataFrame, min_users: int, max_size: int
) -> list[DataFrame]:
    """Materialize the frequent itemsets of each size from 1 as (item_1 < item_2 < ..., n_users)."""
    itemsets_by_size = []
    candidates = interactions.select("user_id", F.col("item_id").alias("item_1"))
    for size in range(1, max_size + 1):
        item_cols = _item_columns(size)
        support_counts = candidates.groupBy(*item_cols).agg(
            F.count("*").alias("n_users")
        )
        frequent = scratch.save(support_counts.filter(F.col("n_users") >= min_users))
        itemsets_by_size.append(frequent)
        if size < max_size:
            joiner = LookupJoiner(
                frequent.withColumnRenamed("n_users", "key_rows"), item_cols
            )
            candidates = _extend_itemsets(
                scratch.save(joiner.join(candidates, frequent, "semi")), size
            )
    return itemsets_by_size


def find_bundles(interactions: DataFrame, min_users: int, max_size: int) -> DataFrame:
    """Return (items, n_items, n_users) for frequent itemsets of size >= 2, with comma-separated ids."""
    bundles_by_size = [
        itemsets.select(
            F.concat_ws(",", *_item_columns(size)).alias("items"),
            F.lit(size).alias("n_items"),
            "n_users",
        )
        for size, itemsets in enumerate(
            find_frequent_itemsets(interactions, min_users, max_size)[1:], start=2
        )
    ]
    return reduce(DataFrame.union, bundles_by_size)


def mine_association_rules(
    interactions: DataFrame, min_users: int, min_confidence: float
) -> DataFrame:
    """Return association rules {item_a, item_b} -> suggested_item, with confidence and lift."""
    singles, pairs, triples = find_frequent_itemsets(interactions, min_users, 3)
    rule_cols = ["item_a", "item_b", "suggested_item"]
    x, y, z = _item_columns(3)
    rule_permutations = F.stack(F.lit(3), *(x, y, z), *(x, z, y), *(y, z, x))
    rules = triples.select(rule_permutations.alias(*rule_cols), "n_users")
    confident_rules = (
        lookup_join(
            rules, pairs.toDF("item_a", "item_b", "n_with_both"), ["item_a", "item_b"]
        )
        .withColumn("confidence", F.col("n_users") / F.col("n_with_both"))
        .filter(F.col("confidence") >= min_confidence)
    )
    consequent_support = singles.toDF("suggested_item", "n_with_suggested")
    lift = F.col("confidence") / (F.col("n_with_suggested") / count_users(interactions))
    joined = LookupJoiner.of(rules, ["suggested_item"]).join(
        confident_rules, consequent_support
    )
    return joined.select(*rule_cols, "n_users", "confidence", lift.alias("lift"))


def _extend_itemsets(user_itemsets: DataFrame, size: int) -> DataFrame:
    """Generate candidates of `size` + 1 by joining a user's itemsets that differ only in the last item."""
    *prefix_cols, last_col, new_col = _item_columns(size + 1)
    candidates = self_join(
        user_itemsets,
        ["user_id", *prefix_cols],
        F.col("item_a") < F.col("item_b"),
        item=last_col,
    )
    return candidates.withColumnsRenamed({"item_a": last_col, "item_b": new_col})


def _item_columns(size: int) -> list[str]:
    return [f"item_{position}" for position in range(1, size + 1)]
