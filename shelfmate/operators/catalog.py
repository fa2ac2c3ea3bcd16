"""Enrich ratings with attributes from the product and shopper dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.joins import lookup_join
from shelfmate.operators.ratings import merged_tallies
from shelfmate.sources import scratch

UNKNOWN = "unknown"


def with_department(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add `department`, defaulting to 'unknown'. Intended for aggregates with few rows per item."""
    joined = df.join(products.select("item_id", "department"), "item_id", "left")
    return joined.fillna(UNKNOWN, ["department"])


def with_market(df: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Add each user's `market`, trimmed and lowercased, or 'unknown' if it is missing or blank."""
    market = F.nullif(F.lower(F.trim("market")), F.lit("")).alias("market")
    joined = lookup_join(df, shoppers.select("user_id", market), ["user_id"], "left")
    return joined.fillna(UNKNOWN, ["market"])


def rating_stats_by_category(rating_stats: DataFrame, products: DataFrame) -> DataFrame:
    """Materialize rating stats with categories as `item_id`, dropping uncategorized items."""
    item_categories = products.select("item_id", "category_id").dropna()
    return _reaggregate_by_item(
        lookup_join(rating_stats, item_categories, ["item_id"]), F.col("category_id")
    )


def rating_stats_by_successor(
    rating_stats: DataFrame, products: DataFrame
) -> DataFrame:
    """Materialize rating stats with each superseded product merged into its final successor."""
    joined = lookup_join(
        rating_stats, resolve_final_successors(products), ["item_id"], "left"
    )
    return _reaggregate_by_item(joined, F.coalesce("successor_id", "item_id"))


def resolve_final_successors(products: DataFrame) -> DataFrame:
    """Return (item_id, successor_id) for each product whose replacement chain terminates.

    Uses pointer jumping, so a chain of length n takes log2(n) iterations. Once an iteration
    resolves no new chains, all remaining chains lead into cycles.
    """
    edges = products.select(
        "item_id", F.col("replaced_by").alias("successor_id")
    ).dropna()
    product_ids = products.select(F.col("item_id").alias("successor_id"))
    checkpointer = scratch.IterationCheckpointer()
    chains = checkpointer.save(
        lookup_join(edges, product_ids, ["successor_id"], "semi").withColumn(
            "ended", F.lit(False)
        )
    )
    n_resolved = 0
    while True:
        next_hops = chains.select(
            F.col("item_id").alias("successor_id"),
            F.col("successor_id").alias("next_id"),
            F.col("ended").alias("next_ended"),
        )
        chains = checkpointer.save(
            lookup_join(chains, next_hops, ["successor_id"], "left").select(
                "item_id",
                F.coalesce("next_id", "successor_id").alias("successor_id"),
                F.coalesce("next_ended", F.lit(True)).alias("ended"),
            )
        )
        resolved = chains.filter("ended").select("item_id", "successor_id")
        prev_n_resolved = n_resolved
        n_resolved = resolved.count()
        if n_resolved == prev_n_resolved:
            return resolved


def _reaggregate_by_item(rating_stats: DataFrame, new_item_id: Column) -> DataFrame:
    return scratch.save(merged_tallies(rating_stats.withColumn("item_id", new_item_id)))
