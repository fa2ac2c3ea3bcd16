"""Table jobs that analyze the structure of the item graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.operators import graph
from shelfmate.operators.model import fit
from shelfmate.operators.ratings import build_user_items
from shelfmate.sources.tables import read_table


def item_pagerank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each product's PageRank centrality in the co-occurrence model."""
    return graph.pagerank(
        fit(read_table(spark, data_dir, "ratings")), damping, iterations
    )


def item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the item graph's connected components. The model cannot recommend across components."""
    return graph.find_item_components(
        build_user_items(read_table(spark, data_dir, "ratings"))
    )


def item_communities(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Detect communities of products with overlapping audiences, for themed collections."""
    return graph.detect_communities(
        build_user_items(read_table(spark, data_dir, "ratings")), iterations
    )


def dense_rating_core(
    spark: SparkSession, data_dir: str, min_degree: int = 5
) -> DataFrame:
    """Find the k-core: users and products with enough interactions for reliable neighbourhoods."""
    return graph.k_core(
        build_user_items(read_table(spark, data_dir, "ratings")), min_degree
    )
