"""Find users with similar histories without comparing every pair that shares a popular item."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.joins import (
    lookup_join,
    lookup_both_sides,
    pair_join,
    self_join,
)
from shelfmate.operators.model import symmetrize
from shelfmate.operators.ordering import (
    running_total,
    add_running_totals,
    top_k,
    explode_lag_values,
)
from shelfmate.operators.peer_tiles import find_top_k_peers_per_tile
from shelfmate.operators.ratings import count_items_per_user, count_users_per_item
from shelfmate.sources import scratch

USER_PAIR_KEY = ["user_a", "user_b"]

# First-pass peer search settings: the number of sort orders, MinHash values per signature, and
# neighbours compared on each side. Higher recall here leaves less work for the second pass.
NUM_MINHASH_ORDERINGS = 8
SIGNATURE_LENGTH = 5
NEIGHBOUR_WINDOW_SIZE = 4

# Histories of up to this many items are collected into arrays. Longer ones are compared with joins.
LONG_HISTORY = 1_000


def find_similar_user_pairs(
    user_items: DataFrame, min_items: int, min_jaccard: Fraction
) -> DataFrame:
    """Return all pairs user_a < user_b with at least `min_items` each and Jaccard >= `min_jaccard`.

    Uses prefix and positional filtering: with items ordered from rare to common, two such users
    must share an item in their prefixes, early enough that the remaining items can reach the
    required overlap (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    Only those candidate pairs are verified against the full histories.
    """
    numerator, denominator = min_jaccard.as_integer_ratio()
    history_sizes = scratch.save(
        count_items_per_user(user_items).filter(F.col("n_items") >= min_items)
    )
    eligible_user_items = scratch.save(
        lookup_join(user_items, history_sizes, ["user_id"])
    )
    with_frequency = lookup_join(
        eligible_user_items, count_users_per_item(eligible_user_items), ["item_id"]
    )
    ranked = running_total(
        with_frequency, ["user_id"], ["n_users", "item_id"], F.lit(1), "place"
    )
    prefixes = ranked.withColumn(
        "remaining", F.col("n_items") - F.col("place") + 1
    ).filter(F.col("remaining") * denominator >= F.col("n_items") * numerator)

    def meets_min_overlap(n_shared: Column) -> Column:
        return (
            n_shared * (numerator + denominator)
            >= (F.col("n_items_a") + F.col("n_items_b")) * numerator
        )

    is_candidate = (F.col("user_a") < F.col("user_b")) & meets_min_overlap(
        F.least("rest_a", "rest_b")
    )
    prefix_matches = self_join(
        scratch.save(prefixes),
        ["item_id"],
        is_candidate,
        user="user_id",
        n_items="n_items",
        rest="remaining",
    )
    candidates = prefix_matches.select(
        "user_a", "user_b", "n_items_a", "n_items_b"
    ).distinct()
    similar_pairs = _compared(candidates, eligible_user_items).filter(
        meets_min_overlap(F.col("n_shared"))
    )
    return similar_pairs.select("user_a", "user_b", "n_shared", "jaccard")


def find_nearest_peers(
    user_items: DataFrame, min_items: int, k: int, accuracy: float = 0.9
) -> DataFrame:
    """Return k approximate nearest peers per user as (user_id, peer_id, jaccard, rank).

    Similarities are exact, and each is at least `accuracy` times that of the true peer at the same
    rank. A fast MinHash pass sets a threshold per user, then a prefix search on rare items finds
    all peers that could exceed it.
    """
    history_sizes = scratch.save(
        count_items_per_user(user_items).filter(F.col("n_items") >= min_items)
    )
    eligible_user_items = scratch.save(
        lookup_join(user_items, history_sizes, ["user_id"])
    )
    is_long = F.col("n_items") > LONG_HISTORY
    has_long_histories = not history_sizes.filter(is_long).isEmpty()
    items = F.sort_array(F.collect_list("item_id")).alias("items")
    histories = scratch.save(
        eligible_user_items.filter(~is_long).groupBy("user_id").agg(items)
    )

    def compare_long_histories(pairs: DataFrame) -> DataFrame:
        with_sizes = lookup_both_sides(pairs, history_sizes, "user")
        long_history_pairs = with_sizes.filter(
            F.greatest("n_items_a", "n_items_b") > LONG_HISTORY
        )
        return _symmetrize_pairs(_compared(long_history_pairs, eligible_user_items))

    def select_top_peers(peers: DataFrame) -> DataFrame:
        return top_k(peers, ["user_id"], [F.desc("jaccard"), "peer_id"], k)

    def find_initial_peers() -> DataFrame:
        pairs = scratch.save(_find_minhash_neighbours(eligible_user_items))
        n_shared = F.size(F.array_intersect("items_a", "items_b"))
        jaccard = n_shared / (F.size("items_a") + F.size("items_b") - n_shared)
        candidates = _symmetrize_pairs(
            lookup_both_sides(pairs, histories, "user").withColumn("jaccard", jaccard)
        )
        return select_top_peers(
            candidates.union(compare_long_histories(pairs))
            if has_long_histories
            else candidates
        )

    def refine_peers(initial_peers: DataFrame) -> DataFrame:
        lower_bounds = initial_peers.filter(F.col("rank") == k).selectExpr(
            "user_id", "jaccard AS floor"
        )
        thresholds = lower_bounds.select(
            "user_id", (F.col("floor") / accuracy).alias("bar")
        )
        probes, peers = _build_probes_and_peers(
            eligible_user_items, scratch.save(thresholds), k
        )
        users = scratch.save(
            histories.join(lower_bounds, "user_id", "left").fillna(0, ["floor"])
        )
        join_sides = (
            scratch.save(lookup_join(side, users, ["user_id"]))
            for side in (probes, peers)
        )
        candidates = initial_peers.drop("rank").union(
            find_top_k_peers_per_tile(*join_sides, k)
        )
        if has_long_histories:
            long_probe_pairs = _generate_candidate_pairs(probes.filter(is_long), peers)
            long_peer_pairs = _generate_candidate_pairs(
                probes.filter(~is_long), peers.filter(is_long)
            )
            candidates = candidates.union(
                compare_long_histories(
                    scratch.save(long_probe_pairs.union(long_peer_pairs).distinct())
                )
            )
        return select_top_peers(candidates.distinct())

    initial_peers = scratch.save_result(user_items.sparkSession, find_initial_peers)
    return scratch.save_result(
        user_items.sparkSession, lambda: refine_peers(initial_peers)
    )


def _symmetrize_pairs(scored_pairs: DataFrame) -> DataFrame:
    pairs = symmetrize(scored_pairs.select(*USER_PAIR_KEY, "jaccard"), "user")
    return pairs.toDF("user_id", "peer_id", "jaccard")


def _build_probes_and_peers(
    user_items: DataFrame, thresholds: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Build the probe and peer sides of a join that finds each user's top k peers above their threshold.

    Two users' overlap is bounded by either one's suffix length (`rest`), counted from their rarest
    shared item. Users with the same history size and an identical suffix are equally similar, so
    any k of them can represent the group.
    """
    suffixes = add_running_totals(
        scratch.save(
            lookup_join(user_items, count_users_per_item(user_items), ["item_id"])
        ),
        ["user_id"],
        [F.desc("n_users"), "item_id"],
        rest=F.lit(1),
        tail=F.xxhash64("item_id").cast("decimal(38,0)"),
    )
    suffixes = scratch.save(suffixes.drop("n_users"))
    with_thresholds = lookup_join(
        suffixes.drop("tail"), thresholds, ["user_id"], "left"
    ).fillna(0, ["bar"])
    can_exceed_threshold = F.col("rest") / F.col("n_items") > F.col("bar")
    probes = scratch.save(with_thresholds.filter(can_exceed_threshold))
    min_thresholds = scratch.save(
        probes.groupBy("item_id").agg(F.min("bar").alias("bar"))
    )
    eligible_peers = (
        lookup_join(suffixes, min_thresholds, ["item_id"])
        .filter(can_exceed_threshold)
        .drop("bar")
    )
    representatives = top_k(
        eligible_peers, ["item_id", "n_items", "tail"], ["user_id"], k + 1
    )
    return probes, scratch.save(
        representatives.select("item_id", "n_items", "rest", "user_id")
    )


def _generate_candidate_pairs(probes: DataFrame, peers: DataFrame) -> DataFrame:
    """Return pairs that could exceed the probe's threshold, checked per history size and suffix length."""
    peer_group_keys = ["item_id", "peer_items", "peer_rest"]
    peers = peers.toDF(*peer_group_keys, "peer_id")
    max_overlap = F.least("rest", "peer_rest")
    can_exceed_threshold = max_overlap / (
        F.col("n_items") + F.col("peer_items") - max_overlap
    ) > F.col("bar")
    peer_groups = scratch.save(peers.select(*peer_group_keys).distinct())
    group_matches = pair_join(probes, peer_groups, ["item_id"]).filter(
        can_exceed_threshold
    )
    matches = pair_join(
        scratch.save(group_matches.select("user_id", *peer_group_keys)),
        peers,
        peer_group_keys,
    )
    return _deduplicate_pairs(
        matches.filter(F.col("user_id") != F.col("peer_id")), "peer_id"
    )


def _deduplicate_pairs(df: DataFrame, other: str) -> DataFrame:
    pair_key = F.least("user_id", other), F.greatest("user_id", other)
    return df.select(*pair_key).toDF(*USER_PAIR_KEY).distinct()


def _find_minhash_neighbours(user_items: DataFrame) -> DataFrame:
    """Return pairs of users that fall within a sliding window when sorted by MinHash signature."""
    # Hashing twice keeps the seeds independent of each other.
    minhashes = [
        F.min(F.xxhash64(F.xxhash64("item_id"), F.lit(seed)))
        for seed in range(NUM_MINHASH_ORDERINGS * SIGNATURE_LENGTH)
    ]
    user_minhashes = scratch.save(
        user_items.groupBy("user_id").agg(F.array(*minhashes).alias("minima"))
    )
    signature = F.slice(
        "minima", F.col("ordering") * SIGNATURE_LENGTH + 1, SIGNATURE_LENGTH
    )
    signatures = user_minhashes.withColumn(
        "ordering", F.explode(F.lit(list(range(NUM_MINHASH_ORDERINGS))))
    ).select(
        "user_id",
        "ordering",
        signature[0].alias("common_item"),
        signature.alias("signature"),
        F.xxhash64("user_id", "ordering").alias("shuffled"),
    )
    order = ["signature", "shuffled", "user_id"]
    neighbours = explode_lag_values(
        signatures, ["ordering", "common_item"], order, "user_id", NEIGHBOUR_WINDOW_SIZE
    )
    return _deduplicate_pairs(neighbours, "previous")


def _compared(candidates: DataFrame, user_items: DataFrame) -> DataFrame:
    """Add n_shared and jaccard to (user_a, user_b, n_items_a, n_items_b).

    The items of the shorter history are semi-joined against the longer one.
    """
    a_is_shorter = F.col("n_items_a") <= F.col("n_items_b")
    shorter_history_user = F.when(a_is_shorter, F.col("user_a")).otherwise(
        F.col("user_b")
    )
    longer_history_user = F.when(a_is_shorter, F.col("user_b")).otherwise(
        F.col("user_a")
    )
    history_items = user_items.select("user_id", "item_id")
    union_size = F.col("n_items_a") + F.col("n_items_b") - F.col("n_shared")
    return (
        pair_join(
            scratch.save(candidates).withColumn("user_id", shorter_history_user),
            history_items,
            ["user_id"],
        )
        .withColumn("user_id", longer_history_user)
        .join(history_items, ["user_id", "item_id"], "semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_shared"))
        .withColumn("jaccard", F.col("n_shared") / union_size)
    )
