"""Point-in-time scores, as a continuously updated model would have produced from the rating log.

The model is not refitted per timestamp. Each rating event is converted to increments in
co-occurrence counts and totals, and a value as of a timestamp is the sum of all earlier increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmate.operators.joins import lookup_join, pair_join, self_join
from shelfmate.operators.model import symmetrize
from shelfmate.operators.ordering import add_running_totals, add_prior_total
from shelfmate.operators.ratings import USER_ITEM_KEY, filter_usable_ratings
from shelfmate.sources import scratch

CELL_KEY = ["item_a", "item_b"]

# A user's rating events are self-joined if they average at most this many per distinct item.
MAX_ARRIVALS_PER_ITEM = 3


def compute_point_in_time_scores(
    ratings: DataFrame, impressions: DataFrame
) -> DataFrame:
    """Return (impression_id, n_history, row_total, score) from ratings received before each impression."""
    events = scratch.save(
        filter_usable_ratings(ratings)
        .groupBy(*USER_ITEM_KEY, F.col("received_at").alias("moment"))
        .agg(F.count("*").alias("n_rows"), F.sum("rating").alias("rating_sum"))
    )
    first_rated = scratch.save(
        events.groupBy("user_id", F.col("item_id").alias("other_id")).agg(
            F.min("moment").alias("held_since")
        )
    )
    increments = scratch.save(_compute_count_increments(events, first_rated))
    unique_impressions = scratch.save(
        impressions.select(
            "impression_id", *USER_ITEM_KEY, F.col("shown_at").alias("moment")
        ).distinct()
    )

    history_sizes = add_prior_total(
        unique_impressions.dropna(subset="user_id"), events, ["user_id"], "n_rows"
    )
    total_increments = symmetrize(increments).selectExpr(
        "item_a AS item_id", "moment", "co_count AS row_total"
    )
    item_impressions = unique_impressions.dropna(subset="item_id")
    totals = add_prior_total(
        item_impressions, total_increments, ["item_id"], "row_total"
    )
    components = history_sizes.unionByName(totals, True).unionByName(
        _compute_score_terms(unique_impressions, events, first_rated, increments), True
    )
    return (
        unique_impressions.unionByName(components, allowMissingColumns=True)
        .groupBy("impression_id")
        .agg(
            F.zeroifnull(F.max("n_rows")).alias("n_history"),
            F.zeroifnull(F.max("row_total")).alias("row_total"),
            F.try_divide(F.sum("term"), F.max("row_total")).alias("score"),
        )
    )


def _canonicalize_item_pairs(df: DataFrame) -> DataFrame:
    """Key each item pair with the lower id first, since co-occurrence counts are symmetric."""
    pair_cols = "item_id", "other_id"
    return df.withColumns(
        {"item_a": F.least(*pair_cols), "item_b": F.greatest(*pair_cols)}
    )


def _compute_count_increments(events: DataFrame, first_rated: DataFrame) -> DataFrame:
    """Return count increments as (item_a, item_b, moment, co_count). Keys are not unique.

    Two events from the same user increment a count at the later timestamp. Users who mostly re-rate
    the same items would blow up the self-join, so they use running totals per item pair instead.
    """
    has_many_repeats = F.count("*") > MAX_ARRIVALS_PER_ITEM * F.count_distinct(
        "item_id"
    )
    users = events.groupBy("user_id").agg(has_many_repeats.alias("repeats"))
    repeat_users = scratch.save(users.filter("repeats").select("user_id"))
    regular_events = lookup_join(events, repeat_users, ["user_id"], "anti")
    in_upper_triangle = F.col("item_a") <= F.col("item_b")
    pairs = self_join(
        regular_events,
        ["user_id"],
        in_upper_triangle,
        item="item_id",
        n="n_rows",
        at="moment",
    )
    increments = pairs.selectExpr(
        *CELL_KEY, "greatest(at_a, at_b) AS moment", "n_a * n_b AS co_count"
    )
    repeat_user_dfs = (
        scratch.save(lookup_join(df, repeat_users, ["user_id"], "semi"))
        for df in (events, first_rated)
    )
    return increments.unionByName(_compute_timeline_increments(*repeat_user_dfs))


def _compute_timeline_increments(
    events: DataFrame, first_rated: DataFrame
) -> DataFrame:
    """Compute increments by joining events to a user's distinct items, so shared accounts scale linearly."""
    added_a, added_b = (
        F.expr(f"sum(if(item_id = {item_col}, n_rows, 0))") for item_col in CELL_KEY
    )
    timelines = scratch.save(
        _canonicalize_item_pairs(
            pair_join(events.drop("rating_sum"), first_rated, ["user_id"])
        )
        # Events add nothing until the user has rated both items, so earlier ones can share a timestamp.
        .groupBy(
            "user_id", *CELL_KEY, F.greatest("moment", "held_since").alias("moment")
        ).agg(added_a.alias("added_a"), added_b.alias("added_b"))
    )
    running_counts = add_running_totals(
        timelines,
        ["user_id", *CELL_KEY],
        ["moment"],
        n_a=F.col("added_a"),
        n_b=F.col("added_b"),
    )
    increment = F.expr("n_a * n_b - (n_a - added_a) * (n_b - added_b)")
    return running_counts.groupBy(*CELL_KEY, "moment").agg(
        F.sum(increment).alias("co_count")
    )


def _compute_score_terms(
    impressions: DataFrame,
    events: DataFrame,
    first_rated: DataFrame,
    increments: DataFrame,
) -> DataFrame:
    """Return (impression_id, term): co_count * rating_sum for each item rated before the impression."""
    pairs = pair_join(impressions.dropna(), first_rated, ["user_id"])
    prior_pairs = scratch.save(
        _canonicalize_item_pairs(pairs.filter(F.col("held_since") < F.col("moment")))
    )
    with_counts = scratch.save(
        add_prior_total(prior_pairs, increments, CELL_KEY, "co_count")
        .filter(F.col("co_count") > 0)
        .selectExpr(
            "impression_id", "user_id", "other_id AS item_id", "moment", "co_count"
        )
    )
    with_ratings = add_prior_total(with_counts, events, USER_ITEM_KEY, "rating_sum")
    return with_ratings.select(
        "impression_id", (F.col("co_count") * F.col("rating_sum")).alias("term")
    )
