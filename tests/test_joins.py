"""Test that salted joins match plain joins and distribute hot keys across partitions."""

import re

import pytest
from pyspark.sql import functions as F

from shelfmate.operators import joins
from shelfmate.operators.gathering import join_aggregate
from tests.comparing import assert_df_equal, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, value_col: str, key_counts: dict):
    rows = [(key, n) for key, count in key_counts.items() for n in range(count)]
    return make_df(spark, f"key string, {value_col} bigint", rows)


def largest_partition_share(df) -> float:
    counts = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


@pytest.fixture
def facts(spark):
    """Fact table with more hot keys than the salting limit, including one unmatched key."""
    return make_skewed_df(
        spark, "x", {"hot": 300, "lonely": 40, "a": 1, **dict.fromkeys("bcdef", 9)}
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, facts, how):
    lookup_df = make_skewed_df(
        spark, "y", dict.fromkeys(["hot", "unused", *"abcde"], 1)
    )
    assert_df_equal(
        joins.lookup_join(facts, lookup_df, ["key"], how),
        facts.join(lookup_df, "key", how),
    )


def test_lookup_join_rejects_join_types_that_duplicate_lookup_rows(facts):
    with pytest.raises(ValueError):
        joins.lookup_join(facts, facts, ["key"], "full")


def test_nullable_lookup_join_passes_null_keys_through(spark):
    df = make_skewed_df(spark, "x", {None: 20, "a": 20})
    lookup_df = make_skewed_df(spark, "y", {"a": 1, None: 1})
    assert_df_equal(
        joins.nullable_lookup_join(df, lookup_df, ["key"]),
        df.join(lookup_df, "key", "left"),
    )


def test_pair_join_matches_plain_join(spark, facts):
    right_df = make_skewed_df(
        spark, "y", {"hot": 17, "a": 50, None: 9, **dict.fromkeys("bcdef", 3)}
    )
    assert_df_equal(
        joins.pair_join(facts, right_df, ["key"]), facts.join(right_df, "key")
    )


@pytest.mark.parametrize(
    "threshold", ["-1", "5k", "1m"], ids=["neither", "left", "both"]
)
def test_join_aggregate_across_broadcast_thresholds(spark, facts, threshold):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    owners_df = make_skewed_df(
        spark, "owner", {"hot": 17, **dict.fromkeys("abcdefghijkl", 2)}
    )

    def aggregate(df):
        return df.groupBy("owner", "x").count()

    assert_df_equal(
        join_aggregate(owners_df, facts, ["key"], "owner", aggregate),
        aggregate(owners_df.join(facts, "key")),
    )


def test_self_join_distributes_hot_key_across_partitions(spark):
    pairs = joins.self_join(make_skewed_df(spark, "x", {"hot": 200}), ["key"], x="x")
    assert pairs.distinct().count() == pairs.count() == 200**2
    assert largest_partition_share(pairs) < 0.5


def test_salting_distributes_unmatched_hot_key(spark):
    df = make_skewed_df(spark, "x", {"lonely": 500})
    salting = joins.SaltingPlan.for_pairs(
        df, make_skewed_df(spark, "y", {"other": 1}), ["key"]
    )
    assert largest_partition_share(salting.spread(salting.left(df))) < 0.7


def test_lookup_table_is_broadcast_only_within_threshold(spark, facts, capsys):
    lookup_df = make_skewed_df(spark, "y", {"hot": 1})
    for threshold, strategy in (("1", "SortMergeJoin"), ("1m", "BroadcastHashJoin")):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        joins.lookup_join(facts, lookup_df, ["key"]).explain()
        assert re.search(r"\w+Join", capsys.readouterr().out)[0] == strategy


def test_unique_row_id_distributes_duplicates_across_partitions(spark):
    duplicates = joins.with_unique_row_id(
        make_df(spark, "key string", [("hot",)] * 500)
    )
    assert (
        largest_partition_share(
            joins.pair_join(duplicates, make_skewed_df(spark, "y", {"hot": 1}), ["key"])
        )
        < 0.7
    )


def test_repeated_lookup_joins_multiple_tables(spark, facts):
    with joins.repeated_lookup(facts, ["key"]) as join_facts:
        for keys in (["hot", "a"], ["lonely"]):
            lookup_df = make_skewed_df(spark, "y", dict.fromkeys(keys, 1))
            assert_df_equal(join_facts(lookup_df), facts.join(lookup_df, "key"))
