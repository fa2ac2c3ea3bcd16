"""Test the physical plan properties that jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from shelfmate.operators import joins, scoring
from shelfmate.operators.model import cooccurrence, fit_tallies
from shelfmate.operators.ranking import (
    build_item_audiences,
    recommend_top_unseen,
    add_explanations,
)
from shelfmate.operators.ratings import (
    USER_ITEM_KEY,
    select_interactions,
    split_at_cutoff,
    aggregate_ratings,
)
from shelfmate.plans.periods import MIDYEAR
from shelfmate.session import configured, fits_broadcast
from shelfmate.sources import scratch
from shelfmate.sources.tables import read_table
from shelfmate.stores import monthly_models

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def tallies(spark):
    return aggregate_ratings(
        spark.range(60).selectExpr("id % 20 user_id", "id % 7 item_id", "1D rating")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_shop, plan_of):
    train_df, _ = split_at_cutoff(read_table(spark, small_shop, "ratings"), MIDYEAR)
    plan = plan_of(select_interactions(train_df), "formatted")
    assert re.search(r"PushedFilters: .*LessThan\(received_at", plan)
    assert "rating_id" not in plan and "rated_at" not in plan


def test_pairs_are_partially_aggregated_before_shuffle(tallies, plan_of):
    post_join_plan = plan_of(cooccurrence(tallies)).split("SortMergeJoin")[0]
    assert "partial_sum" in post_join_plan.split("Exchange")[-1]


def test_terms_are_exploded_summed_and_ranked_without_shuffle(tallies, plan_of):
    last_stage = plan_of(recommend_top_unseen(fit_tallies(tallies), tallies, 3)).split(
        "Exchange"
    )[0]
    assert all(
        step in last_stage for step in ("Generate inline", "partial_sum", "row_number")
    )


def test_item_audience_limit_is_applied_before_shuffle(tallies, plan_of):
    plan = plan_of(build_item_audiences(fit_tallies(tallies), tallies, 3))
    assert re.search(r"WindowGroupLimit \[item_id.*Partial", plan)
    assert "weighted_sum" not in plan and "partial_sum" not in plan


def test_requested_score_terms_are_computed_only_once(tallies, monkeypatch):
    def failing_pair_join(*args):
        return joins.pair_join(*args).filter(F.raise_error(F.col("source_id")).isNull())

    monkeypatch.setattr(scoring, "pair_join", failing_pair_join)
    terms = scoring.get_score_terms(
        fit_tallies(tallies), tallies, tallies.select(*USER_ITEM_KEY)
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        terms.collect()


def test_monthly_rebuild_pushes_down_time_range(
    spark, small_shop, plan_of, monkeypatch
):
    def raise_with_plan(df, per):
        raise InterruptedError(plan_of(df, "formatted"))

    monkeypatch.setattr(monthly_models, "fit", raise_with_plan)
    pushdown_pattern = (
        r"PushedFilters: .*GreaterThanOrEqual\(rated_at.*LessThan\(rated_at"
    )
    with pytest.raises(InterruptedError, match=pushdown_pattern):
        models = monthly_models.MonthlyModels(
            spark, scratch.new_scratch_path(spark, "months")
        )
        models.build(read_table(spark, small_shop, "ratings"), [MIDYEAR.date()])


def test_large_table_with_small_compressed_size_is_not_broadcast(spark):
    def save_padded_table(width):
        return scratch.save(
            spark.range(2_000).select(F.lpad("id", width, "x").alias("id"))
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "400k"}):
        assert fits_broadcast(save_padded_table(100)) and not fits_broadcast(
            save_padded_table(2_000)
        )


def test_explanations_are_aggregated_in_join_stage(tallies, plan_of):
    explained = add_explanations(
        tallies.select(*USER_ITEM_KEY), fit_tallies(tallies), tallies
    )
    last_stage = plan_of(explained).split("Exchange")[0]
    assert re.search(
        r"partial_min.*SortMergeJoin [^\n]*source_id", last_stage, re.DOTALL
    )


def test_totals_join_is_eliminated_when_unused(tallies, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "CROWDED_KEY", 100)
    model = fit_tallies(
        tallies.withColumn("market", F.col("user_id") % 2), per=["market"]
    )
    assert "Join" in plan_of(model) and "Join" not in plan_of(
        model.select("item_a", "item_b")
    )
