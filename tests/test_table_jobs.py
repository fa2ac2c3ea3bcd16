"""Parity tests comparing each SQL-expressible table job with its reference query."""

from __future__ import annotations

import pytest

from shelfmate.plans import (
    maintenance,
    maintenance_sql,
    reports,
    reports_sql,
    similarity,
    similarity_sql,
    variants,
    variants_sql,
)
from tests.comparing import make_sql_parity_check

REFERENCE_SQL = {
    variants.pruned_model_scores: variants_sql.PRUNED_MODEL_SCORES,
    variants.capped_basket_model: variants_sql.CAPPED_BASKET_MODEL,
    variants.time_decayed_scores: variants_sql.TIME_DECAYED_SCORES,
    variants.session_cooccurrence: variants_sql.SESSION_COOCCURRENCE,
    variants.next_item_transitions: variants_sql.NEXT_ITEM_TRANSITIONS,
    variants.category_affinity: variants_sql.CATEGORY_AFFINITY,
    variants.fold_replaced_products: variants_sql.FOLD_REPLACED_PRODUCTS,
    similarity.bought_together_parts: similarity_sql.BOUGHT_TOGETHER_PARTS,
    similarity.item_overlap_similarity: similarity_sql.ITEM_OVERLAP_SIMILARITY,
    similarity.item_rating_correlation: similarity_sql.ITEM_RATING_CORRELATION,
    similarity.significant_item_pairs: similarity_sql.SIGNIFICANT_ITEM_PAIRS,
    similarity.approx_heavy_pairs: similarity_sql.APPROX_HEAVY_PAIRS,
    similarity.cold_item_neighbours: similarity_sql.COLD_ITEM_NEIGHBOURS,
    similarity.frequent_item_bundles: similarity_sql.FREQUENT_ITEM_BUNDLES,
    similarity.bundle_completion_rules: similarity_sql.BUNDLE_COMPLETION_RULES,
    similarity.lookalike_accounts: similarity_sql.LOOKALIKE_ACCOUNTS,
    reports.holdout_ranking_quality: reports_sql.HOLDOUT_RANKING_QUALITY,
    reports.neighbourhood_size_sweep: reports_sql.NEIGHBOURHOOD_SIZE_SWEEP,
    reports.neighbour_rating_predictions: reports_sql.NEIGHBOUR_RATING_PREDICTIONS,
    reports.click_rate_by_score: reports_sql.CLICK_RATE_BY_SCORE,
    reports.replay_live_model: reports_sql.REPLAY_LIVE_MODEL,
    reports.catalog_exposure: reports_sql.CATALOG_EXPOSURE,
    reports.model_drift: reports_sql.MODEL_DRIFT,
    reports.item_rating_profile: reports_sql.ITEM_RATING_PROFILE,
    reports.basket_size_profile: reports_sql.BASKET_SIZE_PROFILE,
    maintenance.merge_rating_changes: maintenance_sql.MERGE_RATING_CHANGES,
    maintenance.update_model_incrementally: maintenance_sql.UPDATE_MODEL_INCREMENTALLY,
    maintenance.erase_shoppers: maintenance_sql.ERASE_SHOPPERS,
    maintenance.publish_recommendation_changes: maintenance_sql.PUBLISH_RECOMMENDATION_CHANGES,
    maintenance.backfill_monthly_models: maintenance_sql.BACKFILL_MONTHLY_MODELS,
}


@pytest.mark.parametrize("shop", ["small_shop", "awkward", "empty_shop"])
@pytest.mark.parametrize(
    "check", [make_sql_parity_check(job, sql) for job, sql in REFERENCE_SQL.items()]
)
def test_job_matches_reference_sql(check, shop, outcomes):
    outcomes[check, shop].result()
