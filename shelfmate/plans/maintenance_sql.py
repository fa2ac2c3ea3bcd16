"""DuckDB reference queries that fully recompute the expected results of the maintenance jobs."""

from shelfmate.plans.core_sql import MODEL_CTE, USABLE_PREDICATE, USABLE_RATINGS_CTE
from shelfmate.plans.periods import REFRESH_START
from shelfmate.plans.serving_sql import RANKED_CTE

REFRESH_TIMESTAMP = f"TIMESTAMPTZ '{REFRESH_START}'"

MERGE_RATING_CHANGES = f"""
WITH {USABLE_RATINGS_CTE}, starting AS (
    SELECT * FROM used
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating_id DESC
    ) = 1
), winners AS (
    SELECT * FROM rating_changes
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND changed_at IS NOT NULL
        AND (change_kind = 'delete' OR change_kind = 'upsert' AND rating IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT user_id, item_id, rating, change_id FROM winners WHERE change_kind = 'upsert'
UNION ALL
SELECT user_id, item_id, rating, NULL FROM starting ANTI JOIN winners USING (user_id, item_id)
"""

UPDATE_MODEL_INCREMENTALLY = f"""
WITH {USABLE_RATINGS_CTE}, {MODEL_CTE}, additions AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b,
        count(*) FILTER (greatest(a.received_at, b.received_at) >= {REFRESH_TIMESTAMP}) AS added
    FROM used a JOIN used b USING (user_id) GROUP BY 1, 2
)
SELECT * FROM model JOIN additions USING (item_a, item_b)
"""

ERASE_SHOPPERS = f"""
WITH used AS (
    SELECT user_id, item_id, erase_requested_at IS NULL AS stays
    FROM ratings LEFT JOIN shoppers USING (user_id) WHERE {USABLE_PREDICATE}
), cells AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS old_count,
        count(*) FILTER (a.stays) AS new_count
    FROM used a JOIN used b USING (user_id) GROUP BY 1, 2
)
SELECT *, sum(new_count) OVER (PARTITION BY item_a)::BIGINT AS new_total
FROM cells QUALIFY old_count <> new_count
"""

PUBLISH_RECOMMENDATION_CHANGES = f"""
WITH old_lists AS (
    WITH used AS (SELECT * FROM ratings WHERE {USABLE_PREDICATE} AND received_at < {REFRESH_TIMESTAMP}), {RANKED_CTE}
    SELECT user_id, item_id, rank AS old_rank FROM ranked WHERE rank <= 10
), new_lists AS (
    WITH {USABLE_RATINGS_CTE}, {RANKED_CTE} SELECT user_id, item_id, rank AS new_rank FROM ranked WHERE rank <= 10
)
SELECT user_id, item_id,
    CASE WHEN old_rank IS NULL THEN 'add' WHEN new_rank IS NULL THEN 'remove' ELSE 'move' END
        AS action,
    old_rank, new_rank
FROM old_lists FULL JOIN new_lists USING (user_id, item_id)
WHERE old_rank IS DISTINCT FROM new_rank
"""

BACKFILL_MONTHLY_MODELS = f"""
WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(rated_at)))::DATE AS rated_month
    FROM ratings WHERE {USABLE_PREDICATE} AND rated_at IS NOT NULL
), covered AS (
    SELECT * FROM dated JOIN (SELECT DISTINCT rated_month AS model_month FROM dated)
        ON date_diff('month', rated_month, model_month) BETWEEN 0 AND 2
)
SELECT model_month, a.item_id AS item_a, b.item_id AS item_b, count(*) AS co_count,
    sum(count(*)) OVER (PARTITION BY model_month, a.item_id)::BIGINT AS row_total,
    co_count / row_total AS weight
FROM covered a JOIN covered b USING (model_month, user_id) GROUP BY 1, 2, 3
"""
