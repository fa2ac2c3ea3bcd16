"""DuckDB SQL equivalents of the model variant jobs."""

from shelfmate.plans.core_sql import (
    COUNTS_CTE,
    MODEL_CTE,
    USABLE_PREDICATE,
    USABLE_RATINGS_CTE,
)

PRUNED_MODEL_SCORES = f"""
WITH {USABLE_RATINGS_CTE}, {COUNTS_CTE}, kept AS (
    SELECT * FROM counts
    QUALIFY row_number() OVER (PARTITION BY item_a ORDER BY co_count DESC, item_b) <= 20
)
SELECT user_id, item_a AS item_id, sum(co_count * rating) / max(kept_total) AS score
FROM (SELECT *, sum(co_count) OVER (PARTITION BY item_a) AS kept_total FROM kept)
JOIN used ON item_b = used.item_id GROUP BY user_id, item_a
"""

CAPPED_BASKET_MODEL = f"""
WITH used AS (
    SELECT user_id, item_id FROM ratings WHERE {USABLE_PREDICATE} GROUP BY user_id, item_id
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY max(rated_at) DESC NULLS LAST, item_id
    ) <= 20
), {MODEL_CTE}
SELECT * FROM model
"""

TIME_DECAYED_SCORES = f"""
WITH used AS (
    SELECT *, epoch_us(coalesce(rated_at, received_at)) AS instant FROM ratings WHERE {USABLE_PREDICATE}
), {MODEL_CTE}, aged AS (
    SELECT *, (max(instant) OVER () - instant) / 86400e6 AS age FROM used
)
SELECT user_id, item_a AS item_id,
    sum(co_count * rating * pow(0.5, age / 90)) / max(row_total) AS score
FROM model JOIN aged ON item_b = aged.item_id GROUP BY user_id, item_a
"""

SESSION_COOCCURRENCE = f"""
WITH gaps AS (
    SELECT *, epoch_us(rated_at) - lag(epoch_us(rated_at)) OVER in_order AS gap
    FROM ratings WHERE {USABLE_PREDICATE} AND rated_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY rated_at)
), visits AS (
    SELECT *, count(*) FILTER (gap > 1800e6) OVER (PARTITION BY user_id ORDER BY rated_at) AS visit
    FROM gaps
), used AS (
    SELECT DISTINCT [user_id, visit] AS user_id, item_id FROM visits
), {MODEL_CTE}
SELECT * FROM model
"""

NEXT_ITEM_TRANSITIONS = f"""
WITH steps AS (
    SELECT user_id, item_id AS to_item,
        lag(item_id) OVER (PARTITION BY user_id ORDER BY rated_at, rating_id) AS from_item
    FROM (SELECT DISTINCT * FROM ratings WHERE {USABLE_PREDICATE} AND rated_at IS NOT NULL)
)
SELECT from_item, to_item, count(*) AS n_transitions, count(DISTINCT user_id) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_item) AS probability
FROM steps WHERE from_item <> to_item GROUP BY from_item, to_item
"""

CATEGORY_AFFINITY = f"""
WITH shelved AS (
    SELECT user_id, category_id FROM ratings JOIN products USING (item_id)
    WHERE {USABLE_PREDICATE} AND category_id IS NOT NULL
)
SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS co_count,
    count(DISTINCT user_id) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY a.category_id) AS weight
FROM shelved a JOIN shelved b USING (user_id) GROUP BY 1, 2
"""

FOLD_REPLACED_PRODUCTS = f"""
WITH RECURSIVE endings(item_id, final_id) AS (
    SELECT p.item_id, p.item_id FROM products p ANTI JOIN products q ON p.replaced_by = q.item_id
    UNION ALL
    SELECT p.item_id, final_id FROM products p JOIN endings e ON p.replaced_by = e.item_id
), used AS (
    SELECT user_id, coalesce(final_id, item_id) AS item_id
    FROM (SELECT * FROM ratings WHERE {USABLE_PREDICATE}) LEFT JOIN endings USING (item_id)
), {MODEL_CTE}
SELECT * FROM model
"""
