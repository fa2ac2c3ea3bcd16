"""DuckDB reference queries for the serving jobs."""

from shelfmate.plans.core_sql import (
    MODEL_CTE,
    SCORES_CTE,
    USABLE_PREDICATE,
    USABLE_RATINGS_CTE,
)

# Requires the `used` CTE.
RANKED_CTE = f"""{SCORES_CTE}, ranked AS (
    SELECT user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank,
        item_id, score
    FROM scores ANTI JOIN used USING (user_id, item_id) WHERE NOT isnan(score)
)"""

TOP_UNSEEN_RECOMMENDATIONS = (
    f"WITH {USABLE_RATINGS_CTE}, {RANKED_CTE} SELECT * FROM ranked WHERE rank <= 10"
)

ALSO_RATED_ITEMS = f"""
WITH {USABLE_RATINGS_CTE}, {MODEL_CTE}
SELECT item_b AS item_id,
    row_number() OVER (PARTITION BY item_b ORDER BY weight DESC, item_a)::INT AS rank,
    item_a AS neighbour_id, co_count, weight
FROM model WHERE item_a <> item_b QUALIFY rank <= 10
"""

ITEM_AUDIENCES = f"""
WITH {USABLE_RATINGS_CTE}, {RANKED_CTE}
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS rank,
    user_id, score, count(*) OVER (PARTITION BY item_id) AS n_candidates
FROM (SELECT * EXCLUDE (rank) FROM ranked) QUALIFY rank <= 50
"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {USABLE_RATINGS_CTE}, {RANKED_CTE}, parts AS (
    SELECT r.*, item_b, max(co_count) * sum(rating) / max(row_total) AS part
    FROM ranked r JOIN used USING (user_id)
    JOIN model ON item_a = r.item_id AND item_b = used.item_id
    WHERE rank <= 3 GROUP BY ALL
)
SELECT user_id, rank, item_id, score, first(item_b ORDER BY part DESC, item_b) AS because_item_id,
    max(part) AS contribution, count(*) AS n_sources
FROM parts GROUP BY ALL
"""

STOREFRONT_RECOMMENDATIONS = f"""
WITH {USABLE_RATINGS_CTE}, {SCORES_CTE}, sellable AS (
    SELECT item_id, count(DISTINCT user_id) AS n_users
    FROM used JOIN products USING (item_id) WHERE available GROUP BY ALL
), offers AS (
    SELECT user_id, item_id, n_users FROM shoppers, sellable WHERE erase_requested_at IS NULL
)
SELECT user_id,
    row_number() OVER (
        PARTITION BY user_id
        ORDER BY score DESC NULLS LAST, if(score IS NULL, n_users, 0) DESC, item_id
    )::INT AS rank,
    item_id, score, if(score IS NULL, 'popular', 'personal') AS source
FROM offers ANTI JOIN used USING (user_id, item_id)
LEFT JOIN (SELECT * FROM scores WHERE NOT isnan(score)) USING (user_id, item_id)
QUALIFY rank <= 10
"""

RERANK_SHOWN_ITEMS = f"""
WITH {USABLE_RATINGS_CTE}, {SCORES_CTE}
SELECT impression_id, request_id, score,
    row_number() OVER (
        PARTITION BY request_id ORDER BY score DESC NULLS LAST, slot, impression_id
    )::INT AS new_slot
FROM (SELECT DISTINCT * FROM impressions)
LEFT JOIN (SELECT * FROM scores WHERE NOT isnan(score)) USING (user_id, item_id)
"""

DIVERSIFIED_RECOMMENDATIONS = f"""
WITH {USABLE_RATINGS_CTE}, {RANKED_CTE}, allowed AS (
    SELECT user_id, rank AS place, item_id, score, category_id
    FROM ranked LEFT JOIN products USING (item_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, category_id ORDER BY place) <= 3
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank, item_id,
    score, category_id
FROM allowed QUALIFY rank <= 10
"""

MARKET_RECOMMENDATIONS = f"""
WITH used AS (
    SELECT user_id, item_id, rating,
        coalesce(nullif(lower(trim(market, ' ')), ''), 'unknown') AS market
    FROM ratings LEFT JOIN shoppers USING (user_id) WHERE {USABLE_PREDICATE}
), model AS (
    SELECT a.market, a.item_id AS item_a, b.item_id AS item_b, count(*) AS co_count,
        sum(count(*)) OVER (PARTITION BY a.market, a.item_id) AS row_total
    FROM used a JOIN used b USING (user_id) GROUP BY 1, 2, 3
), scores AS (
    SELECT used.market, user_id, item_a AS item_id,
        sum(co_count * rating) / max(row_total) AS score
    FROM model JOIN used ON item_b = used.item_id AND model.market = used.market GROUP BY 1, 2, 3
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank,
    item_id, score, market
FROM scores ANTI JOIN used USING (user_id, item_id) WHERE NOT isnan(score) QUALIFY rank <= 5
"""
