"""DuckDB reference queries for the core jobs, and CTEs shared with other queries."""

USABLE_PREDICATE = "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL"

USABLE_RATINGS_CTE = f"used AS (SELECT * FROM ratings WHERE {USABLE_PREDICATE})"

USER_ITEMS_CTE = (
    f"held AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE {USABLE_PREDICATE})"
)

# Requires the `used` CTE.
COUNTS_CTE = """counts AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS co_count
    FROM used a JOIN used b USING (user_id) GROUP BY ALL
)"""

# Requires the `used` CTE.
MODEL_CTE = f"""{COUNTS_CTE}, model AS (
    SELECT *, sum(co_count) OVER (PARTITION BY item_a)::BIGINT AS row_total,
        co_count / row_total AS weight
    FROM counts
)"""

# Requires the `used` CTE.
SCORES_CTE = f"""{MODEL_CTE}, scores AS (
    SELECT user_id, item_a AS item_id, sum(co_count * rating) / max(row_total) AS score
    FROM model JOIN used ON item_b = used.item_id GROUP BY user_id, item_a
)"""

VISITORS_CTE = f"visitors AS (SELECT * FROM visitor_ratings WHERE {USABLE_PREDICATE})"

RATINGS_FROM_ORDERS = """
SELECT o_custkey AS user_id, l_partkey AS item_id, ceil(l_quantity / 5) / 2 AS rating
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
WHERE o_custkey IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity)
"""

RATING_INTERACTIONS = f"SELECT user_id, item_id FROM ratings WHERE {USABLE_PREDICATE}"

USER_BASKETS = f"WITH {USABLE_RATINGS_CTE} SELECT user_id, list_sort(list(item_id)) AS items FROM used GROUP BY 1"

BASKET_ITEM_PAIRS = f"""
WITH {USABLE_RATINGS_CTE}
SELECT user_id, a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_pairs
FROM used a JOIN used b USING (user_id) GROUP BY ALL
"""

COOCCURRENCE_COUNTS = f"WITH {USABLE_RATINGS_CTE}, {COUNTS_CTE} SELECT * FROM counts"

ITEM_ROW_TOTALS = f"""
WITH {USABLE_RATINGS_CTE}, {MODEL_CTE}
SELECT item_id, count(*) AS n_rows, co_count AS self_count, row_total
FROM used JOIN model ON item_a = item_id AND item_b = item_id GROUP BY ALL
"""

FIT_MODEL = f"WITH {USABLE_RATINGS_CTE}, {MODEL_CTE} SELECT * FROM model"

WEIGHTS_BY_RATED_ITEM = f"""
WITH {USABLE_RATINGS_CTE}, {MODEL_CTE}
SELECT item_b AS item_id, item_a AS candidate_id, co_count, row_total, weight FROM model
"""

RECOMMEND_ALL_USERS = f"WITH {USABLE_RATINGS_CTE}, {SCORES_CTE} SELECT * FROM scores"

SCORE_VISITORS = f"""
WITH {USABLE_RATINGS_CTE}, {MODEL_CTE}, {VISITORS_CTE}
SELECT user_id, item_a AS item_id, sum(co_count * rating) / max(row_total) AS score
FROM model JOIN visitors ON item_b = visitors.item_id GROUP BY user_id, item_a
"""

VISITOR_CONTRIBUTIONS = f"""
WITH {USABLE_RATINGS_CTE}, {MODEL_CTE}, {VISITORS_CTE}
SELECT user_id, item_a AS item_id, weight * rating AS contribution
FROM model JOIN visitors ON item_b = visitors.item_id
"""

EXPORT_ORDERED_SCORES = f"""
WITH {USABLE_RATINGS_CTE}, {SCORES_CTE}
SELECT user_id || ':' || item_id AS pair_key, row_number() OVER (ORDER BY pair_key) AS position,
    score
FROM scores
"""
