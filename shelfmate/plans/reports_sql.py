"""DuckDB reference queries for the report jobs with exact results."""

from shelfmate.plans.core_sql import (
    COUNTS_CTE,
    SCORES_CTE,
    USABLE_PREDICATE,
    USABLE_RATINGS_CTE,
)
from shelfmate.plans.periods import HOLDOUT_START, MIDYEAR
from shelfmate.plans.serving_sql import RANKED_CTE

TRAINING_PREDICATE = f"received_at < TIMESTAMPTZ '{HOLDOUT_START}'"

HOLDOUT_CTE = f"""used AS (SELECT * FROM ratings WHERE {USABLE_PREDICATE} AND {TRAINING_PREDICATE}), targets AS (
    SELECT DISTINCT user_id, item_id FROM ratings ANTI JOIN used USING (user_id, item_id)
    WHERE {USABLE_PREDICATE} AND user_id IN (SELECT user_id FROM used)
)"""

HOLDOUT_RANKING_QUALITY = f"""
WITH {HOLDOUT_CTE}, {RANKED_CTE}, lengths(k) AS (VALUES (1), (5), (10), (20)), per_user AS (
    SELECT k, user_id, count(*) AS n_targets, count(*) FILTER (rank <= k) AS hits,
        coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) AS gain
    FROM targets LEFT JOIN ranked USING (user_id, item_id), lengths GROUP BY k, user_id
)
SELECT k, count(user_id) AS n_users, avg(hits / k) AS precision, avg(hits / n_targets) AS recall,
    avg(sign(hits)) AS hit_rate,
    avg(gain / list_sum([1 / log2(r + 2) FOR r IN range(least(k, n_targets))])) AS ndcg
FROM lengths LEFT JOIN per_user USING (k) GROUP BY k
"""

NEIGHBOURHOOD_SIZE_SWEEP = f"""
WITH {HOLDOUT_CTE}, {COUNTS_CTE}, sizes(max_cells) AS (VALUES (5), (10), (20), (50)), kept AS (
    SELECT * FROM counts, sizes
    QUALIFY max_cells >= row_number() OVER (
        PARTITION BY max_cells, item_a ORDER BY co_count DESC, item_b
    )
), scores AS (
    SELECT max_cells, user_id, item_a AS item_id, sum(co_count * rating) / max(total) AS score
    FROM (SELECT *, sum(co_count) OVER (PARTITION BY max_cells, item_a) AS total FROM kept)
    JOIN used ON item_b = used.item_id GROUP BY 1, 2, 3
), listed AS (
    SELECT * FROM scores ANTI JOIN used USING (user_id, item_id) WHERE NOT isnan(score)
    QUALIFY row_number() OVER (PARTITION BY max_cells, user_id ORDER BY score DESC, item_id) <= 10
)
SELECT max_cells,
    (SELECT count(*) FROM kept WHERE kept.max_cells = sizes.max_cells) AS n_cells,
    (SELECT count(DISTINCT user_id) FROM targets) AS n_users,
    (
        SELECT count(DISTINCT user_id) FROM listed JOIN targets USING (user_id, item_id)
        WHERE listed.max_cells = sizes.max_cells
    ) AS n_hit
FROM sizes
"""

NEIGHBOUR_RATING_PREDICTIONS = f"""
WITH sound AS (
    SELECT DISTINCT * FROM ratings WHERE {USABLE_PREDICATE} AND isfinite(rating)
), used AS (SELECT * FROM sound WHERE {TRAINING_PREDICATE}), {COUNTS_CTE}, later AS (
    SELECT * FROM sound WHERE NOT ({TRAINING_PREDICATE})
), from_neighbours AS (
    SELECT later.rating_id, sum(co_count * used.rating) / sum(co_count) AS neighbour_mean
    FROM later JOIN used USING (user_id)
    JOIN counts ON item_a = later.item_id AND item_b = used.item_id
    WHERE item_a <> item_b GROUP BY 1
), from_item AS (SELECT item_id, avg(rating) AS item_mean FROM used GROUP BY 1)
SELECT rating_id, rating,
    coalesce(neighbour_mean, item_mean, (SELECT avg(rating) FROM used)) AS prediction,
    CASE WHEN neighbour_mean IS NOT NULL THEN 'neighbours'
        WHEN item_mean IS NOT NULL THEN 'item' ELSE 'global' END AS basis
FROM later LEFT JOIN from_neighbours USING (rating_id) LEFT JOIN from_item USING (item_id)
"""

CLICK_RATE_BY_SCORE = f"""
WITH {HOLDOUT_CTE}, {SCORES_CTE}, shown AS (
    SELECT DISTINCT * FROM impressions
    WHERE shown_at >= TIMESTAMPTZ '{HOLDOUT_START}' AND clicked IS NOT NULL
)
SELECT CASE WHEN score IS NULL OR isnan(score) THEN 0 WHEN score < 0.25 THEN 1
        WHEN score < 0.5 THEN 2 WHEN score < 1 THEN 3 WHEN score < 2 THEN 4 ELSE 5 END AS band,
    count(*) AS n_shown, count(*) FILTER (clicked) AS n_clicked, n_clicked / n_shown AS click_rate
FROM shown LEFT JOIN scores USING (user_id, item_id) GROUP BY band
"""

CATALOG_EXPOSURE = f"""
WITH {USABLE_RATINGS_CTE}, {RANKED_CTE}, exposures AS (
    SELECT item_id, coalesce(department, 'unknown') AS department, count(user_id) AS exposure
    FROM products LEFT JOIN (SELECT * FROM ranked WHERE rank <= 10) USING (item_id) GROUP BY 1, 2
), spreads AS (
    SELECT department, sum(abs(a.exposure - b.exposure)) AS spread
    FROM exposures a JOIN exposures b USING (department) GROUP BY 1
)
SELECT department, count(*) AS n_products, count(*) FILTER (exposure > 0) AS n_exposed,
    sum(exposure)::BIGINT AS n_slots, max(spread) / nullif(2 * n_products * n_slots, 0) AS gini
FROM exposures JOIN spreads USING (department) GROUP BY department
"""

MODEL_DRIFT = f"""
WITH used AS (
    SELECT *, received_at >= TIMESTAMPTZ '{MIDYEAR}' AS is_later FROM ratings WHERE {USABLE_PREDICATE}
), cells AS (
    SELECT is_later, a.item_id, b.item_id AS item_b,
        count(*) / sum(count(*)) OVER (PARTITION BY is_later, a.item_id) AS weight
    FROM used a JOIN used b USING (user_id, is_later) GROUP BY 1, 2, 3
)
SELECT item_id, count(x.weight) AS n_before, count(y.weight) AS n_after,
    count(x.weight + y.weight) AS n_shared,
    if(n_before * n_after > 0, sum(abs(coalesce(x.weight, 0) - coalesce(y.weight, 0))) / 2, NULL)
        AS distance
FROM (SELECT * FROM cells WHERE NOT is_later) x
FULL JOIN (SELECT * FROM cells WHERE is_later) y USING (item_id, item_b) GROUP BY item_id
"""

ITEM_RATING_PROFILE = """
WITH delivered AS (
    SELECT rating_id, item_id, user_id, count(*) AS copies,
        if(user_id IS NOT NULL AND rating BETWEEN 0.5 AND 5, rating, NULL) AS value
    FROM ratings WHERE item_id IS NOT NULL GROUP BY ALL
)
SELECT item_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_ratings,
    count(DISTINCT user_id) AS n_users, count(*) - count(value) AS n_faulty,
    avg(value) AS mean_rating, median(value) AS median_rating,
    item_id IN (SELECT item_id FROM products) AS in_catalog
FROM delivered GROUP BY item_id
"""

BASKET_SIZE_PROFILE = f"""
WITH {USABLE_RATINGS_CTE}, sizes AS (
    SELECT count(*) AS size, count(DISTINCT item_id) AS n_items FROM used GROUP BY user_id
)
SELECT pow(2, floor(log2(size)))::BIGINT AS size_from, count(*) AS n_users,
    sum(size)::BIGINT AS n_rows, sum(size * size)::BIGINT AS n_pairs,
    sum(n_items * n_items)::BIGINT AS n_distinct_pairs,
    n_pairs / sum(n_pairs) OVER () AS pair_share
FROM sizes GROUP BY size_from
"""

REPLAY_LIVE_MODEL = f"""
WITH {USABLE_RATINGS_CTE}, shown AS (
    SELECT DISTINCT impression_id, user_id, item_id, shown_at FROM impressions
), row_pairs AS (
    SELECT a.item_id, b.item_id AS item_b, greatest(a.received_at, b.received_at) AS since,
        count(*) AS n
    FROM used a JOIN used b USING (user_id) GROUP BY ALL
), counts AS (
    SELECT impression_id, item_b, sum(n) AS co_count
    FROM shown JOIN row_pairs USING (item_id) WHERE since < shown_at GROUP BY ALL
), totals AS (
    SELECT impression_id, sum(co_count)::BIGINT AS total FROM counts GROUP BY ALL
), history AS (
    SELECT impression_id, used.item_id AS item_b, rating
    FROM shown JOIN used USING (user_id) WHERE received_at < shown_at
)
SELECT impression_id, count(rating) AS n_history, coalesce(max(total), 0) AS row_total,
    sum(co_count * rating) / max(total) AS score
FROM shown LEFT JOIN totals USING (impression_id) LEFT JOIN history USING (impression_id)
LEFT JOIN counts USING (impression_id, item_b)
GROUP BY impression_id
"""
