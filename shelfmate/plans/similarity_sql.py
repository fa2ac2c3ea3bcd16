"""DuckDB SQL equivalents of the exact similarity jobs."""

from shelfmate.plans.core_sql import USER_ITEMS_CTE, USABLE_PREDICATE

OVERLAPS_CTE = f"""{USER_ITEMS_CTE}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_users FROM held
), overlap AS (
    SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS n_both, max(x.n_users) AS a,
        max(y.n_users) AS b, (SELECT count(DISTINCT user_id) FROM held) AS n
    FROM sized x JOIN sized y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY 1, 2
)"""

BOUGHT_TOGETHER_PARTS = """
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY l_partkey) AS n_baskets
    FROM (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_partkey IS NOT NULL)
)
SELECT a.l_partkey AS item_id,
    row_number() OVER (PARTITION BY a.l_partkey ORDER BY count(*) DESC, b.l_partkey)::INT AS rank,
    b.l_partkey AS neighbour_id, count(*) AS n_orders, count(*) / max(a.n_baskets) AS confidence
FROM baskets a JOIN baskets b ON a.l_orderkey = b.l_orderkey AND a.l_partkey <> b.l_partkey
GROUP BY a.l_partkey, b.l_partkey QUALIFY rank <= 5
"""

ITEM_OVERLAP_SIMILARITY = f"""
WITH {OVERLAPS_CTE}
SELECT item_a, item_b, n_both, n_both / (a + b - n_both) AS jaccard,
    n_both / sqrt(a * b) AS cosine, n_both * n / (a * b) AS lift
FROM overlap
"""

ITEM_RATING_CORRELATION = f"""
WITH means AS (
    SELECT user_id, item_id, avg(rating) AS mean FROM ratings
    WHERE {USABLE_PREDICATE} AND isfinite(rating) GROUP BY ALL
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_both,
    if(abs(corr(a.mean, b.mean)) <= 1e-9, 0, corr(a.mean, b.mean)) AS correlation
FROM means a JOIN means b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY 1, 2 HAVING count(*) >= 3 AND count(DISTINCT a.mean) > 1 AND count(DISTINCT b.mean) > 1
"""

SIGNIFICANT_ITEM_PAIRS = f"""
WITH {OVERLAPS_CTE}, cells AS (
    SELECT item_a, item_b, n_both,
        unnest([n_both, a - n_both, b - n_both, n - a - b + n_both]) AS observed,
        unnest([a * b, a * (n - b), (n - a) * b, (n - a) * (n - b)]) / n AS expected
    FROM overlap WHERE n_both * n > a * b
)
SELECT item_a, item_b, n_both, 2 * sum(observed * ln(observed / expected)) AS llr
FROM cells WHERE observed > 0 GROUP BY ALL HAVING llr >= 10.83
"""

APPROX_HEAVY_PAIRS = f"""
WITH {OVERLAPS_CTE}
SELECT item_a, item_b, n_both AS n_users FROM overlap QUALIFY n_both * 1000 >= sum(n_both) OVER ()
"""

COLD_ITEM_NEIGHBOURS = f"""
WITH {USER_ITEMS_CTE}, tagged AS (
    SELECT item_id, category_id, list_distinct([lower(tag) FOR tag IN tags]) AS tags,
        item_id IN (SELECT item_id FROM held) AS rated
    FROM products
), compared AS (
    SELECT c.item_id, r.item_id AS neighbour_id, len(list_intersect(c.tags, r.tags)) AS n_shared,
        n_shared / (len(c.tags) + len(r.tags) - n_shared) AS similarity
    FROM tagged c JOIN tagged r USING (category_id) WHERE r.rated AND NOT c.rated
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbour_id)::INT AS rank,
    neighbour_id, similarity
FROM compared WHERE n_shared > 0 QUALIFY rank <= 5
"""

FREQUENT_ITEM_BUNDLES = f"""
WITH RECURSIVE {USER_ITEMS_CTE}, owned(user_id, members, n_users) AS (
    SELECT user_id, [item_id], 0::BIGINT FROM held
    UNION ALL
    SELECT o.user_id, list_append(members, item_id),
        count(*) OVER (PARTITION BY members, item_id) AS n_owners
    FROM owned o JOIN held h ON o.user_id = h.user_id AND item_id > members[-1]
    WHERE len(members) < 4 QUALIFY n_owners >= 10
)
SELECT array_to_string(members, ',') AS items, len(members)::INT AS n_items, n_users
FROM (SELECT DISTINCT members, n_users FROM owned WHERE len(members) > 1)
"""

BUNDLE_COMPLETION_RULES = f"""
WITH {OVERLAPS_CTE}, triples AS (
    SELECT x.item_id AS item_a, y.item_id AS item_b, z.item_id AS suggested_item,
        count(*) AS n_users, max(z.n_users) AS n_with_suggested
    FROM held x JOIN held y USING (user_id) JOIN sized z USING (user_id)
    WHERE x.item_id < y.item_id AND z.item_id NOT IN (x.item_id, y.item_id) GROUP BY 1, 2, 3
)
SELECT item_a, item_b, suggested_item, n_users, n_users / n_both AS confidence,
    confidence / (n_with_suggested / n) AS lift
FROM triples JOIN overlap USING (item_a, item_b) WHERE n_users >= 5 AND confidence >= 0.5
"""

LOOKALIKE_ACCOUNTS = f"""
WITH {USER_ITEMS_CTE}, histories AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n_items FROM held QUALIFY n_items >= 20
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
    count(*) / (max(a.n_items + b.n_items) - count(*)) AS jaccard
FROM histories a JOIN histories b ON a.item_id = b.item_id AND a.user_id < b.user_id
GROUP BY 1, 2 HAVING jaccard >= 0.8
"""
