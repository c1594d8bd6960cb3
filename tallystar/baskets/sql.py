"""DuckDB reference queries for testing the basket jobs, implemented with plain self-joins."""

_LINES_AND_PAIRS_CTES = """
lines AS (
    SELECT DISTINCT order_id, product_id FROM raw_sales
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
), sold AS (
    SELECT product_id, count(*) AS n FROM lines GROUP BY 1
), pairs AS (
    SELECT a.product_id, b.product_id AS partner_id, count(*) AS pair_orders
    FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY 1, 2
)"""

PRODUCT_AFFINITY_SQL = f"""
WITH {_LINES_AND_PAIRS_CTES}
SELECT p.product_id,
       (row_number() OVER (PARTITION BY p.product_id ORDER BY pair_orders DESC, partner_id))::INT
           AS place,
       partner_id, pair_orders, pair_orders / a.n AS confidence,
       pair_orders / a.n * (SELECT count(DISTINCT order_id) FROM lines) / b.n AS lift
FROM pairs p JOIN sold a ON a.product_id = p.product_id JOIN sold b ON b.product_id = partner_id
WHERE pair_orders >= 2 QUALIFY place <= 5
"""

PRODUCT_ANCHOR_RANK_SQL = f"""
WITH RECURSIVE {_LINES_AND_PAIRS_CTES}, nodes AS (
    SELECT product_id, count(partner_id) AS partner_count, sum(pair_orders) AS strength,
           count(*) OVER () AS everyone
    FROM sold LEFT JOIN pairs USING (product_id) GROUP BY 1
), steps(step, product_id, score) AS (
    SELECT 0, product_id, 1 / everyone FROM nodes
    UNION ALL
    SELECT step + 1, product_id, 0.15 / everyone + 0.85 * (
        coalesce(handed, 0) + sum(if(partner_count = 0, score, 0)) OVER () / everyone)
    FROM steps JOIN nodes USING (product_id)
    LEFT JOIN (
        SELECT partner_id, sum(score * pair_orders / strength) AS handed
        FROM steps JOIN nodes USING (product_id) JOIN pairs USING (product_id) GROUP BY 1
    ) ON partner_id = product_id
    WHERE step < 20
)
SELECT product_id, partner_count, score FROM steps JOIN nodes USING (product_id) WHERE step = 20
"""

FREQUENT_PRODUCT_BUNDLES_SQL = f"""
WITH RECURSIVE {_LINES_AND_PAIRS_CTES}, held(order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM lines
    UNION ALL
    (SELECT order_id, list_append(product_ids, product_id) AS grown
     FROM held JOIN lines USING (order_id) WHERE product_id > product_ids[-1]
     QUALIFY count(*) OVER (PARTITION BY grown) >= 10)
)
SELECT product_ids, len(product_ids)::INT AS bundle_size, count(*) AS order_count,
       count(*) FILTER (size = len(product_ids)) AS exact_orders
FROM held JOIN (SELECT order_id, count(*) AS size FROM lines GROUP BY 1) USING (order_id)
WHERE len(product_ids) >= 2 GROUP BY 1
"""
