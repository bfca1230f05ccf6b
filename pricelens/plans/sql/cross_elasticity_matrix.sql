-- Mean cross elasticity per description pair, limited to the 15 strongest A descriptions when large.
WITH r AS (
    SELECT * FROM elasticity_feed
    WHERE sku_b IS NOT NULL AND cross_elasticity IS NOT NULL AND sku_a_desc IS NOT NULL AND sku_b_desc IS NOT NULL
),
cells AS (SELECT sku_a_desc AS a_desc, sku_b_desc AS b_desc, avg(cross_elasticity) AS mean_cross FROM r GROUP BY 1, 2),
top AS (
    SELECT sku_a_desc AS d FROM r GROUP BY sku_a_desc ORDER BY avg(abs(cross_elasticity)) DESC, sku_a_desc ASC LIMIT 15
),
big AS (SELECT count(DISTINCT sku_a_desc) > 15 OR count(DISTINCT sku_b_desc) > 15 AS b FROM r)
SELECT a_desc, b_desc, mean_cross FROM cells, big
WHERE NOT big.b OR (a_desc IN (SELECT d FROM top) AND b_desc IN (SELECT d FROM top))
