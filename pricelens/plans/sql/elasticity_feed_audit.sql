-- File rows per problem that makes them unusable or superseded for planning.
WITH f AS (
    SELECT *,
        min(line_no) FILTER (WHERE sku_b IS NULL) OVER (PARTITION BY sku_a, customer_category) AS first_own,
        max(line_no) FILTER (WHERE sku_b IS NOT NULL) OVER (PARTITION BY sku_a, sku_b, customer_category) AS last_edge
    FROM elasticity_feed
),
usable AS (
    SELECT DISTINCT sku_a FROM elasticity_feed
    WHERE sku_b IS NULL AND sku_a IS NOT NULL AND own_elasticity_a IS NOT NULL AND latest_price_a IS NOT NULL AND latest_qty_a IS NOT NULL
)
SELECT 'own_missing_value' AS problem,
       count(*) FILTER (WHERE sku_b IS NULL AND (own_elasticity_a IS NULL OR latest_price_a IS NULL OR latest_qty_a IS NULL)) AS rows FROM f
UNION ALL SELECT 'zero_price', count(*) FILTER (WHERE sku_b IS NULL AND latest_price_a = 0) FROM f
UNION ALL SELECT 'missing_item_category', count(*) FILTER (WHERE item_category IS NULL) FROM f
UNION ALL SELECT 'repeated_own', count(*) FILTER (WHERE sku_b IS NULL AND line_no <> first_own) FROM f
UNION ALL SELECT 'repeated_edge', count(*) FILTER (WHERE sku_b IS NOT NULL AND line_no <> last_edge) FROM f
UNION ALL SELECT 'edge_without_own', count(*) FILTER (WHERE sku_b IS NOT NULL AND (sku_a NOT IN (SELECT sku_a FROM usable) OR sku_b NOT IN (SELECT sku_a FROM usable))) FROM f
