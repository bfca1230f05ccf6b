-- Directed edges between planned SKUs; the row with the largest line_no wins.
SELECT sku_a, sku_b, cross_elasticity, customer_category, line_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_a, sku_b ORDER BY line_no DESC) AS rn
    FROM elasticity_feed
    WHERE sku_b IS NOT NULL AND cross_elasticity IS NOT NULL AND sku_a <> sku_b
      AND sku_a IN (SELECT sku FROM sku_baseline) AND sku_b IN (SELECT sku FROM sku_baseline)
)
WHERE rn = 1
