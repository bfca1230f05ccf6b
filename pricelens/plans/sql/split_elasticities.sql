-- Every row of the elasticity file tagged as an own or a cross row.
SELECT line_no, sku_a, sku_b, customer_category, CASE WHEN sku_b IS NULL THEN 'own' ELSE 'cross' END AS kind
FROM elasticity_feed
