-- One planning baseline per SKU: its usable own row with the smallest line_no.
SELECT sku_a AS sku, inventory_desc AS sku_desc, coalesce(item_category, 'Unknown') AS item_category,
       customer_category, latest_price_a AS price, latest_qty_a AS qty, own_elasticity_a AS own_elasticity, line_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY sku_a ORDER BY line_no) AS rn
    FROM elasticity_feed
    WHERE sku_b IS NULL AND sku_a IS NOT NULL AND own_elasticity_a IS NOT NULL
      AND latest_price_a IS NOT NULL AND latest_qty_a IS NOT NULL
)
WHERE rn = 1
