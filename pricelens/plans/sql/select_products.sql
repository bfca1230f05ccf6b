-- Distinct products of the elasticity file with fallback labels, Raw and RTC only.
SELECT DISTINCT sku_a AS sku, coalesce(sku_a_desc, inventory_desc, 'Unknown') AS description,
       coalesce(item_category, 'Unknown') AS item_category,
       CAST(sku_a AS VARCHAR) || ' - ' || coalesce(sku_a_desc, inventory_desc, 'Unknown') AS label
FROM elasticity_feed
WHERE coalesce(item_category, 'Unknown') IN ('Raw', 'RTC')
