-- Missing values in the delivered lines and in the cleaned table.
SELECT 'raw' AS stage, 'customer_category' AS column_name, count(*) FILTER (WHERE customer_category IS NULL) AS nulls FROM txn_lines
UNION ALL SELECT 'raw', 'inventory_code', count(*) FILTER (WHERE inventory_code IS NULL) FROM txn_lines
UNION ALL SELECT 'raw', 'inventory_desc', count(*) FILTER (WHERE inventory_desc IS NULL) FROM txn_lines
UNION ALL SELECT 'raw', 'qty', count(*) FILTER (WHERE qty IS NULL OR isnan(qty)) FROM txn_lines
UNION ALL SELECT 'raw', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM txn_lines
UNION ALL SELECT 'clean', 'customer_category', count(*) FILTER (WHERE customer_category IS NULL) FROM prepare_sales
UNION ALL SELECT 'clean', 'sku', count(*) FILTER (WHERE sku IS NULL) FROM prepare_sales
UNION ALL SELECT 'clean', 'sku_desc', count(*) FILTER (WHERE sku_desc IS NULL) FROM prepare_sales
