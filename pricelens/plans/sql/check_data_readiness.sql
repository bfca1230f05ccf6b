-- Least amounts of sales data, and largest share of missing values, for estimating elasticities.
WITH found(requirement, subject, value, threshold) AS (
    SELECT 'transactions_per_product', CAST(sku AS VARCHAR), CAST(count(*) AS DOUBLE), 1000.0
    FROM ingest_sales_files WHERE sku IS NOT NULL GROUP BY sku
    UNION ALL
    SELECT 'months_of_history', 'all', count(DISTINCT strftime(txn_date, '%Y-%m')), 12 FROM ingest_sales_files
    UNION ALL
    SELECT 'customers_per_category', item_category, count(DISTINCT customer_id), 100 FROM prepare_sales GROUP BY item_category
    UNION ALL
    SELECT 'missing_share', 'txn_date', coalesce((count(*) - count(txn_date)) / nullif(count(*), 0), 0), 0.05 FROM ingest_sales_files
    UNION ALL
    SELECT 'missing_share', 'order_id', coalesce((count(*) - count(order_id)) / nullif(count(*), 0), 0), 0.05 FROM ingest_sales_files
    UNION ALL
    SELECT 'missing_share', 'customer_id', coalesce((count(*) - count(customer_id)) / nullif(count(*), 0), 0), 0.05 FROM ingest_sales_files
    UNION ALL
    SELECT 'missing_share', 'customer_category', coalesce((count(*) - count(customer_category)) / nullif(count(*), 0), 0), 0.05 FROM ingest_sales_files
    UNION ALL
    SELECT 'missing_share', 'sku', coalesce((count(*) - count(sku)) / nullif(count(*), 0), 0), 0.05 FROM ingest_sales_files
    UNION ALL
    SELECT 'missing_share', 'sku_desc', coalesce((count(*) - count(sku_desc)) / nullif(count(*), 0), 0), 0.05 FROM ingest_sales_files
    UNION ALL
    SELECT 'missing_share', 'qty', coalesce((count(*) - count(qty)) / nullif(count(*), 0), 0), 0.05 FROM ingest_sales_files
    UNION ALL
    SELECT 'missing_share', 'amount', coalesce((count(*) - count(amount)) / nullif(count(*), 0), 0), 0.05 FROM ingest_sales_files
)
SELECT requirement, subject, CAST(value AS DOUBLE) AS value, CAST(threshold AS DOUBLE) AS threshold,
       CASE WHEN requirement = 'missing_share' THEN value < threshold ELSE value >= threshold END AS met
FROM found
