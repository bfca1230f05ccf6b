-- Minimum, maximum, mean and median of quantity, revenue and unit price.
SELECT 'qty' AS metric, min(qty) AS min_value, max(qty) AS max_value, avg(qty) AS mean_value, quantile_cont(qty, 0.5) AS median_value FROM prepare_sales
UNION ALL SELECT 'amount', min(CAST(amount AS DOUBLE)), max(CAST(amount AS DOUBLE)), avg(CAST(amount AS DOUBLE)), quantile_cont(CAST(amount AS DOUBLE), 0.5) FROM prepare_sales
UNION ALL SELECT 'unit_price', min(unit_price), max(unit_price), avg(unit_price), quantile_cont(unit_price, 0.5) FROM prepare_sales
