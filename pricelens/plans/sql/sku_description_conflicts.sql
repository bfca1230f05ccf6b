-- SKUs delivered under two or more exact descriptions, with the most common one.
WITH per AS (
    SELECT sku, sku_desc, count(*) AS n FROM ingest_sales_files
    WHERE sku IS NOT NULL AND sku_desc IS NOT NULL GROUP BY sku, sku_desc
)
SELECT sku, count(*) AS n_descriptions, CAST(sum(n) AS BIGINT) AS n_lines, arg_min(sku_desc, (-n, sku_desc)) AS most_common_desc
FROM per GROUP BY sku HAVING count(*) >= 2
