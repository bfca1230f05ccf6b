-- Typed line table: good delivered lines, each distinct line once
-- (earliest loaded_at, then smallest source_file).
WITH tagged AS (
    SELECT *,
        CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(txn_date, '%Y-%m-%d') AS DATE) END AS d,
        TRY_CAST(inventory_code AS DOUBLE) AS code_num
    FROM txn_lines
),
good AS (
    SELECT *,
        CASE WHEN code_num = floor(code_num) THEN CAST(code_num AS BIGINT) END AS s
    FROM tagged
    WHERE d IS NOT NULL
      AND (inventory_code IS NULL OR (code_num IS NOT NULL AND code_num = floor(code_num)))
)
SELECT d AS txn_date, order_no AS order_id, customer_code AS customer_id, customer_name,
       customer_category, s AS sku, inventory_desc AS sku_desc,
       CASE WHEN isnan(qty) THEN NULL ELSE qty END AS qty, amount,
       arg_min(source_file, (loaded_at, source_file)) AS source_file,
       min(loaded_at) AS loaded_at
FROM good
GROUP BY d, order_no, customer_code, customer_name, customer_category, s, inventory_desc,
         CASE WHEN isnan(qty) THEN NULL ELSE qty END, amount
