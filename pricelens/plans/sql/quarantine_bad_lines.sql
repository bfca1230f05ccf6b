-- Every delivered line that cannot be parsed, repeats included, with the reason.
WITH tagged AS (
    SELECT *,
        CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(txn_date, '%Y-%m-%d') AS DATE) END AS d,
        TRY_CAST(inventory_code AS DOUBLE) AS code_num
    FROM txn_lines
)
SELECT txn_date, order_no, customer_code, customer_name, customer_category, inventory_code,
       inventory_desc, qty, amount, source_file, loaded_at,
       CASE WHEN d IS NULL THEN 'bad_date' ELSE 'bad_sku' END AS reason
FROM tagged
WHERE d IS NULL
   OR (inventory_code IS NOT NULL AND (code_num IS NULL OR code_num <> floor(code_num)))
