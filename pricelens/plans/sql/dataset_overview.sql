-- Size and coverage of the cleaned sales table.
SELECT count(*) AS n_rows, CAST(14 AS INTEGER) AS n_columns, min(txn_date) AS min_date, max(txn_date) AS max_date,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT sku) AS n_products
FROM prepare_sales
