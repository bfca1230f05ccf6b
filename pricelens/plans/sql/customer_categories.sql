-- Distinct customer categories of the cleaned sales table, spellings kept.
SELECT DISTINCT customer_category FROM prepare_sales
