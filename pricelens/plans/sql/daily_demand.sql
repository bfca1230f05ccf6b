-- Daily quantity and revenue per price of the top SKUs.
SELECT s.txn_date, s.sku, s.sku_desc, s.customer_category, s.item_category, s.unit_price,
       sum(s.qty) AS qty, CAST(sum(s.amount) AS DECIMAL(38, 2)) AS amount
FROM prepare_sales s
WHERE (s.sku, s.customer_category) IN (SELECT sku, customer_category FROM top_skus)
GROUP BY s.txn_date, s.sku, s.sku_desc, s.customer_category, s.item_category, s.unit_price
