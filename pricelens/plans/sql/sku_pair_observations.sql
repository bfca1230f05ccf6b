-- Joined same-day row pairs, distinct B prices and shared days per directed SKU pair.
SELECT a.customer_category, a.item_category, a.sku AS sku_a, b.sku AS sku_b,
       count(*) AS n_joined, count(DISTINCT b.unit_price) AS n_b_prices, count(DISTINCT a.txn_date) AS n_days
FROM log_demand a
JOIN log_demand b
  ON a.customer_category = b.customer_category AND a.item_category = b.item_category
 AND a.txn_date = b.txn_date AND a.sku <> b.sku
GROUP BY a.customer_category, a.item_category, a.sku, b.sku
