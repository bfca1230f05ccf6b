-- Log-log own-price fit with month intercepts for every SKU and customer category,
-- from sums of squares centred within each month.
WITH all_log_demand AS (
    SELECT txn_date, sku, sku_desc, customer_category, item_category, unit_price,
           ln(unit_price) AS log_price, ln(sum(qty)) AS log_qty, CAST(month(txn_date) AS INTEGER) AS month
    FROM prepare_sales
    GROUP BY txn_date, sku, sku_desc, customer_category, item_category, unit_price
    HAVING sum(qty) > 0 AND unit_price > 0
),
mm AS (
    SELECT customer_category, sku, month, count(*) AS n_m, avg(log_qty) AS ybar_m,
           regr_sxx(log_qty, log_price) AS sxx_m, regr_sxy(log_qty, log_price) AS sxy_m,
           regr_syy(log_qty, log_price) AS syy_m
    FROM all_log_demand
    GROUP BY customer_category, sku, month
),
g AS (
    SELECT customer_category, sku, sum(n_m) AS n, count(*) AS months,
           sum(sxx_m) AS sxx, sum(sxy_m) AS sxy, sum(syy_m) AS syy,
           sum(n_m * ybar_m) AS sum_y, sum(n_m * ybar_m * ybar_m) AS sum_y2
    FROM mm GROUP BY customer_category, sku
),
f AS (
    SELECT *, sxy / sxx AS slope,
           greatest(syy - (sxy / sxx) * sxy, 0) AS sse,
           syy + greatest(sum_y2 - sum_y * sum_y / n, 0) AS sst
    FROM g
    WHERE n > 10 AND n - months - 1 > 0 AND sxx > 1e-12
),
lab AS (
    SELECT customer_category, sku,
           arg_min(sku_desc, (txn_date, unit_price, sku_desc)) AS sku_desc,
           arg_min(item_category, (txn_date, unit_price, sku_desc)) AS item_category
    FROM all_log_demand GROUP BY customer_category, sku
)
SELECT f.customer_category, f.sku, lab.sku_desc, lab.item_category, f.slope AS own_elasticity,
       CAST(f.n AS BIGINT) AS n_obs, CASE WHEN f.sst > 0 THEN 1 - f.sse / f.sst END AS r_squared
FROM f JOIN lab USING (customer_category, sku)
