-- Daily rows with positive quantity and price, with logs and month of year.
SELECT *, ln(unit_price) AS log_price, ln(qty) AS log_qty, CAST(month(txn_date) AS INTEGER) AS month
FROM daily_demand
WHERE qty > 0 AND unit_price > 0
