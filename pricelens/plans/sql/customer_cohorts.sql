-- Every cohort in every month from its first to the latest, with its buyers and revenue.
WITH firsts AS (
    SELECT customer_id, date_trunc('month', min(txn_date)) AS cohort_month FROM prepare_sales GROUP BY customer_id
),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month
),
grid AS (
    SELECT cohort_month, cohort_size,
           unnest(generate_series(cohort_month, (SELECT date_trunc('month', max(txn_date)) FROM prepare_sales), INTERVAL 1 MONTH)) AS month
    FROM sizes
),
bought AS (
    SELECT f.cohort_month, date_trunc('month', s.txn_date) AS month,
           count(DISTINCT s.customer_id) AS active_customers, sum(s.amount) AS revenue
    FROM prepare_sales s JOIN firsts f USING (customer_id)
    GROUP BY ALL
)
SELECT CAST(g.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', g.cohort_month, g.month) AS INTEGER) AS months_since,
       g.cohort_size,
       coalesce(b.active_customers, 0) AS active_customers,
       coalesce(b.active_customers, 0) / g.cohort_size AS retention,
       CAST(coalesce(b.revenue, 0) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(coalesce(b.revenue, 0)) OVER (PARTITION BY g.cohort_month ORDER BY g.month) AS DOUBLE) / g.cohort_size AS revenue_per_customer
FROM grid g LEFT JOIN bought b ON b.cohort_month = g.cohort_month AND b.month = g.month
