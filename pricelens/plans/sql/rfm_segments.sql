-- Recency, frequency, spend, equal-width right-closed scores and rule segment per customer.
WITH m AS (
    SELECT customer_id,
           CAST(date_diff('day', max(txn_date), (SELECT max(txn_date) FROM prepare_sales) + 1) AS INTEGER) AS recency,
           count(DISTINCT order_id) AS frequency,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS monetary,
           coalesce(sum(qty), 0.0) AS total_qty
    FROM prepare_sales
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
s AS (
    SELECT min(CAST(recency AS DOUBLE)) AS r_lo, max(CAST(recency AS DOUBLE)) AS r_hi,
           min(CAST(frequency AS DOUBLE)) AS f_lo, max(CAST(frequency AS DOUBLE)) AS f_hi,
           min(CAST(monetary AS DOUBLE)) AS m_lo, max(CAST(monetary AS DOUBLE)) AS m_hi
    FROM m
),
b AS (
    SELECT m.*,
        CASE WHEN r_hi = r_lo THEN 5 ELSE 1 + len(list_filter(range(1, 10), lambda i: i * ((r_hi - r_lo) / 10) + r_lo < CAST(recency AS DOUBLE))) END AS r_bin,
        CASE WHEN f_hi = f_lo THEN 5 ELSE 1 + len(list_filter(range(1, 10), lambda i: i * ((f_hi - f_lo) / 10) + f_lo < CAST(frequency AS DOUBLE))) END AS f_bin,
        CASE WHEN m_hi = m_lo THEN 5 ELSE 1 + len(list_filter(range(1, 10), lambda i: i * ((m_hi - m_lo) / 10) + m_lo < CAST(monetary AS DOUBLE))) END AS m_bin
    FROM m, s
),
sc AS (
    SELECT customer_id, recency, frequency, monetary, total_qty,
           CAST(11 - r_bin AS INTEGER) AS r_score, CAST(f_bin AS INTEGER) AS f_score, CAST(m_bin AS INTEGER) AS m_score
    FROM b
)
SELECT *, CAST(r_score + f_score + m_score AS INTEGER) AS rfm_score_sum,
    CASE WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost Customers'
         WHEN r_score <= 2 AND f_score <= 4 THEN 'Hibernating'
         WHEN r_score >= 4 AND f_score <= 2 AND m_score <= 3 THEN 'New Customers'
         WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 8 THEN 'Champions'
         WHEN r_score + f_score + m_score >= 24 THEN 'Champions'
         WHEN r_score + f_score + m_score >= 18 THEN 'Loyal Customers'
         WHEN r_score + f_score + m_score >= 12 THEN 'Potential Loyalists'
         WHEN r_score + f_score + m_score >= 9 THEN 'At Risk Customers'
         WHEN r_score + f_score + m_score >= 6 THEN 'Hibernating'
         ELSE 'Lost Customers' END AS rfm_segment
FROM sc
