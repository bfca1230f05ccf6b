-- (x - median) / IQR per customer feature with interpolated quartiles; a zero IQR divides by 1.
WITH q AS (
    SELECT quantile_cont(CAST(recency AS DOUBLE), [0.25, 0.5, 0.75]) AS r,
           quantile_cont(CAST(frequency AS DOUBLE), [0.25, 0.5, 0.75]) AS f,
           quantile_cont(CAST(monetary AS DOUBLE), [0.25, 0.5, 0.75]) AS m,
           quantile_cont(total_qty, [0.25, 0.5, 0.75]) AS t
    FROM rfm_segments
)
SELECT customer_id,
       CASE WHEN r[3] = r[1] THEN recency - r[2] ELSE (recency - r[2]) / (r[3] - r[1]) END AS recency_scaled,
       CASE WHEN f[3] = f[1] THEN frequency - f[2] ELSE (frequency - f[2]) / (f[3] - f[1]) END AS frequency_scaled,
       CASE WHEN m[3] = m[1] THEN CAST(monetary AS DOUBLE) - m[2] ELSE (CAST(monetary AS DOUBLE) - m[2]) / (m[3] - m[1]) END AS monetary_scaled,
       CASE WHEN t[3] = t[1] THEN total_qty - t[2] ELSE (total_qty - t[2]) / (t[3] - t[1]) END AS total_qty_scaled
FROM rfm_segments, q
