-- Mean recency, frequency and spend per segment, min-max scaled across segments.
WITH m AS (
    SELECT rfm_segment, avg(CAST(recency AS DOUBLE)) AS mean_recency, avg(CAST(frequency AS DOUBLE)) AS mean_frequency,
           avg(CAST(monetary AS DOUBLE)) AS mean_monetary
    FROM rfm_segments GROUP BY rfm_segment
)
SELECT rfm_segment, mean_recency, mean_frequency, mean_monetary,
       CASE WHEN max(mean_recency) OVER () = min(mean_recency) OVER () THEN NULL
            ELSE (mean_recency - min(mean_recency) OVER ()) / (max(mean_recency) OVER () - min(mean_recency) OVER ()) END AS recency_scaled,
       CASE WHEN max(mean_frequency) OVER () = min(mean_frequency) OVER () THEN NULL
            ELSE (mean_frequency - min(mean_frequency) OVER ()) / (max(mean_frequency) OVER () - min(mean_frequency) OVER ()) END AS frequency_scaled,
       CASE WHEN max(mean_monetary) OVER () = min(mean_monetary) OVER () THEN NULL
            ELSE (mean_monetary - min(mean_monetary) OVER ()) / (max(mean_monetary) OVER () - min(mean_monetary) OVER ()) END AS monetary_scaled
FROM m
