-- Customers per rule-based segment.
SELECT rfm_segment, count(*) AS customers FROM rfm_segments GROUP BY rfm_segment
