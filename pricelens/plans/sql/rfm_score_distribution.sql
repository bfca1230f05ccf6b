-- Customers per (score name, score).
SELECT 'r_score' AS score_name, r_score AS score, count(*) AS customers FROM rfm_segments GROUP BY r_score
UNION ALL SELECT 'f_score', f_score, count(*) FROM rfm_segments GROUP BY f_score
UNION ALL SELECT 'm_score', m_score, count(*) FROM rfm_segments GROUP BY m_score
