-- Customer counts by R score (rows) and F score (columns); empty cells are null.
SELECT r_score,
       CAST(NULLIF(count(*) FILTER (WHERE f_score = 1), 0) AS BIGINT) AS f_1,
       CAST(NULLIF(count(*) FILTER (WHERE f_score = 2), 0) AS BIGINT) AS f_2,
       CAST(NULLIF(count(*) FILTER (WHERE f_score = 3), 0) AS BIGINT) AS f_3,
       CAST(NULLIF(count(*) FILTER (WHERE f_score = 4), 0) AS BIGINT) AS f_4,
       CAST(NULLIF(count(*) FILTER (WHERE f_score = 5), 0) AS BIGINT) AS f_5,
       CAST(NULLIF(count(*) FILTER (WHERE f_score = 6), 0) AS BIGINT) AS f_6,
       CAST(NULLIF(count(*) FILTER (WHERE f_score = 7), 0) AS BIGINT) AS f_7,
       CAST(NULLIF(count(*) FILTER (WHERE f_score = 8), 0) AS BIGINT) AS f_8,
       CAST(NULLIF(count(*) FILTER (WHERE f_score = 9), 0) AS BIGINT) AS f_9,
       CAST(NULLIF(count(*) FILTER (WHERE f_score = 10), 0) AS BIGINT) AS f_10
FROM rfm_segments GROUP BY r_score
