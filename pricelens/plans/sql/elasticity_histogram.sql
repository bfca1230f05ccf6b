-- Twenty left-closed equal-width bins of own and of cross elasticities; empty bins count 0.
WITH v AS (
    SELECT 'own' AS measure, own_elasticity_a AS x FROM elasticity_feed WHERE sku_b IS NULL AND own_elasticity_a IS NOT NULL
    UNION ALL SELECT 'cross', cross_elasticity FROM elasticity_feed WHERE sku_b IS NOT NULL AND cross_elasticity IS NOT NULL
),
s AS (SELECT measure, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS width FROM v GROUP BY measure),
b AS (
    SELECT v.measure, CASE WHEN s.width = 0 THEN 1 ELSE least(CAST(floor((v.x - s.lo) / s.width) AS INTEGER) + 1, 20) END AS bin
    FROM v JOIN s USING (measure)
),
c AS (SELECT measure, bin, count(*) AS n FROM b GROUP BY measure, bin)
SELECT s.measure, CAST(g.bin AS INTEGER) AS bin, s.lo + (g.bin - 1) * s.width AS bin_lo, s.lo + g.bin * s.width AS bin_hi,
       coalesce(c.n, 0) AS count
FROM s CROSS JOIN range(1, 21) g(bin) LEFT JOIN c ON c.measure = s.measure AND c.bin = g.bin
