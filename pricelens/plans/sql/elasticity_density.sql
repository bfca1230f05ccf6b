-- Gaussian kernel density of own elasticities on a 200-point grid, overall and per item category.
WITH v AS (
    SELECT 'ALL' AS grp, own_elasticity_a AS x FROM elasticity_feed WHERE sku_b IS NULL AND own_elasticity_a IS NOT NULL
    UNION ALL SELECT item_category, own_elasticity_a FROM elasticity_feed
    WHERE sku_b IS NULL AND own_elasticity_a IS NOT NULL AND item_category IS NOT NULL
),
s AS (
    SELECT grp, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
    FROM v GROUP BY grp HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
g AS (
    SELECT s.grp, s.n, s.h, CAST(i AS INTEGER) AS point_index,
           (s.lo - 3 * s.h) + ((s.hi + 3 * s.h) - (s.lo - 3 * s.h)) * i / 199.0 AS x
    FROM s CROSS JOIN range(0, 200) t(i)
)
SELECT g.grp, g.point_index, g.x, sum(exp(-pow((g.x - v.x) / g.h, 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v USING (grp)
GROUP BY g.grp, g.point_index, g.x, g.n, g.h
