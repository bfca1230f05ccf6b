-- Own-price elasticity label of every file row.
SELECT line_no, own_elasticity_a,
       CASE WHEN own_elasticity_a IS NULL THEN 'Unknown'
            WHEN own_elasticity_a > -0.5 THEN 'Inelastic (< 0.5)'
            WHEN own_elasticity_a >= -1 THEN 'Unit Elastic (0.5-1)'
            ELSE 'Elastic (> 1)' END AS own_class
FROM elasticity_feed
