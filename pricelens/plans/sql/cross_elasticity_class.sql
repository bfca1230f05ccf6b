-- Cross-price elasticity label of every file row; an exact zero is a strong complement.
SELECT line_no, cross_elasticity,
       CASE WHEN cross_elasticity IS NULL THEN 'Unknown'
            WHEN cross_elasticity > 0.5 THEN 'Strong Substitutes (> 0.5)'
            WHEN cross_elasticity > 0 THEN 'Weak Substitutes (0-0.5)'
            WHEN cross_elasticity >= -0.5 AND cross_elasticity < 0 THEN 'Weak Complements (-0.5-0)'
            ELSE 'Strong Complements (< -0.5)' END AS cross_class
FROM elasticity_feed
