-- Audit of a deterministic stand-in plan against every scenario's bounds and band.
WITH m AS (
    SELECT s.scenario_id, b.item_category, s.lower_change, s.upper_change, s.band,
           1 + s.lower_change + (s.upper_change - s.lower_change) * ((b.sku % 101) / 100.0) AS m
    FROM sku_baseline b, price_scenarios s
)
SELECT scenario_id, item_category, count(*) AS n_skus, min(m) AS min_m, max(m) AS max_m, max(m) - min(m) AS spread,
       bool_and(m >= 1 + lower_change - 1e-9 AND m <= 1 + upper_change + 1e-9) AND any_value(lower_change <= upper_change) AS within_bounds,
       max(m) - min(m) <= any_value(band) + 1e-9 AS within_band,
       any_value(lower_change <= upper_change) AS scenario_valid
FROM m GROUP BY scenario_id, item_category
