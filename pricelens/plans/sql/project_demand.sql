-- Projected demand of every planned SKU when every price rises by 10%.
WITH cs AS (
    SELECT e.sku_a AS sku, sum(e.cross_elasticity * (1.1 - 1)) AS cross_sum
    FROM cross_effect_edges e GROUP BY e.sku_a
),
p AS (
    SELECT b.sku, b.item_category, b.price, b.qty, 1.1 AS multiplier,
           b.qty * (1 + b.own_elasticity * (1.1 - 1) + coalesce(cs.cross_sum, 0)) AS projected_qty
    FROM sku_baseline b LEFT JOIN cs USING (sku)
)
SELECT sku, item_category, price, qty, multiplier, projected_qty, greatest(projected_qty, 0) AS floored_qty,
       price * multiplier * projected_qty AS projected_revenue, projected_qty < 0 AS demand_clamped
FROM p
