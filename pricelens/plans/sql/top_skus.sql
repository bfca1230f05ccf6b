-- Top 15 SKUs (with description) by revenue per customer and item category,
-- for the SUPERMARKET and RETAIL categories.
SELECT * FROM (
    SELECT customer_category, item_category, sku, sku_desc,
           CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
           CAST(row_number() OVER (PARTITION BY customer_category, item_category
                                   ORDER BY sum(amount) DESC, sku ASC, sku_desc ASC) AS INTEGER) AS rank
    FROM prepare_sales
    WHERE customer_category IN ('SUPERMARKET', 'RETAIL')
    GROUP BY customer_category, item_category, sku, sku_desc
)
WHERE rank <= 15
