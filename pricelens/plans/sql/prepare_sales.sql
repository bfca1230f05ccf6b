-- Cleaned sales table at its grain, built on the typed line table.
WITH prep AS (
    SELECT l.txn_date, l.order_id, l.customer_id,
           coalesce(l.customer_category, 'UNKNOWN') AS customer_category,
           l.sku,
           coalesce(o.canonical_desc, l.sku_desc, 'CONTAINER / STOCKS') AS sku_desc,
           CASE WHEN l.qty IS NULL OR l.qty = 0 OR l.amount IS NULL THEN 0.0
                ELSE round_even(CAST(l.amount AS DOUBLE) / l.qty * 100, 0) / 100 END AS unit_price,
           l.qty, l.amount
    FROM ingest_sales_files l
    LEFT JOIN sku_overrides o ON l.sku = o.inventory_code
),
base AS (
    SELECT CASE WHEN max(sku) >= 9000 THEN (floor(max(sku) / 1000) + 1) * 1000 ELSE 9000 END AS b
    FROM prep
),
codes AS (
    SELECT unit_price, CAST((SELECT b FROM base) + row_number() OVER (ORDER BY unit_price) - 1 AS BIGINT) AS code
    FROM (SELECT DISTINCT unit_price FROM prep WHERE sku IS NULL)
),
coded AS (
    SELECT p.txn_date, p.order_id, p.customer_id, p.customer_category,
           coalesce(p.sku, c.code) AS sku, p.sku_desc, p.unit_price, p.qty, p.amount
    FROM prep p LEFT JOIN codes c ON p.sku IS NULL AND p.unit_price = c.unit_price
)
SELECT txn_date, order_id, customer_id, customer_category, sku, sku_desc, unit_price,
       CAST(coalesce(sum(qty), 0) AS DOUBLE) AS qty,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount,
       CAST(year(txn_date) AS INTEGER) AS year,
       CAST(month(txn_date) AS INTEGER) AS month,
       CAST(day(txn_date) AS INTEGER) AS day,
       CASE customer_category
            WHEN 'SUPERMARKET' THEN 'Retail' WHEN 'RETAIL' THEN 'Retail'
            WHEN 'SCHOOL' THEN 'Institutional'
            WHEN 'F&B' THEN 'Food Service' WHEN 'RESTAURANT' THEN 'Food Service'
            ELSE 'Other' END AS customer_category_broad,
       CASE WHEN contains(lower(sku_desc), 'raw') OR contains(lower(sku_desc), 'fresh')
                 OR contains(lower(sku_desc), 'chix') OR contains(lower(sku_desc), 'chicken') THEN 'Raw'
            WHEN contains(lower(sku_desc), 'rtc') OR contains(lower(sku_desc), 'ready')
                 OR contains(lower(sku_desc), 'cooked') OR contains(lower(sku_desc), 'grilled')
                 OR contains(lower(sku_desc), 'fried') THEN 'RTC'
            ELSE 'Other' END AS item_category
FROM coded
GROUP BY txn_date, order_id, customer_id, customer_category, sku, sku_desc, unit_price
