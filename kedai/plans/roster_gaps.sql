-- Stores with orders but no live listing, and live listings without orders.
WITH sales AS (
    SELECT 'grab' AS platform, trim(store_id) AS store_id, trim(long_order_id) AS order_id FROM grab_ledger
    UNION ALL SELECT 'shopee', trim(store_id), regexp_replace(trim(transaction_id), '[.]0$', '') FROM shopee_orders
    UNION ALL SELECT 'gofood', trim(merchant_id), trim(id) FROM bookings WHERE NOT starts_with(id, 'FP')
), sold AS (
    SELECT platform, store_id, count(DISTINCT order_id) AS orders FROM sales
    WHERE store_id NOT IN ('', '-') AND order_id <> '' GROUP BY ALL
), labels AS (
    SELECT regexp_replace(lower(aplikasi), '\s', '', 'g') AS label, trim(store_id) AS store_id, lower(trim(status)) AS status FROM roster
), listed AS (
    SELECT CASE WHEN contains(label, 'grab') THEN 'grab' WHEN contains(label, 'shopee') THEN 'shopee'
                WHEN contains(label, 'gofood') THEN 'gofood' END AS platform, store_id, bool_or(coalesce(status = 'live', false)) AS live
    FROM labels WHERE store_id NOT IN ('', '-') GROUP BY ALL
)
SELECT platform, store_id, CASE WHEN live IS NULL THEN 'unlisted' WHEN live THEN 'no sales' ELSE 'not live' END AS finding, coalesce(orders, 0) AS orders
FROM sold FULL JOIN (SELECT * FROM listed WHERE platform IS NOT NULL) USING (platform, store_id)
WHERE live IS NULL OR (live AND orders IS NULL) OR (NOT live AND orders IS NOT NULL)
