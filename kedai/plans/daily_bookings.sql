-- Per GoFood store and Jakarta day of 2026-02-01..2026-04-30: completed and total current bookings.
-- Asia/Jakarta is UTC+7 without daylight saving.
WITH cur AS (
    SELECT id, arg_max(merchant_id, event_ms) AS store_id,
           CAST(epoch_ms(arg_max(time, event_ms)) + INTERVAL 7 HOUR AS DATE) AS day,
           arg_max(data, event_ms) AS data
    FROM bookings WHERE NOT starts_with(id, 'FP') GROUP BY id
), stores AS (
    SELECT DISTINCT trim(store_id) AS store_id FROM roster
    WHERE lower(trim(aplikasi)) LIKE '%gofood%' AND store_id IS NOT NULL AND trim(store_id) NOT IN ('', '-')
), grid AS (
    SELECT store_id, CAST(d AS DATE) AS day
    FROM stores, generate_series(DATE '2026-02-01', DATE '2026-04-30', INTERVAL 1 DAY) AS g(d)
)
SELECT g.store_id, g.day, count(c.id) FILTER (WHERE c.data.status = 'COMPLETED') AS completed, count(c.id) AS total
FROM grid g LEFT JOIN cur c ON c.store_id = g.store_id AND c.day = g.day
GROUP BY 1, 2
