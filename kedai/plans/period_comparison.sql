-- Per GoFood store: accepted, total and merchant-cancelled bookings in 2026-02-01..2026-04-30 and the ten days before.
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
), flagged AS (
    SELECT store_id, day BETWEEN DATE '2026-02-01' AND DATE '2026-04-30' AS now,
           day BETWEEN DATE '2026-01-22' AND DATE '2026-01-31' AS prev,
           data.restaurant_accepted_timestamp IS NOT NULL AS acc,
           coalesce(data.cancel_reason_code IN ('MERCHANT_ACCEPTANCE_TIMEOUT', 'HIGH_DEMAND', 'MERCHANT_HIGH_DEMAND', 'CCU_PORTAL_MERCHANT_UNCONTACTABLE', 'DCU_PORTAL_MERCHANT_UNCONTACTABLE', 'PORTAL_MERCHANT_UNCONTACTABLE', 'MERCHANT_OTHERS', 'CCU_PORTAL_MERCHANT_OUT_OF_STOCK', 'CUSTOMER_OUT_OF_STOCK', 'DCU_PORTAL_MERCHANT_OUT_OF_STOCK', 'DRIVER_OUT_OF_STOCK', 'ITEMS_OUT_OF_STOCK', 'MCU_PORTAL_MERCHANT_OUT_OF_STOCK', 'MERCHANT_ITEMS_OUT_OF_STOCK', 'PORTAL_MERCHANT_OUT_OF_STOCK', 'CCU_PORTAL_MERCHANT_CLOSED', 'CUSTOMER_STORE_IS_CLOSED', 'DCU_PORTAL_MERCHANT_CLOSED', 'DRIVER_RESTAURANT_MART_CLOSED', 'MCU_PORTAL_MERCHANT_CLOSED', 'MERCHANT_RESTAURANT_CLOSED', 'PORTAL_MERCHANT_CLOSED', 'RESTAURANT_CLOSED', 'CCU_PORTAL_MERCHANT_WRONG_PRICE', 'DCU_PORTAL_MERCHANT_WRONG_PRICE', 'MCU_PORTAL_MERCHANT_WRONG_PRICE', 'PORTAL_MERCHANT_WRONG_PRICE'), false) AS canc
    FROM cur
)
SELECT s.store_id,
       count(*) FILTER (WHERE now AND acc) AS accepted, count(*) FILTER (WHERE now) AS total,
       count(*) FILTER (WHERE now AND canc) AS cancelled, count(*) FILTER (WHERE prev AND acc) AS prev_accepted,
       count(*) FILTER (WHERE prev) AS prev_total, count(*) FILTER (WHERE prev AND canc) AS prev_cancelled
FROM stores s LEFT JOIN flagged f USING (store_id)
GROUP BY 1
