-- Rows kept by each order-validity profile.
WITH g AS (
    SELECT source_file, source_row,
           coalesce(regexp_full_match(trim(long_order_id), '[A-Za-z0-9-]+'), false) AS plain,
           coalesce(regexp_matches(trim(long_order_id), '[^A-Za-z0-9]'), false) AS sep,
           coalesce(lower(trim(category)) IN ('payment', 'adjustment'), false) AS pay_adj,
           coalesce(lower(trim(status)) <> 'cancelled', true) AS not_cancelled
    FROM grab_ledger
)
SELECT 'grab_strict' AS profile, source_file, CAST(NULL AS VARCHAR) AS sheet, source_row FROM g WHERE plain AND pay_adj AND not_cancelled
UNION ALL SELECT 'grab_created', source_file, NULL, source_row FROM g WHERE plain AND pay_adj AND not_cancelled
UNION ALL SELECT 'grab_range', source_file, NULL, source_row FROM g WHERE plain AND not_cancelled
UNION ALL SELECT 'unfiltered', source_file, NULL, source_row FROM g
UNION ALL SELECT 'grab_baseline', source_file, NULL, source_row FROM g WHERE sep AND not_cancelled
UNION ALL SELECT 'brand_grab', source_file, NULL, source_row FROM g WHERE sep
UNION ALL SELECT 'shopee_baseline', source_file, NULL, source_row FROM shopee_orders
    WHERE coalesce(regexp_full_match(trim(transaction_id), '[A-Za-z0-9-]+'), false)
      AND coalesce(NOT (lower(status) LIKE '%batal%' OR lower(status) LIKE '%cancel%'), true)
UNION ALL SELECT 'wallet', source_file, sheet, source_row FROM wallet_rows
    WHERE sheet = 'Order_Payment_Details' AND coalesce(regexp_full_match(trim(order_id), '[A-Za-z0-9-]+'), false)
