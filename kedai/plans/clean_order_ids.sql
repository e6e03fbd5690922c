-- Shopee and wallet order IDs without a trailing '.0'.
SELECT 'shopee_orders' AS source_table, source_file, CAST(NULL AS VARCHAR) AS sheet, source_row,
       regexp_replace(transaction_id, '[.]0$', '') AS order_id
FROM shopee_orders
UNION ALL
SELECT 'wallet_rows', source_file, sheet, source_row, regexp_replace(order_id, '[.]0$', '')
FROM wallet_rows
