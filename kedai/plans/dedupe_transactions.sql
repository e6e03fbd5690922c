-- First ledger row per usable transaction ID, else per long order ID (nulls together).
WITH keyed AS (
    SELECT source_file, source_row, transaction_id, long_order_id,
           (transaction_id IS NOT NULL AND trim(transaction_id) <> '' AND lower(trim(transaction_id)) <> 'nan') AS has_id
    FROM grab_ledger
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY has_id, CASE WHEN has_id THEN transaction_id ELSE long_order_id END
        ORDER BY source_file COLLATE "C", source_row) AS rn
    FROM keyed
)
SELECT source_file, source_row, transaction_id, long_order_id FROM ranked WHERE rn = 1
