-- Grab master rows tagged for the sheet: Flag, Month from the rewritten creation time, blanks for nulls.
WITH landed AS (
    SELECT *, regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS range,
           (transaction_id IS NOT NULL AND trim(transaction_id) <> '' AND lower(trim(transaction_id)) <> 'nan') AS has_id
    FROM grab_ledger WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
), master AS (
    SELECT *, coalesce(strftime(coalesce(try_strptime(updated_on, '%d %b %Y %I:%M %p'), try_strptime(updated_on, '%Y-%m-%d %H:%M:%S')), '%Y-%m-%d at %H:%M'), updated_on) AS updated_text,
           coalesce(strftime(coalesce(try_strptime(created_on, '%d %b %Y %I:%M %p'), try_strptime(created_on, '%Y-%m-%d %H:%M:%S')), '%Y-%m-%d at %H:%M'), created_on) AS created_text
    FROM (SELECT *, row_number() OVER (
            PARTITION BY range, has_id, CASE WHEN has_id THEN transaction_id ELSE long_order_id END
            ORDER BY source_file COLLATE "C", source_row) AS rn FROM landed)
    WHERE rn = 1
)
SELECT 'Final OP' AS flag, coalesce(substr(split_part(created_text, ' ', 1), 1, 7), '') AS month,
       coalesce(merchant_name, '') AS merchant_name, coalesce(store_id, '') AS store_id,
       coalesce(updated_text, '') AS updated_on, coalesce(created_text, '') AS created_on, coalesce(status, '') AS status,
       coalesce(transaction_id, '') AS transaction_id, coalesce(long_order_id, '') AS long_order_id,
       coalesce(net_sales, '') AS net_sales, '' AS move_to_oe_op, source_file, source_row
FROM master
