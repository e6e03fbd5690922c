-- Per report range of the Grab master: rows before and after dedupe, merchants and rows removed.
WITH landed AS (
    SELECT *, regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS range,
           regexp_replace(regexp_replace(source_file, '^.*/', ''), '[.]csv$', '') AS merchant,
           (transaction_id IS NOT NULL AND trim(transaction_id) <> '' AND lower(trim(transaction_id)) <> 'nan') AS has_id
    FROM grab_ledger WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY range, has_id, CASE WHEN has_id THEN transaction_id ELSE long_order_id END
        ORDER BY source_file COLLATE "C", source_row) AS rn
    FROM landed
)
SELECT range, count(*) AS rows_before, count(*) FILTER (WHERE rn = 1) AS rows_after,
       count(DISTINCT merchant) FILTER (WHERE rn = 1) AS merchants,
       count(*) - count(*) FILTER (WHERE rn = 1) AS removed
FROM ranked GROUP BY 1
