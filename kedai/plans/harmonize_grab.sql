-- Ledger and insights rows in one Grab row shape.
SELECT 'ledger' AS format, source_file, source_row, regexp_replace(regexp_replace(source_file, '^.*/', ''), '[.]csv$', '') AS merchant, coalesce(try_strptime(updated_on, '%d %b %Y %I:%M %p'), try_strptime(updated_on, '%Y-%m-%d %H:%M:%S')) AS time, category, status,
       long_order_id, coalesce(try_cast(trim(replace(replace(net_sales, '.', ''), ',', '')) AS BIGINT), 0) AS sales,
       CAST(1 AS BIGINT) AS weight
FROM grab_ledger WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
UNION ALL
SELECT 'insights', source_file, source_row, merchant, try_strptime(date, '%d/%m/%Y'), grab_service, NULL, NULL,
       coalesce(try_cast(trim(replace(replace(net_sales_rp, '.', ''), ',', '')) AS BIGINT), 0),
       coalesce(try_cast(trim(replace(replace(number_of_transactions, '.', ''), ',', '')) AS BIGINT), 0)
FROM grab_insights
