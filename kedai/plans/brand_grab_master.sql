-- Landed ledger rows whose order ID has a separator; cancelled rows stay.
SELECT regexp_replace(regexp_replace(source_file, '^.*/', ''), '[.]csv$', '') AS portal_filter_name, source_file, source_row, store_id, long_order_id, status, net_sales
FROM grab_ledger
WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed') AND coalesce(regexp_matches(trim(long_order_id), '[^A-Za-z0-9]'), false)
