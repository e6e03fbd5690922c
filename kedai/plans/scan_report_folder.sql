-- Landed ledger rows with names taken from their file.
SELECT source_file, source_row, regexp_replace(regexp_replace(source_file, '^.*/', ''), '[.]csv$', '') AS merchant, regexp_replace(source_file, '^.*/', '') AS merchant_filter_name
FROM grab_ledger WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
