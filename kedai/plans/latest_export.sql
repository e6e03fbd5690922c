-- Per account, the most recently landed export file and its row count.
WITH files AS (
    SELECT regexp_replace(regexp_replace(source_file, '^.*/', ''), '[.]csv$', '') AS account, source_file, max(landed_at) AS landed_at, count(*) AS rows
    FROM grab_ledger WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed') GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY account ORDER BY landed_at DESC, source_file COLLATE "C" DESC) AS rn
    FROM files
)
SELECT account, source_file, landed_at, rows FROM ranked WHERE rn = 1
