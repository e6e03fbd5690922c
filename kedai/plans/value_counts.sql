-- Frequencies of category and status values of landed ledger rows.
WITH landed AS (
    SELECT * FROM grab_ledger
    WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
)
SELECT 'category' AS column_name, category AS value, count(*) AS n FROM landed WHERE category IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'status', status, count(*) FROM landed WHERE status IS NOT NULL GROUP BY 2
