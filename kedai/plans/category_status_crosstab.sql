-- Category-by-status counts of landed ledger rows, zero-filled.
WITH landed AS (
    SELECT category, status FROM grab_ledger
    WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
      AND category IS NOT NULL AND status IS NOT NULL
)
SELECT c.category, s.status, count(l.category) AS n
FROM (SELECT DISTINCT category FROM landed) c
CROSS JOIN (SELECT DISTINCT status FROM landed) s
LEFT JOIN landed l ON l.category = c.category AND l.status = s.status
GROUP BY 1, 2
