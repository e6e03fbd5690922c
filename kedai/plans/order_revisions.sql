-- Transactions whose first and last landed versions differ in status or total.
WITH versions AS (
    SELECT transaction_id, landed_at, source_file, lower(trim(status)) AS status, TRY_CAST(trim(total) AS DECIMAL(15, 2)) AS total,
           row_number() OVER (PARTITION BY transaction_id, source_file ORDER BY source_row) AS row_in_file
    FROM grab_ledger
    WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
      AND transaction_id IS NOT NULL AND trim(transaction_id) <> '' AND lower(trim(transaction_id)) <> 'nan'
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at, source_file COLLATE "C") AS n,
              count(*) OVER (PARTITION BY transaction_id) AS versions
    FROM versions WHERE row_in_file = 1
)
SELECT a.transaction_id, a.versions, a.status AS first_status, b.status AS last_status,
       a.total AS first_total, b.total AS last_total, CAST(b.total - a.total AS DECIMAL(15, 2)) AS change
FROM ordered a JOIN ordered b ON a.transaction_id = b.transaction_id AND a.n = 1 AND b.n = b.versions
WHERE a.status IS DISTINCT FROM b.status OR a.total IS DISTINCT FROM b.total
