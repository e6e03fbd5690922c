-- Landed ledger rows whose long order ID repeats within their account.
WITH landed AS (
    SELECT regexp_replace(regexp_replace(source_file, '^.*/', ''), '[.]csv$', '') AS account,
           source_file, source_row, long_order_id
    FROM grab_ledger
    WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY account, long_order_id) AS c FROM landed
), dup_ids AS (
    SELECT account, count(DISTINCT long_order_id) AS dup_ids FROM counted
    WHERE c > 1 AND long_order_id IS NOT NULL GROUP BY 1
)
SELECT c.account, c.source_file, c.source_row, c.long_order_id, coalesce(d.dup_ids, 0) AS dup_ids
FROM counted c LEFT JOIN dup_ids d USING (account)
WHERE c.c > 1
