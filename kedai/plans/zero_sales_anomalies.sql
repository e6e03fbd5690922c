-- Per account, Completed or Transferred rows with missing or zero net sales.
SELECT regexp_replace(regexp_replace(source_file, '^.*/', ''), '[.]csv$', '') AS account,
       count(*) FILTER (WHERE status IN ('Completed', 'Transferred')
           AND (net_sales IS NULL OR trim(net_sales) = '' OR try_cast(trim(net_sales) AS DOUBLE) = 0)) AS anomalies
FROM grab_ledger
WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
GROUP BY 1
