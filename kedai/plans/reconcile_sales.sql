-- Per account and month of creation: net sales of all rows, payments and the rest.
WITH landed AS (
    SELECT regexp_replace(regexp_replace(source_file, '^.*/', ''), '[.]csv$', '') AS account,
           CAST(date_trunc('month', coalesce(try_strptime(created_on, '%d %b %Y %I:%M %p'),
                                             try_strptime(created_on, '%Y-%m-%d %H:%M:%S'))) AS DATE) AS month_start,
           coalesce(try_cast(trim(net_sales) AS DECIMAL(18, 2)), 0) AS s, category
    FROM grab_ledger
    WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
)
SELECT account, month_start,
       CAST(sum(s) AS DECIMAL(18, 2)) AS all_sales,
       CAST(sum(CASE WHEN category = 'Payment' THEN s ELSE 0 END) AS DECIMAL(18, 2)) AS payment_sales,
       CAST(sum(s) - sum(CASE WHEN category = 'Payment' THEN s ELSE 0 END) AS DECIMAL(18, 2)) AS other_sales
FROM landed WHERE month_start IS NOT NULL
GROUP BY 1, 2
