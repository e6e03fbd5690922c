-- Per account, its own observed months numbered 1..n.
WITH monthly AS (
WITH kept AS (
    SELECT regexp_replace(regexp_replace(source_file, '^.*/', ''), '[.]csv$', '') AS account, coalesce(try_strptime(updated_on, '%d %b %Y %I:%M %p'), try_strptime(updated_on, '%Y-%m-%d %H:%M:%S')) AS t,
           coalesce(try_cast(trim(net_sales) AS DECIMAL(18, 2)), 0) AS s
    FROM grab_ledger
    WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
      AND coalesce(regexp_full_match(trim(long_order_id), '[A-Za-z0-9-]+'), false)
      AND coalesce(lower(trim(category)) IN ('payment', 'adjustment'), false)
      AND coalesce(lower(trim(status)) <> 'cancelled', true)
)
SELECT account, CAST(date_trunc('month', t) AS DATE) AS month_start, count(*) AS orders,
       CAST(sum(s) AS DECIMAL(18, 2)) AS sales
FROM kept
WHERE t >= TIMESTAMP '2026-02-01 00:00:00' AND t < TIMESTAMP '2026-05-01 00:00:00'
GROUP BY 1, 2
)
SELECT account, CAST(row_number() OVER (PARTITION BY account ORDER BY month_start) AS INTEGER) AS month_no, month_start, orders, sales FROM monthly
