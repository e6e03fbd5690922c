-- Per account for 2026-03 by creation: adjustment rows, payment and payment+adjustment orders and sales.
WITH landed AS (
    SELECT regexp_replace(regexp_replace(source_file, '^.*/', ''), '[.]csv$', '') AS account,
           coalesce(try_strptime(created_on, '%d %b %Y %I:%M %p'),
                    try_strptime(created_on, '%Y-%m-%d %H:%M:%S')) AS t,
           coalesce(try_cast(trim(net_sales) AS DECIMAL(18, 2)), 0) AS s, category, long_order_id
    FROM grab_ledger
    WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
)
SELECT account,
       count(*) FILTER (WHERE category = 'Adjustment') AS adjustment_rows,
       count(DISTINCT long_order_id) FILTER (WHERE category = 'Payment') AS payment_orders,
       CAST(coalesce(sum(s) FILTER (WHERE category = 'Payment'), 0) AS DECIMAL(18, 2)) AS payment_sales,
       count(DISTINCT long_order_id) FILTER (WHERE category IN ('Payment', 'Adjustment')) AS both_orders,
       CAST(coalesce(sum(s) FILTER (WHERE category IN ('Payment', 'Adjustment')), 0) AS DECIMAL(18, 2)) AS both_sales
FROM landed
WHERE strftime(t, '%Y-%m') = '2026-03'
GROUP BY 1
