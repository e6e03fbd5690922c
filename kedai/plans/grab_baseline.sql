-- Per Grab merchant and observed month of 2026-02..2026-04: sales, orders and averages.
WITH ledger AS (
    SELECT regexp_replace(regexp_replace(source_file, '^.*/', ''), '[.]csv$', '') AS merchant,
           coalesce(try_strptime(updated_on, '%d %b %Y %I:%M %p'),
                    try_strptime(updated_on, '%Y-%m-%d %H:%M:%S')) AS t,
           coalesce(try_cast(trim(replace(replace(net_sales, '.', ''), ',', '')) AS BIGINT), 0) AS sales,
           1 AS weight
    FROM grab_ledger
    WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
      AND coalesce(regexp_matches(trim(long_order_id), '[^A-Za-z0-9]'), false)
      AND coalesce(lower(trim(status)) <> 'cancelled', true)
), insights AS (
    SELECT merchant,
           try_strptime(date, '%d/%m/%Y') AS t,
           coalesce(try_cast(trim(replace(replace(net_sales_rp, '.', ''), ',', '')) AS BIGINT), 0) AS sales,
           coalesce(try_cast(trim(replace(replace(number_of_transactions, '.', ''), ',', '')) AS BIGINT), 0) AS weight
    FROM grab_insights
    WHERE lower(grab_service) LIKE '%grabfood%'
), kept AS (
    SELECT * FROM ledger UNION ALL SELECT * FROM insights
), monthly AS (
    SELECT merchant, CAST(date_trunc('month', t) AS DATE) AS month_start,
           sum(sales) AS sales, sum(weight) AS orders
    FROM kept
    WHERE t >= TIMESTAMP '2026-02-01 00:00:00' AND t < TIMESTAMP '2026-05-01 00:00:00'
    GROUP BY 1, 2
), months AS (
    SELECT month_start, row_number() OVER (ORDER BY month_start) AS month_no, count(*) OVER () AS n
    FROM (SELECT DISTINCT month_start FROM monthly)
), merchants AS (
    SELECT merchant, sum(sales) AS tot_sales, sum(orders) AS tot_orders FROM monthly GROUP BY 1
)
SELECT m.merchant, 'GrabFood' AS aplikasi, CAST(mo.month_no AS INTEGER) AS month_no, mo.month_start,
       CAST(coalesce(x.sales, 0) AS BIGINT) AS sales, CAST(coalesce(x.orders, 0) AS BIGINT) AS orders,
       CAST(m.tot_sales AS DOUBLE) / mo.n AS avg_sales,
       CAST(round_even(CAST(m.tot_orders AS DECIMAL(38, 6)) / mo.n, 0) AS BIGINT) AS avg_orders
FROM merchants m
CROSS JOIN months mo
LEFT JOIN monthly x ON x.merchant IS NOT DISTINCT FROM m.merchant AND x.month_start = mo.month_start
