-- Per Shopee merchant and observed month of 2026-02..2026-04: sales, orders and averages.
CREATE OR REPLACE MACRO money_text(x) AS regexp_replace(x, '[^0-9.,-]', '', 'g');
CREATE OR REPLACE MACRO last_pos(s, ch) AS CASE WHEN strpos(s, ch) > 0 THEN length(s) - strpos(reverse(s), ch) + 1 ELSE 0 END;
CREATE OR REPLACE MACRO money_number(s) AS
    CASE WHEN contains(s, '.') AND contains(s, ',') THEN
             CASE WHEN last_pos(s, '.') > last_pos(s, ',') THEN replace(split_part(s, '.', 1), ',', '')
                  ELSE replace(split_part(s, ',', 1), '.', '') END
         WHEN contains(s, '.') OR contains(s, ',') THEN
             CASE WHEN length(s) - last_pos(s, CASE WHEN contains(s, '.') THEN '.' ELSE ',' END) = 3
                  THEN replace(replace(s, '.', ''), ',', '')
                  ELSE replace(s, ',', '.') END
         ELSE s END;
CREATE OR REPLACE MACRO clean_money(x) AS
    CASE WHEN money_text(x) IS NULL OR money_text(x) IN ('', '-') THEN 0
         ELSE coalesce(TRY_CAST(trunc(TRY_CAST(money_number(money_text(x)) AS DECIMAL(38, 6))) AS BIGINT), 0) END;
CREATE OR REPLACE MACRO english_months(x) AS regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(x, 'September', 'Sep', 'gi'), 'Februari', 'Feb', 'gi'), 'November', 'Nov', 'gi'), 'Desember', 'Dec', 'gi'), 'Januari', 'Jan', 'gi'), 'Agustus', 'Aug', 'gi'), 'Oktober', 'Oct', 'gi'), 'Maret', 'Mar', 'gi'), 'April', 'Apr', 'gi'), 'Juni', 'Jun', 'gi'), 'Juli', 'Jul', 'gi'), 'Sept', 'Sep', 'gi'), 'Mei', 'May', 'gi'), 'Jan', 'Jan', 'gi'), 'Feb', 'Feb', 'gi'), 'Mar', 'Mar', 'gi'), 'Apr', 'Apr', 'gi'), 'Jun', 'Jun', 'gi'), 'Jul', 'Jul', 'gi'), 'Ags', 'Aug', 'gi'), 'Agu', 'Aug', 'gi'), 'Agt', 'Aug', 'gi'), 'Sep', 'Sep', 'gi'), 'Okt', 'Oct', 'gi'), 'Nov', 'Nov', 'gi'), 'Des', 'Dec', 'gi');
CREATE OR REPLACE MACRO indonesian_time(x) AS coalesce(
    try_strptime(english_months(x), '%d %b %Y %H:%M'), try_strptime(english_months(x), '%d/%m/%Y %H:%M'),
    try_strptime(english_months(x), '%d-%m-%Y %H:%M'), try_strptime(english_months(x), '%Y-%m-%d %H:%M:%S'));
WITH usable AS (
    SELECT source_file FROM shopee_orders
    WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
    GROUP BY 1 HAVING bool_or(transaction_amount IS NOT NULL) AND bool_or(food_original_price IS NOT NULL)
), merchants AS (
    SELECT merchant_name, min(source_row) AS source_row,
           replace(trim(merchant_name), ' ', '_') || '_' AS prefix
    FROM roster
    WHERE aplikasi = 'ShopeeFood' AND status = 'Live' AND merchant_name IS NOT NULL AND merchant_name <> '-'
    GROUP BY merchant_name
), owners AS (
    SELECT f.source_file, arg_min(m.merchant_name, m.source_row) AS merchant_name
    FROM (SELECT DISTINCT source_file FROM shopee_orders) f
    JOIN merchants m ON starts_with(f.source_file, m.prefix)
    GROUP BY f.source_file
), master AS (
    SELECT o.*, w.merchant_name FROM shopee_orders o
    JOIN owners w USING (source_file) JOIN usable u USING (source_file)
), kept AS (
    SELECT merchant_name AS merchant, indonesian_time(complete_time) AS t,
           clean_money(food_original_price) - clean_money(item_discounts) - clean_money(flash_sale_discount) AS sales
    FROM master
    WHERE coalesce(regexp_full_match(regexp_replace(trim(transaction_id), '[.]0$', ''), '[A-Za-z0-9-]+'), false)
      AND coalesce(NOT (lower(status) LIKE '%batal%' OR lower(status) LIKE '%cancel%'), true)
), monthly AS (
    SELECT merchant, CAST(date_trunc('month', t) AS DATE) AS month_start, sum(sales) AS sales, count(*) AS orders
    FROM kept
    WHERE t >= TIMESTAMP '2026-02-01 00:00:00' AND t < TIMESTAMP '2026-05-01 00:00:00'
    GROUP BY 1, 2
), months AS (
    SELECT month_start, row_number() OVER (ORDER BY month_start) AS month_no, count(*) OVER () AS n
    FROM (SELECT DISTINCT month_start FROM monthly)
), merchants_tot AS (
    SELECT merchant, sum(sales) AS tot_sales, sum(orders) AS tot_orders FROM monthly GROUP BY 1
)
SELECT m.merchant, 'ShopeeFood' AS aplikasi, CAST(mo.month_no AS INTEGER) AS month_no, mo.month_start,
       CAST(coalesce(x.sales, 0) AS BIGINT) AS sales, CAST(coalesce(x.orders, 0) AS BIGINT) AS orders,
       CAST(m.tot_sales AS DOUBLE) / mo.n AS avg_sales,
       CAST(round_even(CAST(m.tot_orders AS DECIMAL(38, 6)) / mo.n, 0) AS BIGINT) AS avg_orders
FROM merchants_tot m CROSS JOIN months mo
LEFT JOIN monthly x ON x.merchant IS NOT DISTINCT FROM m.merchant AND x.month_start = mo.month_start
