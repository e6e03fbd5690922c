-- Shopee master revenue as rupiah text, and the compact text read back.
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
CREATE OR REPLACE MACRO grouped(v) AS replace(format('{:,}', CAST(v AS BIGINT)), ',', '.');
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
), rev AS (
    SELECT source_file, source_row, clean_money(transaction_amount) - clean_money(transaction_amount) * 0.25 AS revenue
    FROM master
), styled AS (
    SELECT source_file, source_row, revenue,
           'Rp' || grouped(coalesce(round_even(revenue, 0), 0)) AS compact
    FROM rev
)
SELECT source_file, source_row, compact,
       CASE WHEN revenue IS NOT NULL THEN 'Rp ' || grouped(trunc(revenue)) END AS spaced_trunc,
       CASE WHEN revenue IS NOT NULL THEN 'Rp ' || grouped(round(revenue, 0)) END AS spaced_half_up,
       coalesce(TRY_CAST(regexp_replace(replace(compact, 'Rp', ''), '[ .]', '', 'g') AS BIGINT), 0) AS parsed
FROM styled
