-- Distinct trimmed order IDs of the Grab and Shopee masters, an ID on both platforms kept once as Grab.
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

WITH landed AS (
    SELECT *, regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS range,
           (transaction_id IS NOT NULL AND trim(transaction_id) <> '' AND lower(trim(transaction_id)) <> 'nan') AS has_id
    FROM grab_ledger WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed')
), master AS (
    SELECT *, coalesce(strftime(coalesce(try_strptime(updated_on, '%d %b %Y %I:%M %p'), try_strptime(updated_on, '%Y-%m-%d %H:%M:%S')), '%Y-%m-%d at %H:%M'), updated_on) AS updated_text
    FROM (SELECT *, row_number() OVER (
            PARTITION BY range, has_id, CASE WHEN has_id THEN transaction_id ELSE long_order_id END
            ORDER BY source_file COLLATE "C", source_row) AS rn FROM landed)
    WHERE rn = 1
), usable AS (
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
), master_s AS (
    SELECT o.*, w.merchant_name FROM shopee_orders o
    JOIN owners w USING (source_file) JOIN usable u USING (source_file)
), ids AS (
    SELECT trim(long_order_id) AS order_id, 0 AS rank, 'grab' AS platform FROM master
    UNION ALL
    SELECT trim(regexp_replace(transaction_id, '[.]0$', '')), 1, 'shopee' FROM master_s
)
SELECT order_id, arg_min(platform, rank) AS platform FROM ids
WHERE order_id IS NOT NULL AND order_id <> ''
GROUP BY order_id
