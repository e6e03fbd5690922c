-- Staged orders of both platforms with merchant attributes by store ID and UNKNOWN defaults.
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
WITH gl AS (
    SELECT trim(long_order_id) AS k, * FROM grab_ledger
    WHERE NOT regexp_matches(regexp_replace(source_file, '^.*/', ''), 'MASTER|0Master|CUSTOM_|Merged_|_Analyzed') AND trim(long_order_id) IS NOT NULL AND trim(long_order_id) <> ''
), gr AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY landed_at, source_file COLLATE "C", source_row) AS rn_first,
              row_number() OVER (PARTITION BY k ORDER BY landed_at DESC, source_file COLLATE "C" DESC, source_row) AS rn_last
    FROM gl
), stg_grab AS (
    SELECT f.k AS long_order_id, f.transaction_id, f.store_id, f.merchant_id, f.merchant_name, f.store_name,
           f.category, l.status, coalesce(try_strptime(f.created_on, '%d %b %Y %I:%M %p'), try_strptime(f.created_on, '%Y-%m-%d %H:%M:%S')) AS created_on, coalesce(try_strptime(f.updated_on, '%d %b %Y %I:%M %p'), try_strptime(f.updated_on, '%Y-%m-%d %H:%M:%S')) AS updated_on,
           TRY_CAST(trim(f.amount) AS DECIMAL(15, 2)) AS amount, TRY_CAST(trim(f.discount_merchant_funded) AS DECIMAL(15, 2)) AS discount_merchant_funded,
           TRY_CAST(trim(f.delivery_fee_discount_merchant_funded) AS DECIMAL(15, 2)) AS delivery_fee_discount_merchant_funded,
           TRY_CAST(trim(f.net_sales) AS DECIMAL(15, 2)) AS net_sales, TRY_CAST(trim(f.marketing_success_fee) AS DECIMAL(15, 2)) AS marketing_success_fee,
           TRY_CAST(trim(f.order_commission) AS DECIMAL(15, 2)) AS order_commission, TRY_CAST(trim(l.total) AS DECIMAL(15, 2)) AS total, l.landed_at AS ingested_at
    FROM gr f JOIN gr l ON f.k = l.k AND f.rn_first = 1 AND l.rn_last = 1
), sl AS (
    SELECT regexp_replace(trim(transaction_id), '[.]0$', '') AS k, * FROM shopee_orders
    WHERE trim(transaction_id) IS NOT NULL AND regexp_replace(trim(transaction_id), '[.]0$', '') <> ''
), sr AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY landed_at, source_file COLLATE "C", source_row) AS rn_first,
              row_number() OVER (PARTITION BY k ORDER BY landed_at DESC, source_file COLLATE "C" DESC, source_row) AS rn_last
    FROM sl
), stg_shopee AS (
    SELECT f.k AS transaction_id, f.store_id, f.store_name, f.transaction_type, l.status,
           indonesian_time(f.complete_time) AS complete_time,
           clean_money(f.food_original_price) AS food_original_price, clean_money(f.item_discounts) AS item_discounts,
           clean_money(f.flash_sale_discount) AS flash_sale_discount,
           clean_money(f.merchant_voucher_subsidy) AS merchant_voucher_subsidy,
           clean_money(f.food_voucher_subsidy) AS food_voucher_subsidy,
           clean_money(f.transaction_amount) AS transaction_amount,
           CAST(clean_money(f.food_original_price) - clean_money(f.item_discounts) AS DECIMAL(15, 2)) AS net_sales,
           CAST(clean_money(f.transaction_amount) * 0.25 AS DECIMAL(15, 2)) AS commission,
           CAST(clean_money(l.transaction_amount) - CAST(clean_money(l.transaction_amount) * 0.25 AS DECIMAL(15, 2)) AS DECIMAL(15, 2)) AS revenue,
           '' AS move_to_oe_op, l.landed_at AS ingested_at
    FROM sr f JOIN sr l ON f.k = l.k AND f.rn_first = 1 AND l.rn_last = 1
), dim AS (
    SELECT trim(store_id) AS store_id, aplikasi AS platform, nama_outlet AS outlet_name,
           coalesce(cabang, brand) AS branch_name, group_code, owner AS owner_name, merchant_id, merchant_name,
           CASE WHEN trim(nama_pengguna_2) IS NOT NULL AND trim(nama_pengguna_2) <> '-' THEN trim(nama_pengguna_2)
                ELSE trim(nama_pengguna) END AS username,
           status, coalesce(lower(trim(status)) = 'live', false) AS is_active,
           TIMESTAMP '2026-07-01 00:00:00' AS updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY trim(store_id) ORDER BY source_row) AS rn FROM roster
          WHERE trim(store_id) IS NOT NULL AND trim(store_id) NOT IN ('', '-'))
    WHERE rn = 1
), live_dim AS (SELECT * FROM dim WHERE is_active)
SELECT 'GrabFood' AS platform, g.long_order_id AS external_id, g.store_id,
       coalesce(g.merchant_id, d.merchant_id, 'UNKNOWN') AS merchant_id, coalesce(d.group_code, 'UNKNOWN') AS group_code,
       coalesce(d.outlet_name, g.merchant_name) AS outlet_name, coalesce(d.branch_name, 'UNKNOWN') AS branch_name
FROM stg_grab g LEFT JOIN live_dim d USING (store_id)
UNION ALL
SELECT 'ShopeeFood', s.transaction_id, s.store_id, coalesce(d.merchant_id, 'UNKNOWN'), coalesce(d.group_code, 'UNKNOWN'),
       coalesce(d.outlet_name, s.store_name), coalesce(d.branch_name, 'UNKNOWN')
FROM stg_shopee s LEFT JOIN live_dim d USING (store_id)
