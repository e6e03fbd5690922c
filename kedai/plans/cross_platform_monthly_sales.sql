-- Per merchant group, platform and calendar month: net sales and orders of non-cancelled Grab and Shopee
-- facts and GoFood daily rows, plus an 'all' row per group and month.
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

WITH f AS (WITH gl AS (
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
), live_dim AS (SELECT * FROM dim WHERE is_active), facts AS (
    SELECT 'GrabFood' AS platform, g.long_order_id AS external_id, CAST(g.created_on AS DATE) AS transaction_date,
           coalesce(g.merchant_id, d.merchant_id, 'UNKNOWN') AS merchant_id, coalesce(d.group_code, 'UNKNOWN') AS group_code,
           coalesce(d.outlet_name, g.merchant_name) AS outlet_name, coalesce(d.branch_name, 'UNKNOWN') AS branch_name,
           g.status, g.amount AS gross_amount,
           CAST(coalesce(g.amount, 0) + coalesce(g.discount_merchant_funded, 0) + coalesce(g.delivery_fee_discount_merchant_funded, 0) AS DECIMAL(15, 2)) AS net_sales,
           g.order_commission AS commission,
           CAST(abs(coalesce(g.order_commission, 0) + coalesce(g.marketing_success_fee, 0)) AS DECIMAL(15, 2)) AS ofd_fees,
           CAST(coalesce(g.amount, 0) + coalesce(g.discount_merchant_funded, 0) + coalesce(g.delivery_fee_discount_merchant_funded, 0)
                - abs(coalesce(g.order_commission, 0) + coalesce(g.marketing_success_fee, 0)) AS DECIMAL(15, 2)) AS revenue
    FROM stg_grab g LEFT JOIN live_dim d USING (store_id)
    UNION ALL
    SELECT 'ShopeeFood', s.transaction_id, CAST(s.complete_time AS DATE),
           coalesce(d.merchant_id, 'UNKNOWN'), coalesce(d.group_code, 'UNKNOWN'),
           coalesce(d.outlet_name, s.store_name), coalesce(d.branch_name, 'UNKNOWN'), s.status,
           CAST(s.food_original_price AS DECIMAL(15, 2)),
           CAST(s.food_original_price - s.item_discounts AS DECIMAL(15, 2)),
           CAST(s.transaction_amount * 0.25 AS DECIMAL(15, 2)), CAST(s.transaction_amount * 0.25 AS DECIMAL(15, 2)),
           CAST(s.transaction_amount * 0.75 AS DECIMAL(15, 2))
    FROM stg_shopee s LEFT JOIN live_dim d USING (store_id)
)
SELECT platform, external_id, transaction_date, CAST(year(transaction_date) AS INTEGER) AS year,
       rpad(monthname(transaction_date), 9, ' ') AS month,
       CAST(isoyear(transaction_date) AS VARCHAR) || '-W' || lpad(CAST(week(transaction_date) AS VARCHAR), 2, '0') AS week,
       merchant_id, group_code, outlet_name, branch_name, status, gross_amount, net_sales, commission, ofd_fees, revenue,
       CASE WHEN net_sales IS NULL OR net_sales = 0 THEN '0%' WHEN commission IS NULL THEN NULL
            ELSE CASE WHEN sign(CAST(round(commission * 100) AS HUGEINT)) * sign(CAST(round(net_sales * 100) AS HUGEINT)) < 0 AND ((abs(CAST(round(commission * 100) AS HUGEINT)) * 20000 + abs(CAST(round(net_sales * 100) AS HUGEINT))) // (2 * abs(CAST(round(net_sales * 100) AS HUGEINT)))) > 0 THEN '-' ELSE '' END || CAST(((abs(CAST(round(commission * 100) AS HUGEINT)) * 20000 + abs(CAST(round(net_sales * 100) AS HUGEINT))) // (2 * abs(CAST(round(net_sales * 100) AS HUGEINT)))) // 100 AS VARCHAR) || '.' || lpad(CAST(((abs(CAST(round(commission * 100) AS HUGEINT)) * 20000 + abs(CAST(round(net_sales * 100) AS HUGEINT))) // (2 * abs(CAST(round(net_sales * 100) AS HUGEINT)))) % 100 AS VARCHAR), 2, '0') || '%' END AS gmv_vs_ofd_commission, CASE WHEN net_sales IS NULL OR net_sales = 0 THEN '0%' WHEN ofd_fees IS NULL THEN NULL
            ELSE CASE WHEN sign(CAST(round(ofd_fees * 100) AS HUGEINT)) * sign(CAST(round(net_sales * 100) AS HUGEINT)) < 0 AND ((abs(CAST(round(ofd_fees * 100) AS HUGEINT)) * 20000 + abs(CAST(round(net_sales * 100) AS HUGEINT))) // (2 * abs(CAST(round(net_sales * 100) AS HUGEINT)))) > 0 THEN '-' ELSE '' END || CAST(((abs(CAST(round(ofd_fees * 100) AS HUGEINT)) * 20000 + abs(CAST(round(net_sales * 100) AS HUGEINT))) // (2 * abs(CAST(round(net_sales * 100) AS HUGEINT)))) // 100 AS VARCHAR) || '.' || lpad(CAST(((abs(CAST(round(ofd_fees * 100) AS HUGEINT)) * 20000 + abs(CAST(round(net_sales * 100) AS HUGEINT))) // (2 * abs(CAST(round(net_sales * 100) AS HUGEINT)))) % 100 AS VARCHAR), 2, '0') || '%' END AS gmv_vs_ofd_fees, CASE WHEN net_sales IS NULL OR net_sales = 0 THEN '0%' WHEN revenue IS NULL THEN NULL
            ELSE CASE WHEN sign(CAST(round(revenue * 100) AS HUGEINT)) * sign(CAST(round(net_sales * 100) AS HUGEINT)) < 0 AND ((abs(CAST(round(revenue * 100) AS HUGEINT)) * 20000 + abs(CAST(round(net_sales * 100) AS HUGEINT))) // (2 * abs(CAST(round(net_sales * 100) AS HUGEINT)))) > 0 THEN '-' ELSE '' END || CAST(((abs(CAST(round(revenue * 100) AS HUGEINT)) * 20000 + abs(CAST(round(net_sales * 100) AS HUGEINT))) // (2 * abs(CAST(round(net_sales * 100) AS HUGEINT)))) // 100 AS VARCHAR) || '.' || lpad(CAST(((abs(CAST(round(revenue * 100) AS HUGEINT)) * 20000 + abs(CAST(round(net_sales * 100) AS HUGEINT))) // (2 * abs(CAST(round(net_sales * 100) AS HUGEINT)))) % 100 AS VARCHAR), 2, '0') || '%' END AS gmv_vs_revenue
FROM facts),
gd AS (WITH RECURSIVE firsts AS (
    SELECT response_id, store_id, metric, range_from_ms, range_to_ms, fetched_at,
           json_extract(body, '$.responses[0]') AS e
    FROM histogram_responses
    WHERE try_cast(json_extract(body, '$.responses[0].status') AS INTEGER) = 200
), chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, metric, range_from_ms, range_to_ms
                                     ORDER BY fetched_at DESC, response_id DESC) AS rn
        FROM firsts) WHERE rn = 1
), nodes(response_id, j, ord, name) AS (
    SELECT response_id, e, CAST([] AS INTEGER[]), CAST('' AS VARCHAR) FROM chosen
    UNION ALL
    SELECT n.response_id, c.child, list_append(n.ord, c.pos), c.name
    FROM nodes n,
         LATERAL (
             SELECT k.key AS name, json_extract(n.j, '$."' || k.key || '"') AS child, CAST(k.pos AS INTEGER) AS pos
             FROM (SELECT unnest(json_keys(n.j)) AS key, unnest(range(CAST(len(json_keys(n.j)) AS BIGINT))) AS pos) k
             WHERE json_type(n.j) = 'OBJECT'
             UNION ALL
             SELECT NULL, json_extract(n.j, '$[' || i || ']'), CAST(i AS INTEGER)
             FROM range(CAST(CASE WHEN json_type(n.j) = 'ARRAY' THEN json_array_length(n.j) ELSE 0 END AS BIGINT)) t(i)
         ) c
    WHERE json_type(c.child) IN ('OBJECT', 'ARRAY')
), bucket_arrays AS (
    SELECT response_id, arg_min(j, ord) AS buckets FROM nodes
    WHERE name = 'buckets' AND json_type(j) = 'ARRAY'
    GROUP BY response_id
), b AS (
    SELECT a.response_id, json_extract(a.buckets, '$[' || i || ']') AS bucket
    FROM bucket_arrays a, range(CAST(json_array_length(a.buckets) AS BIGINT)) t(i)
), vals AS (
    SELECT f.store_id, f.metric,
           CAST(epoch_ms(try_cast(json_extract_string(b.bucket, '$.key') AS BIGINT)) + INTERVAL 7 HOUR AS DATE) AS day,
           CAST(CASE WHEN f.metric IN ('orders', 'cancellations')
                THEN try_cast(json_extract_string(b.bucket, '$.doc_count') AS DOUBLE)
                ELSE (SELECT try_cast(json_extract_string(json_extract(b.bucket, '$."' || k || '"'), '$.value') AS DOUBLE)
                      FROM (SELECT unnest(json_keys(b.bucket)) AS k, unnest(range(CAST(len(json_keys(b.bucket)) AS BIGINT))) AS p)
                      WHERE json_type(json_extract(b.bucket, '$."' || k || '"')) = 'OBJECT'
                        AND json_extract(json_extract(b.bucket, '$."' || k || '"'), '$.value') IS NOT NULL
                      ORDER BY p LIMIT 1) END AS DECIMAL(38, 6)) AS v
    FROM b JOIN chosen f USING (response_id)
    WHERE coalesce(try_cast(json_extract_string(b.bucket, '$.key') AS BIGINT), 0) <> 0
      AND json_type(b.bucket) = 'OBJECT'
), ranges AS (
    SELECT store_id, metric, response_id, e,
           CAST(epoch_ms(range_from_ms) + INTERVAL 7 HOUR AS DATE) AS d0,
           CAST(epoch_ms(range_to_ms) + INTERVAL 7 HOUR AS DATE) AS d1
    FROM chosen
), spread AS (
    SELECT r.store_id, 'cancellations' AS metric, CAST(r.d0 + CAST(i AS INTEGER) AS DATE) AS day,
           CAST(tot // (r.d1 - r.d0 + 1) + CASE WHEN i + 1 <= tot % (r.d1 - r.d0 + 1) THEN 1 ELSE 0 END AS DECIMAL(38, 6)) AS v
    FROM (SELECT *, try_cast(coalesce(json_extract_string(e, '$.hits.total.value'), json_extract_string(e, '$.hits.total')) AS BIGINT) AS tot
          FROM ranges) r, range(CAST(r.d1 - r.d0 + 1 AS BIGINT)) t(i)
    WHERE r.metric = 'cancellations' AND r.tot IS NOT NULL
      AND r.response_id NOT IN (SELECT response_id FROM bucket_arrays)
), grid AS (
    SELECT DISTINCT store_id, CAST(r.d0 + CAST(i AS INTEGER) AS DATE) AS day
    FROM ranges r, range(CAST(r.d1 - r.d0 + 1 AS BIGINT)) t(i)
), sums AS (
    SELECT store_id, day,
           sum(v) FILTER (WHERE metric = 'gross_sales') AS gross, sum(v) FILTER (WHERE metric = 'net_sales') AS net,
           sum(v) FILTER (WHERE metric = 'commission') AS commission, sum(v) FILTER (WHERE metric = 'ad_spend') AS ad_spend,
           sum(v) FILTER (WHERE metric = 'orders') AS orders, sum(v) FILTER (WHERE metric = 'cancellations') AS cancellations
    FROM (SELECT * FROM vals UNION ALL SELECT * FROM spread) GROUP BY 1, 2
), daily AS (
    SELECT g.store_id, g.day,
           CAST(trunc(coalesce(s.gross, 0)) AS BIGINT) AS gross, CAST(trunc(coalesce(s.net, 0)) AS BIGINT) AS net,
           CAST(trunc(coalesce(s.commission, 0)) AS BIGINT) AS commission,
           CAST(trunc(coalesce(s.ad_spend, 0)) AS BIGINT) AS ad_spend,
           CAST(trunc(coalesce(s.orders, 0)) AS BIGINT) AS orders,
           CAST(trunc(coalesce(s.cancellations, 0)) AS BIGINT) AS cancellations,
           CAST(trunc(coalesce(s.gross, 0) - coalesce(s.net, 0)) AS BIGINT) AS deduction
    FROM grid g LEFT JOIN sums s USING (store_id, day)
), names AS (
    SELECT store_id, nama_outlet AS outlet_name FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY source_row) AS rn FROM roster
        WHERE coalesce(lower(trim(aplikasi)) LIKE '%gofood%', false) AND store_id IS NOT NULL) WHERE rn = 1
)
SELECT d.day AS tanggal, coalesce(n.outlet_name, d.store_id) AS outlet_name, d.store_id,
       d.gross AS penjualan_kotor, d.commission AS biaya_komisi, d.ad_spend AS pengeluaran_iklan_diskon,
       d.orders AS order_sukses, d.cancellations AS order_batal
FROM daily d LEFT JOIN names n USING (store_id)
WHERE d.gross <> 0 OR d.commission <> 0 OR d.ad_spend <> 0 OR d.orders <> 0 OR d.cancellations <> 0),
groups AS (
    SELECT store_id, group_code FROM (
        SELECT trim(store_id) AS store_id, group_code,
               row_number() OVER (PARTITION BY trim(store_id) ORDER BY source_row) AS rn
        FROM roster WHERE coalesce(lower(trim(aplikasi)) LIKE '%gofood%', false) AND store_id IS NOT NULL)
    WHERE rn = 1
), unioned AS (
    SELECT group_code, platform, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start,
           CAST(net_sales AS DECIMAL(18, 2)) AS sales, 1 AS n
    FROM f
    WHERE coalesce(NOT (lower(status) LIKE '%cancel%' OR lower(status) LIKE '%batal%'), true)
    UNION ALL
    SELECT coalesce(g.group_code, 'UNKNOWN'), 'GoFood', CAST(date_trunc('month', gd.tanggal) AS DATE),
           CAST(gd.penjualan_kotor AS DECIMAL(18, 2)), gd.order_sukses
    FROM gd LEFT JOIN groups g USING (store_id)
), per AS (
    SELECT group_code, platform, month_start, CAST(sum(sales) AS DECIMAL(18, 2)) AS sales, CAST(sum(n) AS BIGINT) AS orders
    FROM unioned GROUP BY 1, 2, 3
)
SELECT group_code, platform, month_start, sales, orders FROM per
UNION ALL
SELECT group_code, 'all', month_start, CAST(sum(sales) AS DECIMAL(18, 2)), CAST(sum(orders) AS BIGINT)
FROM per GROUP BY group_code, month_start
