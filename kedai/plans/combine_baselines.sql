-- Grab, Shopee and GoFood baselines stacked, months aligned by number and zero-filled to the widest N.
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

WITH allrows AS (
    SELECT merchant AS row_id, merchant, aplikasi, month_no, sales, orders, avg_sales, avg_orders FROM (WITH ledger AS (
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
LEFT JOIN monthly x ON x.merchant IS NOT DISTINCT FROM m.merchant AND x.month_start = mo.month_start)
    UNION ALL
    SELECT merchant, merchant, aplikasi, month_no, sales, orders, avg_sales, avg_orders FROM (WITH usable AS (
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
LEFT JOIN monthly x ON x.merchant IS NOT DISTINCT FROM m.merchant AND x.month_start = mo.month_start)
    UNION ALL
    SELECT store_id, merchant, aplikasi, month_no, sales, orders, CAST(avg_sales AS DOUBLE), avg_orders FROM (WITH RECURSIVE firsts AS (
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
), months AS (
    SELECT CAST(m AS DATE) AS month_start, CAST(row_number() OVER (ORDER BY m) AS INTEGER) AS month_no
    FROM generate_series(DATE '2026-02-01', DATE '2026-04-01', INTERVAL 1 MONTH) AS g(m)
), stores AS (SELECT DISTINCT store_id FROM histogram_responses),
monthly AS (
    SELECT store_id, CAST(date_trunc('month', day) AS DATE) AS month_start, sum(gross) AS sales, sum(orders) AS orders
    FROM daily WHERE day BETWEEN DATE '2026-02-01' AND DATE '2026-04-30' GROUP BY 1, 2
), cells AS (
    SELECT s.store_id, m.month_no, m.month_start, coalesce(x.sales, 0) AS sales, coalesce(x.orders, 0) AS orders
    FROM stores s CROSS JOIN months m LEFT JOIN monthly x ON x.store_id = s.store_id AND x.month_start = m.month_start
)
SELECT c.store_id, coalesce(n.outlet_name, c.store_id) AS merchant, 'GoFood' AS aplikasi, c.month_no, c.month_start,
       CAST(c.sales AS BIGINT) AS sales, CAST(c.orders AS BIGINT) AS orders,
       CAST(trunc(CAST(sum(c.sales) OVER (PARTITION BY c.store_id) AS DECIMAL(38, 6)) / 3) AS BIGINT) AS avg_sales,
       CAST(round_even(CAST(sum(c.orders) OVER (PARTITION BY c.store_id) AS DECIMAL(38, 6)) / 3, 0) AS BIGINT) AS avg_orders
FROM cells c LEFT JOIN names n USING (store_id))
), n AS (SELECT max(month_no) AS n FROM allrows),
merchant_rows AS (SELECT DISTINCT aplikasi, row_id, merchant, avg_sales, avg_orders FROM allrows),
combined AS (
    SELECT r.row_id, r.merchant, r.aplikasi, CAST(t.m AS INTEGER) AS month_no,
           CAST(coalesce(a.sales, 0) AS BIGINT) AS sales, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
           r.avg_sales, r.avg_orders
    FROM merchant_rows r CROSS JOIN n CROSS JOIN range(1, n.n + 1) t(m)
    LEFT JOIN allrows a ON a.aplikasi = r.aplikasi AND a.row_id IS NOT DISTINCT FROM r.row_id AND a.month_no = t.m
)
SELECT merchant, aplikasi, month_no, sales, orders, avg_sales, avg_orders FROM combined
