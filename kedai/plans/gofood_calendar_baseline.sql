-- Per GoFood store with any response: gross sales and orders for each calendar month of 2026-02..2026-04.
WITH RECURSIVE firsts AS (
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
FROM cells c LEFT JOIN names n USING (store_id)
