-- Platform, account and week triples lacking a report fetched after the week ended.
WITH r AS (SELECT *, CASE WHEN trim(nama_pengguna_2) IS NOT NULL AND trim(nama_pengguna_2) <> '-' THEN trim(nama_pengguna_2) ELSE trim(nama_pengguna) END AS login FROM roster),
expected AS (
    SELECT DISTINCT 'grab' AS platform, trim(nama_pengguna) AS account FROM r
    WHERE lower(aplikasi) LIKE '%grab%' AND lower(status) LIKE '%live%' AND (login IS NOT NULL AND trim(login) <> '' AND trim(login) <> '-')
    UNION
    SELECT DISTINCT 'shopee', trim(nama_pengguna) FROM roster WHERE aplikasi = 'ShopeeFood' AND status = 'Live'
), weeks AS (
    SELECT CAST(d AS DATE) AS s, CAST(d AS DATE) + 6 AS e
    FROM generate_series(DATE '2025-12-29', DATE '2026-06-29', INTERVAL 7 DAY) AS g(d)
), pairs AS (
    SELECT platform, account, s, e, strftime(s, '%Y%m%d') || '_' || strftime(e, '%Y%m%d') AS range_key
    FROM expected, weeks WHERE account IS NOT NULL AND account <> '' AND account <> '-'
)
SELECT platform, account, range_key FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM manifest m WHERE m.source = p.platform AND m.key = p.account || '::' || p.range_key
                  AND m.fetched_at >= CAST(p.e + 1 AS TIMESTAMP))
