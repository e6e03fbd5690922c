-- Live Grab outlet labels grouped under their login account, in roster order.
WITH r AS (SELECT *, CASE WHEN trim(nama_pengguna_2) IS NOT NULL AND trim(nama_pengguna_2) <> '-' THEN trim(nama_pengguna_2) ELSE trim(nama_pengguna) END AS account FROM roster),
g AS (
    SELECT account, source_row,
           CASE WHEN coalesce(cabang, brand) IS NOT NULL THEN trim(nama_outlet) || ' - ' || coalesce(cabang, brand)
                ELSE trim(nama_outlet) END AS label
    FROM r WHERE lower(aplikasi) LIKE '%grab%' AND lower(status) LIKE '%live%' AND (account IS NOT NULL AND trim(account) <> '' AND trim(account) <> '-')
)
SELECT account, list(label ORDER BY source_row) AS outlets, count(*) AS n FROM g GROUP BY account
