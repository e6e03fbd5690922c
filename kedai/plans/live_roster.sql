-- Live roster rows per platform with each platform's matching rule.
WITH r AS (SELECT *, CASE WHEN trim(nama_pengguna_2) IS NOT NULL AND trim(nama_pengguna_2) <> '-' THEN trim(nama_pengguna_2) ELSE trim(nama_pengguna) END AS account FROM roster),
shopee AS (
    SELECT *, row_number() OVER (PARTITION BY merchant_name ORDER BY source_row) AS rn FROM r
    WHERE aplikasi = 'ShopeeFood' AND status = 'Live' AND (merchant_name IS NOT NULL AND trim(merchant_name) <> '' AND trim(merchant_name) <> '-')
)
SELECT 'grab' AS platform, source_row, store_id, merchant_name, account, email FROM r
WHERE lower(aplikasi) LIKE '%grab%' AND lower(status) LIKE '%live%' AND (account IS NOT NULL AND trim(account) <> '' AND trim(account) <> '-')
UNION ALL
SELECT 'shopee', source_row, store_id, merchant_name, account, email FROM shopee WHERE rn = 1
UNION ALL
SELECT 'gofood', source_row, store_id, merchant_name, account, email FROM r
WHERE lower(trim(aplikasi)) LIKE '%gofood%' AND lower(trim(status)) LIKE '%live%' AND (email IS NOT NULL AND trim(email) <> '' AND trim(email) <> '-')
