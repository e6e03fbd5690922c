-- Merchant names for each Shopee outlet and branch request, in three tiers.
WITH rows AS (
    SELECT source_row, trim(nama_outlet) AS outlet, coalesce(trim(cabang), '') AS branch, merchant_name,
           lower(trim(nama_outlet)) AS okey, lower(coalesce(trim(cabang), '')) AS bkey
    FROM roster WHERE aplikasi = 'ShopeeFood'
), requests AS (SELECT DISTINCT outlet, branch, okey, bkey FROM rows),
pair_first AS (SELECT okey, bkey, arg_min(merchant_name, source_row) AS m FROM rows GROUP BY 1, 2),
tier1 AS (SELECT okey, bkey, [trim(m)] AS t1 FROM pair_first WHERE (m IS NOT NULL AND trim(m) <> '' AND trim(m) <> '-')),
firsts AS (SELECT okey, trim(merchant_name) AS m, min(source_row) AS sr FROM rows WHERE (merchant_name IS NOT NULL AND trim(merchant_name) <> '' AND trim(merchant_name) <> '-') GROUP BY 1, 2),
tier2 AS (SELECT okey, list(m ORDER BY sr) AS t2 FROM firsts GROUP BY 1)
SELECT q.outlet, q.branch, coalesce(t1, t2, [q.outlet]) AS merchants,
       CASE WHEN t1 IS NOT NULL THEN 1 WHEN t2 IS NOT NULL THEN 2 ELSE 3 END AS tier
FROM requests q LEFT JOIN tier1 USING (okey, bkey) LEFT JOIN tier2 USING (okey)
