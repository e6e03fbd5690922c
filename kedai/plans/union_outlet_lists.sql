-- Distinct outlet names across platforms.
SELECT DISTINCT trim(nama_outlet) AS outlet FROM roster
WHERE (lower(aplikasi) LIKE '%grab%' OR lower(aplikasi) LIKE '%shopee%' OR lower(aplikasi) LIKE '%gofood%'
       OR lower(aplikasi) LIKE '%go food%')
  AND trim(nama_outlet) IS NOT NULL AND trim(nama_outlet) <> ''
