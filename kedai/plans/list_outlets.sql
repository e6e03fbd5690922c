-- Sorted distinct outlet names per platform.
SELECT DISTINCT platform, outlet FROM (
    SELECT CASE WHEN lower(aplikasi) LIKE '%grab%' THEN 'grab' WHEN lower(aplikasi) LIKE '%shopee%' THEN 'shopee'
                WHEN lower(aplikasi) LIKE '%gofood%' OR lower(aplikasi) LIKE '%go food%' THEN 'gofood' END AS platform,
           trim(nama_outlet) AS outlet
    FROM roster)
WHERE platform IS NOT NULL AND outlet IS NOT NULL AND outlet <> ''
