-- Each Shopee file with the first roster merchant whose underscored name prefixes it.
WITH merchants AS (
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
)
SELECT source_file, merchant_name FROM owners
