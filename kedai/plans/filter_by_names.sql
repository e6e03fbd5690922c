-- Roster rows matching 'Dapur Rempah Sentosa|ayam_|  Sentosa  ' in each matching mode.
WITH names AS (SELECT lower(trim(unnest(string_split('Dapur Rempah Sentosa|ayam_|  Sentosa  ', '|')))) AS n)
SELECT DISTINCT 'exact' AS mode, source_row, merchant_name, nama_outlet FROM roster, names
WHERE lower(trim(merchant_name)) = n
UNION ALL
SELECT DISTINCT 'trailing', source_row, merchant_name, nama_outlet FROM roster, names
WHERE regexp_replace(lower(trim(merchant_name)), '_+$', '') = regexp_replace(n, '_+$', '')
UNION ALL
SELECT DISTINCT 'substring', source_row, merchant_name, nama_outlet FROM roster, names
WHERE contains(lower(trim(nama_outlet)), n)
