-- Merchant and outlet-name join keys per roster row.
SELECT source_row,
       regexp_replace(lower(trim(coalesce(merchant_name, ''))), '_+$', '') AS merchant_key,
       lower(trim(regexp_replace(replace(coalesce(nama_outlet, ''), chr(160), ' '), '\s+', ' ', 'g'))) AS name_key
FROM roster
