-- The merchant dimension from the roster: first row per trimmed store ID, live stores only.
WITH dim AS (
    SELECT trim(store_id) AS store_id, aplikasi AS platform, nama_outlet AS outlet_name,
           coalesce(cabang, brand) AS branch_name, group_code, owner AS owner_name, merchant_id, merchant_name,
           CASE WHEN trim(nama_pengguna_2) IS NOT NULL AND trim(nama_pengguna_2) <> '-' THEN trim(nama_pengguna_2)
                ELSE trim(nama_pengguna) END AS username,
           status, coalesce(lower(trim(status)) = 'live', false) AS is_active,
           TIMESTAMP '2026-07-01 00:00:00' AS updated_at
    FROM (SELECT *, row_number() OVER (PARTITION BY trim(store_id) ORDER BY source_row) AS rn FROM roster
          WHERE trim(store_id) IS NOT NULL AND trim(store_id) NOT IN ('', '-'))
    WHERE rn = 1
), live_dim AS (SELECT * FROM dim WHERE is_active)
SELECT * FROM live_dim
