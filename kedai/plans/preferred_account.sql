-- Login account per roster row and GoFood contact emails.
SELECT source_row, CASE WHEN trim(nama_pengguna_2) IS NOT NULL AND trim(nama_pengguna_2) <> '-' THEN trim(nama_pengguna_2) ELSE trim(nama_pengguna) END AS account,
       CASE WHEN coalesce(lower(trim(aplikasi)) LIKE '%gofood%', false)
            THEN CASE WHEN (email IS NOT NULL AND trim(email) <> '' AND trim(email) <> '-') THEN [trim(email)] ELSE CAST([] AS VARCHAR[]) END END AS emails
FROM roster
