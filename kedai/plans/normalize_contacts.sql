-- Lower-cased trimmed emails and digits-only phones without country code 62.
WITH d AS (SELECT source_row, email, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM roster)
SELECT source_row, lower(trim(email)) AS email,
       CASE WHEN digits IS NULL OR digits = '' THEN NULL
            WHEN starts_with(digits, '62') THEN substr(digits, 3) ELSE digits END AS phone
FROM d
